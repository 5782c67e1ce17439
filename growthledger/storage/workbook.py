"""Storage for report sheets: named numeric grids with one row per day and one column per header."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    split,
    when,
)

from growthledger.operators.reshape import union_by_name, unpivot_metrics
from growthledger.operators.small import create_small_df
from growthledger.storage.folders import staged
from growthledger.storage.table import StoredTable

log = logging.getLogger(__name__)

_CELL_KEYS = ["sheet_name", "report_day", "header"]


class UnknownSheet(LookupError):
    """Raised when the workbook has no sheet with the given name."""


@dataclass(frozen=True)
class UpsertSummary:
    """Summary of an upsert's input: the day count, the earliest day, and the number of skipped headers."""

    days: int = 0
    first_day: date | None = None
    skipped_headers: int = 0


class WriterId(NamedTuple):
    """Identifies the job writing a cell by its `run` and its position (`place`) in that run's job order."""

    run: str
    place: int


def unpivot_to_cells(df: DataFrame, day_col: str) -> DataFrame:
    """Unpivot a DataFrame with one row per `day_col` into cells, using the other column names as headers."""
    cells = unpivot_metrics(
        df, [day_col], [name for name in df.columns if name != day_col]
    )
    return cells.toDF("report_day", "header", "cell_value")


class Workbook:
    """Sheets stored at `path` in long format, one row per cell. Upserts are atomic.

    A workbook's size depends on the number of days and headers, not on the size of the source tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._cells = StoredTable(spark, f"{path}/cells")
        self._skipped = StoredTable(spark, f"{path}/skipped_headers")

    @classmethod
    def starting_from(cls, cells: DataFrame, path: str) -> "Workbook":
        """Open the workbook at `path`, initializing it from `cells` if it doesn't exist."""
        workbook = cls(cells.sparkSession, path)
        if not workbook._cells.exists():
            workbook._skipped.create(cells.select("sheet_name", "header").schema)
            workbook._cells.overwrite(cells.select(*_CELL_KEYS, "cell_value"))
        return workbook

    def all_cells(self) -> DataFrame:
        """Return the stored cells of all sheets."""
        return (
            self._cells.read()
            .filter("report_day IS NOT NULL")
            .select(*_CELL_KEYS, "cell_value")
        )

    def cells(self, sheet: str) -> DataFrame:
        """Return the stored cells of one sheet."""
        return self.all_cells().filter(col("sheet_name") == sheet)

    def add_headers(self, sheet: str, headers: Sequence[str]) -> None:
        """Add an empty column for each missing header, creating the sheet if it doesn't exist."""
        requested = create_small_df(
            self._cells.spark,
            [(sheet, name) for name in headers],
            "sheet_name STRING, header STRING",
        )
        missing = requested.join(self._headers(sheet), "header", "left_anti")
        if not missing.isEmpty():
            # A row with a null day is a placeholder for a column that has no cells yet.
            self._cells.overwrite(union_by_name(self._cells.read(), missing))

    def sheet(self, sheet: str, leading_headers: Sequence[str] = ()) -> DataFrame:
        """Pivot a sheet to wide format: one row per `report_day`, ascending, and one column per header.

        `leading_headers` come first, as null columns if missing from the sheet. The rest follow in sorted order.
        """
        stored_headers = {
            row.header for row in self._headers(sheet).distinct().collect()
        }
        headers = [
            *leading_headers,
            *sorted(stored_headers.difference(leading_headers)),
        ]
        if not headers:
            raise UnknownSheet(f"the workbook has no sheet named {sheet!r}")
        by_day = self.cells(sheet).groupBy("report_day").pivot("header", headers)
        return by_day.agg(F.max("cell_value")).orderBy("report_day")

    def grid(self, sheet: str) -> DataFrame:
        """Return one row for every day and header combination in a sheet, including empty cells."""
        cells = self.cells(sheet)
        days = cells.agg(collect_set("report_day")).scalar()
        dense = union_by_name(
            cells,
            self._headers(sheet).distinct().withColumn("report_day", explode(days)),
        )
        return dense.groupBy("report_day", "header").agg(
            F.max("cell_value").alias("cell_value")
        )

    def skipped_headers(self) -> DataFrame:
        """Return each `sheet_name` and `header` that was skipped because the sheet had no matching column."""
        return self._skipped.read().distinct()

    def changes_since(self, previous_cells: DataFrame) -> DataFrame:
        """Return the cells whose value differs from `previous_cells`, with `old_value` and `new_value`."""
        old = previous_cells.withColumnRenamed("cell_value", "old_value")
        new = self.all_cells().withColumnRenamed("cell_value", "new_value")
        return old.join(new, _CELL_KEYS, "full").filter(
            "old_value IS DISTINCT FROM new_value"
        )

    def upsert(
        self,
        sheet: str,
        cells: DataFrame,
        new_headers: Sequence[str] = (),
        author: WriterId | None = None,
    ) -> UpsertSummary:
        """Upsert `cells` (`report_day`, `header`, `cell_value`) into a sheet.

        Every combination of an input day and an input header is overwritten, with 0 where it has no
        value. New days are inserted, and all other cells are unchanged. A header missing from the sheet
        is skipped and recorded, unless listed in `new_headers`. If `author` is given, cells written by
        a later job in the same run are preserved, so a job can be retried out of order.
        """
        if new_headers:
            self.add_headers(sheet, new_headers)
        if self._headers(sheet).isEmpty():
            raise UnknownSheet(f"the workbook has no sheet named {sheet!r}")
        with staged(
            cells.select(
                "report_day", "header", col("cell_value").cast("double").alias("fresh")
            )
        ) as updates:
            combined = union_by_name(
                updates.withColumn("computed", lit(1)),
                self._headers(sheet).withColumn("known", lit(1)),
            )
            headers = combined.groupBy("header").agg(
                collect_set("report_day").alias("days"),
                *[(count(c) > 0).alias(c) for c in ("computed", "known")],
            )
            days, skipped_count, first_skipped = (
                headers.select(
                    "header", "known", posexplode("days").alias("number", "day")
                )
                .selectExpr(
                    "collect_set(day)",
                    "count_if(NOT known AND number = 0)",
                    "min(IF(known, NULL, header))",
                )
                .first()
            )
            if skipped_count:
                log.warning(
                    "sheet %r lacks %d header(s), starting with %r",
                    sheet,
                    skipped_count,
                    first_skipped,
                )
                self._skipped.append(
                    headers.filter("NOT known").select(
                        lit(sheet).alias("sheet_name"), "header"
                    )
                )
            if days:
                default_cells = headers.filter("known").select(
                    "header",
                    _explode_dates(days).alias("report_day"),
                    expr("IF(computed, 0D, NULL) AS fresh"),
                    "known",
                )
                self._overlay(
                    union_by_name(default_cells, updates).withColumn(
                        "sheet_name", lit(sheet)
                    ),
                    author,
                )
        return UpsertSummary(len(days), min(days, default=None), skipped_count)

    def _overlay(self, updates: DataFrame, author: WriterId | None) -> None:
        """Merge the `fresh` values into the table for the cell keys that have a `known` row."""
        run_id, job_position = map(lit, author or (None, None))
        source = updates.withColumns(
            {"run": lit(None).cast("string"), "place": lit(None).cast("int")}
        )
        new_values = {"cell_value": col("fresh"), "run": run_id, "place": job_position}
        merged = (
            union_by_name(self._cells.read().withColumn("known", lit(True)), source)
            .groupBy(_CELL_KEYS)
            .agg(
                F.sum("fresh").alias("fresh"),
                *[F.max(name).alias(name) for name in ("known", *new_values)],
            )
        )
        is_superseded = (col("run") == run_id) & (col("place") > job_position)
        should_update = isnotnull("fresh") & ~is_superseded.eqNullSafe(True)
        columns = [
            when(should_update, value).otherwise(col(name)).alias(name)
            for name, value in new_values.items()
        ]
        self._cells.overwrite(merged.filter("known").select(*_CELL_KEYS, *columns))

    def _headers(self, sheet: str) -> DataFrame:
        return self._cells.read().filter(col("sheet_name") == sheet).select("header")


def _explode_dates(days: Sequence[date]) -> Column:
    return explode(split(lit(",".join(map(str, days))), ",").cast("array<date>"))
