"""Raw snapshots of the source tables, partitioned by business month."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit

from growthledger.functions.days import DayRange, local_day, month_of
from growthledger.operators.reshape import quoted_col, union_by_name
from growthledger.sources.tables import Tables
from growthledger.storage.table import StoredTable

# Maps each snapshot table to the time column that determines its month partition, or None if unpartitioned.
TIME_COLUMNS = {
    "app_user": "created_date",
    "user_order": "created_date",
    "coupon": None,
    "issued_coupon": "got_date",
    "coupon_issued_history": None,
    "point_grant": "date",
    "point_used_history": "created_date",
}


class Snapshot:
    """A copy of the source tables in `folder`, with a manifest for reconciliation."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = {
            name: StoredTable(
                spark,
                f"{folder}/{name}",
                partition_by="load_month" if time_col else None,
            )
            for name, time_col in TIME_COLUMNS.items()
        }
        self._manifest = StoredTable(spark, f"{folder}/manifest")

    def load(self, source: Tables) -> None:
        """Overwrite the snapshot. Nothing is written unless every source passes schema validation.

        Sources arrive roughly in time order, so rows are written to month partitions without a shuffle.
        """
        validated = {name: source.whole(name) for name in TIME_COLUMNS}
        for name, df in validated.items():
            time_col = TIME_COLUMNS[name]
            self._tables[name].overwrite(
                df.withColumn("load_month", month_of(local_day(time_col)))
                if time_col
                else df
            )
        self._manifest.overwrite(
            union_by_name(*map(self._null_cells, TIME_COLUMNS))
            .groupBy("table_name", "load_month")
            .agg(count("*").alias("row_count"), F.sum("null_cells").alias("null_cells"))
        )

    def manifest(self) -> DataFrame:
        """Return the row and null counts per table and month, computed from the written files."""
        return self._manifest.read()

    def in_place_of(self, source: Tables) -> Tables:
        """Return tables that read from the snapshot and fall back to `source`. Date ranges prune month partitions."""

        def load(name: str, days: DayRange | None = None) -> DataFrame:
            if name not in self._tables:
                return source.whole(name)
            return (
                self._tables[name]
                .read(days.months() if days and TIME_COLUMNS[name] else None)
                .drop("load_month")
            )

        return Tables(load, source.rules, load_days=load)

    def _null_cells(self, name: str) -> DataFrame:
        df = self._tables[name].read()
        columns = df.drop("load_month").columns
        null_count = reduce(
            add, [isnull(quoted_col(column)).cast("int") for column in columns]
        )
        return df.withColumns({"table_name": lit(name), "null_cells": null_count}).drop(
            *columns
        )
