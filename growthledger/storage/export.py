"""Export results as files for users and downstream systems. Each export replaces the previous one."""

import csv
import io
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    format_string,
    lit,
    map_from_entries,
    md5,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthledger.operators.reshape import union_by_name
from growthledger.storage.folders import CURRENT, Folder, remove_scratch_folder

# The manifest, stored next to the CSV files, that maps sheet names to file names.
_CONTENTS = "contents"

_CELL_SCHEMA = "file STRING, report_day DATE, header STRING, row_no INT, column_no INT, cell_value DOUBLE"


def export_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Replace `<folder>/current` with `df` as Parquet, and return a DataFrame that reads from it."""
    with Folder(df.sparkSession, folder).next_version() as path:
        df.write.parquet(path)
    return df.sparkSession.read.parquet(f"{folder}/{CURRENT}")


def export_sheets(cells: DataFrame, folder: str) -> None:
    """Write each sheet in `cells` to its own UTF-8 CSV file in `<folder>/current`.

    Each file has one column per header, in code point order, and one row per day from the sheet's first
    date to its last, so pasting it can't misalign values and dates. Blank cells stay empty.
    """
    spark = cells.sparkSession
    sheets = cells.groupBy("sheet_name").agg(
        sort_array(collect_set("header")).alias("headers"),
        sequence(F.min("report_day"), F.max("report_day")).alias("days"),
    )
    daily_values = cells.groupBy("sheet_name", "report_day").agg(
        map_from_entries(
            collect_list(struct("header", col("cell_value").cast("string")))
        ).alias("values")
    )
    header_lines = sheets.select(
        "sheet_name",
        _csv_line(lit("report_day"), transform("headers", _quote_csv_field)),
    )
    data_lines = (
        sheets.select("sheet_name", "headers", explode("days").alias("report_day"))
        .join(daily_values, ["sheet_name", "report_day"], "left")
        .withColumn(
            "fields", transform("headers", lambda header: col("values")[header])
        )
        .select(
            "sheet_name",
            "report_day",
            _csv_line(col("report_day").cast("string"), col("fields")),
        )
    )
    name_hash = md5("sheet_name").alias("tag")
    lines = union_by_name(header_lines, data_lines).select(
        name_hash, "report_day", "line"
    )
    # The hash prevents collisions between names that need sanitizing or that the file system treats as equal.
    sanitized_name = regexp_replace(
        substring("sheet_name", 1, 48), r"[^\p{L}\p{N} _-]|^_", "-"
    )
    manifest = sheets.select(
        "sheet_name",
        name_hash,
        format_string("%s-%s.csv", sanitized_name, name_hash).alias("file"),
    )

    with Folder(spark, folder).next_version() as path:
        sorted_lines = (
            lines.repartition("tag")
            .sortWithinPartitions("tag", "report_day")
            .drop("report_day")
        )
        sorted_lines.write.partitionBy("tag").text(f"{path}/parts", compression="none")
        manifest.drop("tag").write.json(f"{path}/{_CONTENTS}")
        staging_folder = Folder(spark, path)
        for sheet in manifest.toLocalIterator():
            (part_file,) = staging_folder.names_in(f"parts/tag={sheet.tag}")
            staging_folder.move(f"parts/tag={sheet.tag}/{part_file}", sheet.file)
        remove_scratch_folder(spark, f"{path}/parts")


def _quote_csv_field(field: Column) -> Column:
    return concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))


def _csv_line(first_field: Column, other_fields: Column) -> Column:
    return array_join(array_prepend(other_fields, first_field), ",", "").alias("line")


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read every cell of the latest `export_sheets` output, including blanks, with 1-based `row_no` and `column_no`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_CELL_SCHEMA))

    def parse_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse CSV files into cells. Spark's CSV source needs one schema for all files, but each sheet has its own."""
        for batch in batches:
            for file in batch.to_pylist():
                reader = csv.reader(io.StringIO(file["value"], newline=""))
                _, *headers = next(reader)
                cells = [
                    (
                        file["file_name"],
                        date.fromisoformat(day),
                        header,
                        row_no,
                        column_no,
                        float(value) if value else None,
                    )
                    for row_no, (day, *values) in enumerate(reader, 2)
                    for column_no, (header, value) in enumerate(
                        zip(headers, values, strict=True), 2
                    )
                ]
                yield pa.record_batch(
                    list(map(list, zip(*cells, strict=True))), schema=arrow_schema
                )

    export_path = f"{folder}/{CURRENT}"
    files = spark.read.text(export_path, wholetext=True, pathGlobFilter="*.csv")
    cells = files.select(
        url_decode("_metadata.file_name").alias("file_name"), "value"
    ).mapInArrow(parse_cells, _CELL_SCHEMA)
    manifest = spark.read.json(
        f"{export_path}/{_CONTENTS}", schema="sheet_name STRING, file STRING"
    )
    return manifest.join(cells, "file").drop("file")
