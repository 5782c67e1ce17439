"""Helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from growthledger.operators.small import create_small_df
from growthledger.sources.schemas import SCHEMAS
from growthledger.sources.tables import Tables
from growthledger.statements import expand_dependencies


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp that represents a UTC time."""
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def create_tables(spark: SparkSession, **rows: list[tuple]) -> Tables:
    """Create source tables from the given rows. Unspecified tables are empty."""
    return Tables(
        lambda name: create_small_df(spark, rows.get(name, []), SCHEMAS[name])
    )


def create_embedded_database(spark: SparkSession, **tables: DataFrame) -> str:
    """Write the tables to an embedded in-memory Derby database (bundled with Spark) and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for name, df in tables.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)
    return url


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with nulls last.

    Floating-point columns are used only as tiebreakers, so rounding errors don't reorder rows.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(
        zip(*[column.to_pylist() for column in sorted_table.columns], strict=True)
    )


def run_sql(data_dir: str, statement: str, **results: DataFrame) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables and any given Spark DataFrames."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, df in results.items():
            connection.register(name, df.toArrow())
        return connection.sql(expand_dependencies(statement)).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    table = actual.toArrow()
    assert [(field.name, field.type) for field in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(table), collect_sorted_rows(expected))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution (AQE) rewrites it."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    counts += [
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
