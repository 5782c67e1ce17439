import pytest
from pyspark.sql.functions import col, spark_partition_id

from growthledger.operators.small import create_small_df
from growthledger.sources.database import Database, extract
from growthledger.sources.replay import Replay
from growthledger.sources.schemas import SCHEMAS, SchemaError, enforce_schema
from growthledger.sources.tables import Tables
from growthledger.storage.table import StoredTable
from tests.support import (
    at,
    create_embedded_database,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_tables,
)

SPEND_SCHEMA = SCHEMAS["point_used_history"]
SPENDS = [
    (-(2**63), 1, at("2024-03-10 02:30:00.000001")),
    (7, 2, at("2024-11-03 01:30:00.999999")),
    (7, 2, at("2024-11-03 01:30:00.999999")),
    (2**63 - 1, None, None),
    (None, 4, at("2024-01-01")),
]


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    spark.sql("SELECT '1' AS identifier, 1 AS level").write.parquet(
        f"{tmp_path}/app_user.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="app_user: created_date is missing; identifier is string, not bigint",
    ):
        Tables.parquet(spark, str(tmp_path))["app_user"]


def test_enforce_schema_widens_numeric_types_and_converts_timestamps_to_utc(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        zoned_timestamp = "TIMESTAMP '2024-11-03 06:30:00.000001Z'"
        source_df = spark.sql(
            f"SELECT {zoned_timestamp} AS CREATED_DATE, 1Y AS level, 2 AS identifier, 0 AS undeclared"
        )
        users_df = enforce_schema(source_df, SCHEMAS["app_user"], "users")
        assert users_df.dtypes == [
            ("identifier", "bigint"),
            ("level", "int"),
            ("created_date", "timestamp_ntz"),
        ]
        assert collect_sorted_rows(users_df) == [
            (2, 1, at("2024-11-03 06:30:00.000001"))
        ]


def test_replay_batches_contain_each_input_row_exactly_once(spark):
    batches = Replay(spark.range(100).union(spark.range(100))).batches()
    assert all(not batch.isEmpty() for batch in batches)
    assert sorted(row.id for batch in batches for row in batch.collect()) == sorted(
        [*range(100)] * 2
    )


@pytest.fixture(scope="module")
def database(spark):
    return Database(
        create_embedded_database(
            spark, spends=create_small_df(spark, SPENDS, SPEND_SCHEMA)
        ),
        connections=3,
    )


@pytest.mark.parametrize(
    "split_by", [None, "accumulated_point_id", "used_point", "created_date"]
)
def test_extract_matches_source_for_any_partition_column(
    spark, database, tmp_path, split_by
):
    target = StoredTable(spark, str(tmp_path))
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.caseSensitive": "true",
        },
    ):
        extract(database, "SELECT * FROM spends", SPEND_SCHEMA, target, split_by)
    assert collect_sorted_rows(target.read()) == SPENDS


def test_partitioned_read_handles_empty_result(spark, database):
    assert database.read(
        spark, "SELECT * FROM spends WHERE used_point > 99", "used_point"
    ).isEmpty()


def test_extract_writes_nothing_on_schema_mismatch(spark, database, tmp_path):
    target = StoredTable(spark, str(tmp_path))
    with pytest.raises(SchemaError):
        extract(
            database,
            "SELECT used_point FROM spends",
            SPEND_SCHEMA,
            target,
            "accumulated_point_id",
        )
    assert not target.exists()


def test_jdbc_tables_use_parallel_reads_and_predicate_pushdown(spark, database):
    base_tables = create_tables(spark, coupon=[(1, "kept in files", 1)])
    tables = base_tables.with_database(
        spark, database, {"point_used_history": "SELECT * FROM spends"}
    )
    filtered_df = tables["point_used_history"].filter(col("used_point") > 1)
    assert "numPartitions=3" in get_physical_plan(
        filtered_df
    ) and "GreaterThan(USED_POINT,1)" in get_physical_plan(filtered_df)
    assert filtered_df.count() == 3 and tables["coupon"].count() == 1


@pytest.mark.parametrize(
    ("connections", "split_by", "shares"),
    [
        (3, None, [10, 10, 11]),
        (1, None, [31]),
        (3, {"point_used_history": "accumulated_point_id"}, [31]),
    ],
)
def test_single_grant_spends_are_partitioned_across_connections(
    spark, connections, split_by, shares
):
    spends_df = create_small_df(
        spark, [(7, 1, at(f"2024-03-{day:02d}")) for day in range(1, 32)], SPEND_SCHEMA
    )
    database = Database(
        create_embedded_database(spark, spends=spends_df), connections=connections
    )
    tables = create_tables(spark).with_database(
        spark, database, {"point_used_history": "SELECT * FROM spends"}, split_by
    )
    partition_counts_df = (
        tables["point_used_history"].groupBy(spark_partition_id()).count()
    )
    assert [
        row_count for _, row_count in collect_sorted_rows(partition_counts_df)
    ] == shares


def test_database_repr_omits_credentials():
    # The URL and password are dummy values for this test.
    database = Database(
        "jdbc:postgresql://db.invalid/shop?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)
