"""Tests for the built-in report jobs with nonstandard sheets, sources and dates, and for their exports."""

import csv
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from growthledger.buyers.queries import lapsed_buyer_audience
from growthledger.coupons import reports
from growthledger.coupons.selection import CouponSelector
from growthledger.operators.small import create_small_df
from growthledger.plans import queries
from growthledger.plans.jobs import CouponSpendJob
from growthledger.sources.schemas import SCHEMAS
from growthledger.sources.tables import Tables
from growthledger.storage.export import export_sheets, read_sheets
from growthledger.storage.workbook import Workbook
from tests.awkward import write_tables
from tests.support import (
    at,
    day,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_tables,
)

MARCH_1 = day("2024-03-01")
NOON = at("2024-03-01 03:00")

SOURCE_ROWS = {
    "coupon": [(7, "Gift", 1)],
    "issued_coupon": [
        (1, 7, 1, "USED", 500, 0, NOON, NOON),
        (2, 7, 1, "USED", 4_000, 0, NOON, NOON),
    ],
    "coupon_issued_history": [(1, "MANUAL"), (2, "AUTO")],
    "tracked_coupon": [("coupon_spend", None, 1), ("coupon_usage", None, 1)],
    "point_grant": [(1, 11, at("2019-01-01"), 1, 500)],
    "point_used_history": [
        (1, 5, at("2020-01-01")),
        (1, 40, at("2031-05-05 14:59:59.5")),
    ],
    "report_cell": [
        ("coupon_spend", MARCH_1, "premium", 1.0),
        ("coupon_spend", MARCH_1, "vip", 2.0),
        ("coupon_usage", MARCH_1, "premium_used_count", 3.0),
        ("point_spend", MARCH_1, "used_amount", 4.0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), SOURCE_ROWS)


def test_refresh_skips_and_reports_columns_missing_from_sheet(
    spark, data_dir, tmp_path
):
    spend_df = queries.coupon_spend_refresh(spark, data_dir, str(tmp_path))
    assert spend_df.columns == [
        "report_day",
        "manual",
        "premium",
        "standard",
        "goal",
        "vip",
    ]
    assert spend_df.collect() == [(MARCH_1, None, 4_000, None, None, 2)]
    (usage_row,) = queries.coupon_usage_rate_refresh(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert usage_row.premium_used_count == 1 and set(usage_row) == {MARCH_1, 1, None}
    skipped = collect_sorted_rows(
        Workbook(spark, f"{tmp_path}/workbook").skipped_headers()
    )
    assert len(skipped) == 10 and {
        ("coupon_spend", "manual"),
        ("coupon_usage", "manual_use_rate"),
    } < set(skipped)


def test_refresh_writes_to_custom_sheet_column(spark, data_dir):
    assert (
        queries.coupon_spend_refresh(spark, data_dir, classifier="'vip'").first().vip
        == 4_500
    )


def test_full_history_refresh_infers_date_range_from_data(spark, data_dir):
    refreshed_df = queries.point_history_refresh(spark, data_dir).drop("goal")
    assert refreshed_df.collect() == [
        (day("2020-01-01"), 5),
        (MARCH_1, 4),
        (day("2031-05-05"), 40),
    ]


@pytest.mark.parametrize(
    ("dimension", "values"),
    [
        ("coupon.identifier", [7, 7]),
        ("issued_coupon.identifier", [1, 2]),
        ("issued_coupon_identifier % 2", [0, 1]),
        (
            "coupon.name || coupon_issued_history.issue_kind || issued_coupon.benefit",
            ["GiftAUTO4000", "GiftMANUAL500"],
        ),
    ],
)
def test_dimension_can_reference_columns_from_any_joined_table(
    spark, dimension, values
):
    tables = create_tables(spark, **SOURCE_ROWS)
    sources = tables.issuances, tables["coupon"], tables["coupon_issued_history"]
    detail_df = reports.issuance_detail(*sources, dimension=dimension)
    assert sorted(row.dimension for row in detail_df.collect()) == values


def test_dimension_preserves_column_pruning(spark, data_dir):
    job = CouponSpendJob(
        None,
        CouponSelector(group_ids=[1]),
        "dimension",
        "issued_coupon.min_order_amount",
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "user_identifier" not in get_physical_plan(
            job.cells(Tables.parquet(spark, data_dir))
        )


def test_sources_support_decimal_amounts_and_extra_columns(spark):
    base_tables = create_tables(spark, **SOURCE_ROWS)
    large_amount = Decimal("123456789012345678.01")
    overrides = {
        "issued_coupon": base_tables["issued_coupon"].withColumn(
            "benefit", lit(large_amount).cast("decimal(20, 2)")
        ),
        "coupon": base_tables["coupon"].withColumn("Tier", lit("gold")),
    }
    tables = Tables(lambda name: overrides.get(name, base_tables[name]))
    detail_df = reports.spend_detail(
        tables.redemptions, tables["coupon"], tables["coupon_issued_history"]
    )
    assert reports.spend_by_label(detail_df, "'all'").collect() == [
        (MARCH_1, "all", 2, 2 * large_amount)
    ]
    job = CouponSpendJob(
        None, CouponSelector(group_ids=[1]), lambda row: row["dimension"], "coupon.tier"
    )
    assert job.cells(tables).collect() == [(MARCH_1, "gold", 2 * large_amount)]


def test_audience_parquet_contains_only_latest_export(spark, small_dir, tmp_path):
    earlier_rows = collect_sorted_rows(
        lapsed_buyer_audience(spark, small_dir, str(tmp_path), as_of=MARCH_1)
    )
    latest_rows = collect_sorted_rows(
        lapsed_buyer_audience(spark, small_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/current"))
        == latest_rows
        != earlier_rows
        != []
    )


def test_export_writes_one_csv_per_sheet_and_replaces_previous_export(spark, tmp_path):
    def export(*cells):
        export_sheets(
            create_small_df(spark, cells, SCHEMAS["report_cell"]), str(tmp_path)
        )

    export(("stale", MARCH_1, "a", 1.0))
    edge_case_names = ["sales", "../매출 + 100%", "_" * 300]
    header = 'net, "all"\n'
    edge_case_cells = [(name, MARCH_1, "a", None) for name in edge_case_names]
    export(
        ("Sales", MARCH_1, header, 0.1 + 0.2),
        ("Sales", day("2024-03-03"), "Z", 0.0),
        *edge_case_cells,
    )
    assert len(list(tmp_path.glob("current/*.csv"))) == 4
    with next(tmp_path.glob("current/Sales-*.csv")).open(
        encoding="utf-8", newline=""
    ) as file:
        assert list(csv.reader(file)) == [
            ["report_day", "Z", header],
            ["2024-03-01", "", repr(0.1 + 0.2)],
            ["2024-03-02", "", ""],
            ["2024-03-03", "0.0", ""],
        ]
    assert {row.sheet_name for row in read_sheets(spark, str(tmp_path)).collect()} == {
        "Sales",
        *edge_case_names,
    }
