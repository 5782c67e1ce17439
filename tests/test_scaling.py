"""Tests that task counts scale with input size and that rows don't fan out before a shuffle."""

import re

import pytest

from growthledger.coupons import liability, performance, reports
from growthledger.coupons.joins import with_issue_kind
from growthledger.functions.days import DayRange
from growthledger.models import uplift
from growthledger.sources.tables import Tables
from tests.support import (
    day,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    shuffled_rows,
)

USERS, COUPONS = 2_000, 20_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Synthetic users, each with ten coupons and ten orders at pseudorandom timestamps.
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + pmod(hash(id, {}), 150 * 1440) * INTERVAL 1 MINUTE".format
    user_expr = f"id % {USERS} AS user_identifier"
    status_expr = "IF(id % 3 = 0, 'USED', 'AVAILABLE') AS status"
    coupon_exprs = (
        "id % 37 AS coupon_identifier",
        "1000 * (id % 7) AS benefit",
        "0L AS min_order_amount",
    )
    date_exprs = (
        f"{timestamp_expr(1)} AS got_date",
        f"{timestamp_expr(2)} AS used_date",
    )
    issued_id_expr = "id AS issued_coupon_identifier"
    created_expr = f"{timestamp_expr(3)} AS created_date"
    exprs_by_table = {
        "app_user": (
            "id AS identifier",
            "1 AS level",
            "TIMESTAMP_NTZ '2023-12-01' AS created_date",
        ),
        "coupon": (
            "id AS identifier",
            "'any' AS name",
            "id % 11 AS coupon_group_identifier",
        ),
        "issued_coupon": (
            "id AS identifier",
            user_expr,
            status_expr,
            *coupon_exprs,
            *date_exprs,
        ),
        "coupon_issued_history": (
            issued_id_expr,
            "IF(id % 9 = 0, 'MANUAL', 'AUTO') AS issue_kind",
        ),
        "issued_coupon_validity": (
            issued_id_expr,
            f"{timestamp_expr(4)} AS expires_at",
            f"{timestamp_expr(5)} AS revoked_at",
        ),
        "user_order": (
            "id AS order_id",
            user_expr,
            "0 AS kind",
            "2 AS status",
            created_expr,
            "10L AS amount",
        ),
    }
    data_dir = tmp_path_factory.mktemp("scattered")
    row_counts = {"app_user": USERS, "coupon": 37}
    for name, exprs in exprs_by_table.items():
        df = spark.range(0, row_counts.get(name, COUPONS), numPartitions=1).selectExpr(
            *exprs
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return Tables.parquet(spark, str(data_dir))


def assert_shuffle_tasks_scale_with_input(spark, get_plan):
    """Assert that quartering the bytes per task roughly quadruples the tasks in each user or issued coupon shuffle."""
    task_counts = []
    for bytes_per_task in (4_000, 1_000):
        with settings(
            spark,
            {
                **NO_BROADCAST_CONF,
                "spark.growthledger.inputBytesPerTask": str(bytes_per_task),
            },
        ):
            matches = re.findall(
                r"Exchange hashpartitioning\(.*\b(?:user_)?identifier#.*, (\d+)\), ",
                get_plan(),
            )
        task_counts.append(list(map(int, matches)))
    assert task_counts[0] and all(
        scaled > 3 * baseline for baseline, scaled in zip(*task_counts, strict=True)
    )


def test_rollup_tasks_scale_with_input(spark, tables):
    assert_shuffle_tasks_scale_with_input(
        spark,
        lambda: get_physical_plan(
            performance.usage_rollup(tables.issuances, tables["coupon"])
        ),
    )


def test_rollup_subtotals_do_not_multiply_shuffled_rows(spark, tables):
    with shuffled_rows(spark) as shuffle_row_counts:
        rows = collect_sorted_rows(
            performance.usage_rollup(tables.issuances, tables["coupon"])
        )
    assert max(shuffle_row_counts) <= COUPONS
    used_ids = range(0, COUPONS, 3)
    assert rows[-1] == (
        "total",
        None,
        None,
        None,
        COUPONS,
        len(used_ids),
        sum(1000 * (n % 7) for n in used_ids),
        USERS,
        USERS,
    )


def test_usage_metrics_tasks_scale_with_input(spark, tables):
    history_df = tables["coupon_issued_history"]
    assert_shuffle_tasks_scale_with_input(
        spark,
        lambda: get_physical_plan(
            reports.usage_metrics_long(tables.issuances, history_df)
        ),
    )


def test_liability_tasks_scale_with_input(spark, tables, monkeypatch):
    plans, materialize = [], liability.materialize

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return materialize(df.limit(0))

    def get_plan():
        liability.daily_liability(
            tables.issuances, tables["issued_coupon_validity"], day("2024-07-14")
        )
        return plans[-1]

    monkeypatch.setattr(liability, "materialize", capture_plan)
    assert_shuffle_tasks_scale_with_input(spark, get_plan)


def test_building_date_filtered_report_does_not_scan_issued_coupons(spark, tables):
    unreadable_df = tables.redemptions.filter(
        "assert_true(identifier < 0, 'read too early') IS NULL"
    )
    days = DayRange.parse("2024-02-01", "2024-03-31")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        detail_df = reports.spend_detail(
            unreadable_df, tables["coupon"], tables["coupon_issued_history"], days
        )
        with pytest.raises(Exception, match="read too early"):
            detail_df.collect()


@pytest.mark.parametrize("repeats", [0, 10_000])
def test_history_prefilter_keeps_all_records_for_selected_coupons(
    spark, tables, repeats
):
    history_df = tables["coupon_issued_history"].union(
        spark.range(repeats).selectExpr("7L", "'AUTO'")
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = with_issue_kind(
            tables["issued_coupon"].filter("identifier < 10"), history_df, by_date=True
        )
        assert collect_sorted_rows(joined_df.groupBy("identifier").count()) == [
            (n, 1 + repeats * (n == 7)) for n in range(10)
        ]


def test_uplift_shuffles_each_order_and_coupon_as_one_row(spark, tables):
    sources = (
        tables.signups,
        tables.orders,
        tables.issuances,
        tables["coupon"],
        tables["coupon_issued_history"],
    )
    with shuffled_rows(spark) as shuffle_row_counts:
        assert (
            len(collect_sorted_rows(uplift.group_uplift(*sources, day("2024-07-14"))))
            == 11
        )
    assert max(shuffle_row_counts) <= 2 * COUPONS + USERS
