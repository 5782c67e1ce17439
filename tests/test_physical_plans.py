"""Test the physical plan properties that determine how the core metrics scale."""

import re

import pytest

from growthledger.buyers import queries as buyers
from growthledger.buyers.history import RANK_LIMIT_SETTING
from growthledger.coupons import queries as coupons
from growthledger.coupons import views
from growthledger.functions.days import DayRange
from growthledger.maintenance.snapshot import Snapshot
from growthledger.plans.jobs import PointSpendJob, PointUsageJob
from growthledger.points import queries as points
from growthledger.sources.tables import Tables
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    settings,
    shuffled_rows,
)

WEEK = DayRange.parse("2024-03-04", "2024-03-10")


@pytest.fixture
def plan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query, *days: get_physical_plan(query(spark, small_dir, *days))


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("query", "table", "pushed"),
    [
        (
            coupons.coupon_spend,
            "issued_coupon",
            ["EqualTo(status,USED)", "GreaterThanOrEqual(used_date,"],
        ),
        (
            coupons.coupon_usage_rate,
            "issued_coupon",
            ["GreaterThanOrEqual(got_date,", "LessThanOrEqual(got_date,"],
        ),
        (
            buyers.first_order_funnel,
            "app_user",
            ["EqualTo(level,1)", "GreaterThanOrEqual(created_date,"],
        ),
        (
            buyers.repeat_order_funnel,
            "user_order",
            ["EqualTo(kind,0)", "GreaterThan(status,1)", "LessThan(created"],
        ),
        (
            points.point_spend,
            "point_grant",
            ["EqualTo(status,11)", "GreaterThanOrEqual(date,"],
        ),
        (
            points.point_spend,
            "point_used_history",
            ["GreaterThanOrEqual(created_date,"],
        ),
    ],
)
def test_each_table_is_scanned_once_with_predicate_pushdown(plan, query, table, pushed):
    (scan,) = find_file_scans(plan(query, WEEK), table)
    assert all(predicate in scan for predicate in pushed)


def test_unused_columns_are_pruned(plan):
    (scan,) = find_file_scans(plan(points.point_spend), "point_grant")
    assert scan.endswith("struct<identifier:bigint,status:int,date:timestamp_ntz>")


def test_repeat_funnel_applies_window_group_limit_before_single_buyer_shuffle(plan):
    funnel_plan = plan(buyers.repeat_order_funnel)
    assert re.search(r"WindowGroupLimit .* 2, Partial", funnel_plan)
    assert funnel_plan.count("Exchange hashpartitioning(user_identifier") == 1


def test_repeat_funnel_salts_buyer_key_without_window_group_limit(
    spark, small_dir, plan
):
    with settings(spark, {RANK_LIMIT_SETTING: "1"}):
        funnel_plan = plan(buyers.repeat_order_funnel)
        rows = collect_sorted_rows(buyers.repeat_order_funnel(spark, small_dir))
    buyer_keys, salted_keys = re.findall(
        r"Exchange hashpartitioning\((user_identifier.*), \d+\)", funnel_plan
    )
    assert "," in salted_keys and "," not in buyer_keys
    assert (
        rows == collect_sorted_rows(buyers.repeat_order_funnel(spark, small_dir)) != []
    )


def test_coupon_usage_avoids_python_udfs_and_expand_for_distinct_counts(plan):
    usage_plan = plan(coupons.coupon_usage_rate)
    assert "Python" not in usage_plan and "Expand" not in usage_plan


def test_python_classifier_runs_once_after_aggregation(plan):
    downstream_plan, upstream_plan = plan(coupons.coupon_spend_custom_classifier).split(
        "ArrowEvalPython"
    )
    assert "FileScan" not in downstream_plan and "HashAggregate" in upstream_plan


def test_spend_by_label_returns_sorted_rows(spark, small_dir):
    rows = views.spend_by_label(spark, small_dir).collect()
    assert rows == sorted(rows)


def test_scorecard_pushes_down_date_filters(plan):
    scorecard_plan = plan(buyers.daily_growth_scorecard, WEEK)
    range_scans = [
        scan
        for table in ("app_user", "issued_coupon", "point_used_history")
        for scan in find_file_scans(scorecard_plan, table)
    ]
    assert len(range_scans) == 4 and all(
        "_date,2024-03-03T15:00)" in scan for scan in range_scans
    )
    assert all(
        "_date,2024-03-10T15:00)" in scan
        for scan in range_scans + find_file_scans(scorecard_plan, "user_order")
    )


def point_use_rate(spark, data_dir, days):
    return PointUsageJob(days).cells(Tables.parquet(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "large_table", "share"),
    [
        (buyers.first_order_funnel, "user_order", 0.1),
        (buyers.repeat_order_funnel, "user_order", 0.1),
        (buyers.daily_growth_scorecard, "user_order", 0.15),
        (coupons.coupon_spend, "coupon_issued_history", 0.1),
        (point_use_rate, "point_used_history", 0.1),
    ],
)
def test_one_week_query_limits_shuffle_and_preserves_results(
    spark, large_dir, query, large_table, share
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled_rows(
        spark
    ) as shuffle_counts:
        rows = collect_sorted_rows(query(spark, large_dir, WEEK))
    assert (
        0
        < sum(shuffle_counts)
        < share * Tables.parquet(spark, large_dir)[large_table].count()
    )
    assert rows == collect_sorted_rows(query(spark, large_dir, WEEK)) != []


def test_job_on_snapshot_prunes_month_partitions(spark, small_dir, tmp_path):
    source = Tables.parquet(spark, small_dir)
    snapshot = Snapshot(spark, str(tmp_path))
    job = PointSpendJob(WEEK)
    snapshot.load(source)
    cells_df = job.cells(snapshot.in_place_of(source))
    assert set(re.findall("load_month=([0-9-]+)", " ".join(cells_df.inputFiles()))) == {
        "2024-02-01",
        "2024-03-01",
    }
    assert collect_sorted_rows(cells_df) == collect_sorted_rows(job.cells(source))
