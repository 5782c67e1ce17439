"""Tests that jobs sharing a join or ranking produce the same output as when run independently."""

from contextlib import ExitStack
from unittest.mock import Mock

import pytest

from growthledger.coupons.selection import CouponSelector
from growthledger.functions.days import DayRange
from growthledger.plans import sharing
from growthledger.plans.jobs import (
    CouponSpendJob,
    CouponUsageJob,
    PointSpendJob,
    RepeatOrderFunnelJob,
)
from growthledger.plans.tracking import JobSettings, TrackingRun
from growthledger.sources.tables import Tables
from growthledger.storage.table import StoredTable
from growthledger.storage.workbook import Workbook
from tests.support import at, day, collect_sorted_rows, settings, create_tables

WINTER = DayRange.parse("2024-01-01", "2024-03-10")
SPRING = DayRange.parse("2024-03-01", "2024-05-31")


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_shared_input_results_match_standalone_results(
    spark, small_dir, broadcast_threshold
):
    tables = Tables.parquet(spark, small_dir)
    group_selector = CouponSelector(group_ids=range(11, 30))
    coupon_selector = CouponSelector(
        coupon_ids=tables["coupon"].select("identifier").filter("hash(identifier) > 0")
    )
    jobs = [
        CouponSpendJob(SPRING, group_selector),
        CouponUsageJob(WINTER, coupon_selector),
        RepeatOrderFunnelJob(WINTER, 1),
        RepeatOrderFunnelJob(SPRING, 3, horizons=(7, 30), keep_empty_cohorts=True),
    ]
    standalone_results = [collect_sorted_rows(job.cells(tables)) for job in jobs]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ), ExitStack() as cleanup:
        shared_inputs = sharing.plan_shared_inputs(
            tables, dict(enumerate(jobs)), cleanup
        )
        shared_results = [
            collect_sorted_rows(job.cells_from(shared_inputs[index](), tables))
            for index, job in enumerate(jobs)
        ]
    assert shared_results == standalone_results
    assert 0 not in list(map(len, standalone_results))


def test_jobs_with_dimension_or_no_compatible_job_do_not_share_inputs(spark):
    selector = CouponSelector(group_ids=[1])
    jobs = [
        CouponSpendJob(SPRING, selector, dimension="coupon.name"),
        CouponUsageJob(SPRING, selector),
    ]
    jobs += [
        RepeatOrderFunnelJob(SPRING, 1),
        RepeatOrderFunnelJob(None, 2),
        PointSpendJob(SPRING),
    ]
    assert (
        sharing.plan_shared_inputs(
            create_tables(spark), dict(enumerate(jobs)), ExitStack()
        )
        == {}
    )


@pytest.mark.parametrize(
    ("overrides", "rankings", "outcome"),
    [({}, 1, "done"), ({"horizons": ["soon"]}, 0, "failed")],
)
def test_run_ranks_orders_once_and_isolates_job_failures(
    spark, tmp_path, monkeypatch, overrides, rankings, outcome
):
    orders = [
        (order_id, 1, 0, 2, at(f"2024-03-0{order_id}"), 100) for order_id in (1, 2, 3)
    ]
    cells = [
        (sheet, day("2024-03-01"), "cohort_size", None) for sheet in ("second", "third")
    ]
    tables = create_tables(spark, user_order=orders, report_cell=cells)
    numbered_names = enumerate(["second", "third"], 1)
    job_list = [
        JobSettings(name, "order_funnel", name, "2024-03-01", "2024-03-31", n)
        for n, name in numbered_names
    ]
    workbook = Workbook.starting_from(tables["report_cell"], f"{tmp_path}/workbook")
    log_table = StoredTable(spark, f"{tmp_path}/log")
    monkeypatch.setattr(
        sharing, "earliest_orders", ranking_spy := Mock(wraps=sharing.earliest_orders)
    )
    run = TrackingRun(
        tables, workbook, log_table, overrides={"third": overrides}, job_list=job_list
    )
    run.run()
    assert ranking_spy.call_count == rankings
    assert collect_sorted_rows(run.outcomes().select("job_name", "outcome")) == [
        ("second", "done"),
        ("third", outcome),
    ]
    assert workbook.sheet("second").collect() == [(day("2024-03-01"), 1.0)]
