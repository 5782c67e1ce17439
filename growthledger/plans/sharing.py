"""Intermediate results that are computed once and shared by jobs reading the same tables.

All coupon jobs join issued coupons to their undated history, and all order funnels rank each buyer's
orders. Once these results are staged, each job only needs to filter and aggregate a narrow table.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import DataFrame

from growthledger.buyers.history import earliest_orders, prefilter_active_buyer_orders
from growthledger.coupons.joins import with_coupon_definition, with_issue_kind
from growthledger.coupons.measures import is_used
from growthledger.functions.days import DayRange, on_or_before
from growthledger.plans.jobs import (
    CouponSpendJob,
    CouponUsageJob,
    RepeatOrderFunnelJob,
    ReportJob,
)
from growthledger.sources.tables import Tables
from growthledger.storage.folders import staged

log = logging.getLogger(__name__)

# Returns the input for a job's `cells_from`, or None if the job must fall back to its source tables.
SharedRows = Callable[[], DataFrame | None]


def coupon_records(
    tables: Tables, jobs: Collection[CouponSpendJob | CouponUsageJob]
) -> DataFrame:
    """Return a superset of the issued coupons that `jobs` need, one row per issuance record, with `issue_kind`."""
    spend_filters = [
        is_used() & job.days.covers("used_date")
        for job in jobs
        if isinstance(job, CouponSpendJob)
    ]
    usage_filters = [
        job.days.covers("got_date", close_at_midnight=True)
        for job in jobs
        if isinstance(job, CouponUsageJob)
    ]
    if not spend_filters:
        tables = tables.during(
            _covering_day_range(jobs).widened(after=1), "issued_coupon"
        )
    coupon_ids = reduce(
        DataFrame.union,
        [job.selector.select(tables["coupon"]).select("identifier") for job in jobs],
    )
    in_range = tables["issued_coupon"].filter(
        reduce(or_, spend_filters + usage_filters)
    )
    issued_coupons = with_coupon_definition(
        in_range, coupon_ids.distinct(), "left_semi"
    )
    return with_issue_kind(
        issued_coupons, tables["coupon_issued_history"], by_date=True
    ).drop("identifier")


def early_orders(tables: Tables, jobs: Collection[RepeatOrderFunnelJob]) -> DataFrame:
    """Return the first max(n) + 1 orders of each buyer who could be in a cohort of any of the funnels."""
    days = _covering_day_range(jobs)
    max_horizon = max(0, *(horizon for job in jobs for horizon in job.horizons))
    orders = tables.orders.filter(
        on_or_before("created_date", days.widened(after=max_horizon).end)
    )
    return earliest_orders(
        prefilter_active_buyer_orders(orders, days), max(job.n for job in jobs) + 1
    ).drop("order_seq")


_JOB_TYPES_BY_SHARED_INPUT = {
    coupon_records: (CouponSpendJob, CouponUsageJob),
    early_orders: (RepeatOrderFunnelJob,),
}


def plan_shared_inputs(
    tables: Tables, jobs: Mapping[int, ReportJob], cleanup: ExitStack
) -> dict[int, SharedRows]:
    """Map job indexes to their shared inputs, if any. Inputs are staged lazily and kept until `cleanup` exits.

    Jobs with a dimension are excluded because they may use any source column. Jobs with no date range are also excluded.
    """
    eligible_jobs = {
        index: job
        for index, job in jobs.items()
        if getattr(job, "dimension", None) is None
    }
    shared_inputs = {}
    for build_input, job_types in _JOB_TYPES_BY_SHARED_INPUT.items():
        consumers = {
            index: job
            for index, job in eligible_jobs.items()
            if type(job) in job_types and job.days is not None
        }
        if len(consumers) > 1:
            compute = partial(build_input, tables, consumers.values())
            shared_inputs |= dict.fromkeys(
                consumers, cache(partial(_try_stage, compute, cleanup))
            )
    return shared_inputs


def _try_stage(
    compute: Callable[[], DataFrame], cleanup: ExitStack
) -> DataFrame | None:
    try:
        return cleanup.enter_context(staged(compute()))
    except Exception:
        # The cause may be a single misconfigured job, which must not fail the others.
        log.warning(
            "could not compute what several jobs share; each of them works alone",
            exc_info=True,
        )
        return None


def _covering_day_range(jobs: Collection[ReportJob]) -> DayRange:
    return DayRange(
        min(job.days.start for job in jobs),
        max(job.days.end for job in jobs),
        strict_days=True,
    )
