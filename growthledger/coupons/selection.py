"""Selection of the coupons included in a report."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from growthledger.coupons.measures import is_used
from growthledger.functions.measures import total, sum_columns

# A collection of IDs, or a single-column DataFrame of IDs.
Ids = Collection[int] | DataFrame

# Job types that require a coupon list.
COUPON_JOB_TYPES = ("used_amount", "using_rate")


@dataclass(frozen=True)
class CouponSelector:
    """A filter on coupon IDs or coupon group IDs. If both are given, only the group IDs are used."""

    coupon_ids: Ids | None = None
    group_ids: Ids | None = None

    def __post_init__(self):
        if self.coupon_ids is None and self.group_ids is None:
            raise ValueError("a selector needs coupon ids or group ids")

    def select(self, coupons: DataFrame) -> DataFrame:
        """Return matching coupon definitions. Duplicate and unknown IDs are ignored; an empty list matches nothing."""
        by_group = self.group_ids is not None
        id_col, ids = (
            ("coupon_group_identifier", self.group_ids)
            if by_group
            else ("identifier", self.coupon_ids)
        )
        if isinstance(ids, DataFrame):
            return coupons.join(ids.toDF(id_col), id_col, "left_semi")
        return coupons.filter(col(id_col).isin(list(ids)))


def listed_coupons(tracked: DataFrame, job_name: str) -> DataFrame:
    """Return the coupon IDs tracked by a job."""
    return tracked.filter(col("job_name") == job_name).select("coupon_identifier")


def listed_groups(tracked: DataFrame, job_name: str) -> DataFrame:
    """Return the group IDs tracked by a job."""
    return tracked.filter(col("job_name") == job_name).select("coupon_group_identifier")


def with_selector(jobs: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add a `selector` column indicating which ID list each job uses: `groups`, `coupons` or `none`."""
    selector = when(count("coupon_group_identifier") > 0, "groups").when(
        count("coupon_identifier") > 0, "coupons"
    )
    job_selectors = tracked.groupBy("job_name").agg(selector.alias("selector"))
    return jobs.join(job_selectors, "job_name", "left").fillna({"selector": "none"})


def selection_by_job(
    jobs: DataFrame, tracked: DataFrame, coupons: DataFrame, issued: DataFrame
) -> DataFrame:
    """Summarize the definitions, issued coupons and redeemed amount each coupon job covers, and the amount it misses.

    Issued coupons are pre-aggregated to one row per definition, so they don't fan out per job in the join.
    """
    coupon_jobs = with_selector(
        jobs.filter(col("job_type").isin(*COUPON_JOB_TYPES)).select("job_name"), tracked
    )
    listed_id = when(
        col("selector") == "groups", col("coupon_group_identifier")
    ).otherwise(col("coupon_identifier"))
    job_entries = tracked.join(coupon_jobs, "job_name").select(
        "job_name", "selector", listed_id.alias("listed_id")
    )
    coupon_lookup = coupons.select(
        col("identifier").alias("coupon_identifier"),
        col("identifier").alias("coupons"),
        col("coupon_group_identifier").alias("groups"),
    ).unpivot("coupon_identifier", ["coupons", "groups"], "selector", "listed_id")
    coupon_totals = issued.groupBy("coupon_identifier").agg(
        count("*").alias("issued_count"),
        total("benefit", is_used()).alias("used_amount"),
    )
    job_coverage = (
        job_entries.distinct()
        .join(coupon_lookup, ["selector", "listed_id"])
        .join(coupon_totals, "coupon_identifier", "left")
        .groupBy("job_name")
        .agg(count("*").alias("coupons"), *sum_columns("issued_count", "used_amount"))
    )
    total_used_amount = issued.filter(is_used()).agg(total("benefit")).scalar()
    return (
        coupon_jobs.join(job_coverage, "job_name", "left")
        .fillna(0)
        .withColumn("missed_amount", total_used_amount - col("used_amount"))
    )
