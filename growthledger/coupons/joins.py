"""Joins that enrich issued coupons with their definitions, groups and issuance history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from growthledger.functions.measures import sum_columns
from growthledger.operators.pruning import prefilter_by_ids
from growthledger.operators.sizing import repartition_and_join
from growthledger.operators.skew import find_hot_keys, fits_broadcast, join_lookup

GROUP_KEY = "coupon_group_identifier"


def with_coupon_definition(
    issued: DataFrame, coupons: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the coupon's `name` and group. An inner join drops rows whose coupon isn't in `coupons`."""
    return join_lookup(
        issued,
        coupons.withColumnRenamed("identifier", "coupon_identifier"),
        "coupon_identifier",
        how,
    )


def with_group(issued: DataFrame, coupons: DataFrame) -> DataFrame:
    """Add the coupon's group, and drop rows without a known coupon or group."""
    return with_coupon_definition(
        issued, coupons.select("identifier", GROUP_KEY).dropna()
    )


def sum_by_group(
    per_coupon: DataFrame, coupons: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum per-coupon measures by `keys` and coupon group.

    Pre-aggregating by coupon keeps individual issuance rows out of the group lookup join.
    """
    group_lookup = coupons.select(
        col("identifier").alias("coupon_identifier"), GROUP_KEY
    ).dropna()
    measure_cols = per_coupon.drop("coupon_identifier", *keys).columns
    return (
        per_coupon.join(group_lookup, "coupon_identifier")
        .groupBy(*keys, GROUP_KEY)
        .agg(*sum_columns(*measure_cols))
    )


def with_issue_kind(
    issued: DataFrame, history: DataFrame, by_date: bool = False
) -> DataFrame:
    """Add `issue_kind`, with one row per issuance record.

    This matches how the reports count: a coupon with no record is dropped, and one with two counts twice.
    Set `by_date` when `issued` is filtered by date, so the undated history can be prefiltered before the shuffle.
    """
    records = history.withColumnRenamed("issued_coupon_identifier", "identifier")
    if not by_date or fits_broadcast(records) or fits_broadcast(issued):
        return join_lookup(records, issued, "identifier")
    filtered_records = prefilter_history(issued, history).withColumnRenamed(
        "issued_coupon_identifier", "identifier"
    )
    # Sample the unfiltered records for hot keys to avoid another scan of the issued coupons.
    if hot_keys := find_hot_keys(records, "identifier"):
        return join_lookup(filtered_records, issued, "identifier", hot=hot_keys)
    return repartition_and_join(filtered_records, issued, "identifier", "inner")


def join_definitions_and_history(
    issued: DataFrame, coupons: DataFrame, history: DataFrame, by_date: bool = False
) -> DataFrame:
    """Inner join issued coupons to their definitions and history, returning one row per issuance record."""
    if not fits_broadcast(coupons):
        return with_issue_kind(
            with_coupon_definition(issued, coupons), history, by_date
        )
    # Semi-join the small catalog before the large join and add its columns afterward to avoid shuffling names.
    return with_coupon_definition(
        with_issue_kind(
            with_coupon_definition(issued, coupons, "left_semi"), history, by_date
        ),
        coupons,
    )


def prefilter_history(issued: DataFrame, history: DataFrame) -> DataFrame:
    """Prefilter the undated `history` to records that may match the date-filtered coupons in `issued`."""
    return prefilter_by_ids(
        history, "issued_coupon_identifier", issued.select("identifier")
    )


def with_record_count(issued: DataFrame, history: DataFrame) -> DataFrame:
    """Add `records`, the number of the coupon's issuance records, keeping each coupon exactly once."""
    counts = history.groupBy(col("issued_coupon_identifier").alias("identifier")).agg(
        count("*").alias("records")
    )
    return issued.join(counts, "identifier", "left").fillna({"records": 0})
