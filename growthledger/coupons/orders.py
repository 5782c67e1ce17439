"""Coupon-to-order attribution. No foreign key links the two, so they are matched by user and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    least,
    lit,
    make_dt_interval,
    when,
)

from growthledger.coupons.joins import sum_by_group
from growthledger.functions.days import local_day, micros_between, week_of
from growthledger.functions.measures import horizon_counts, ratio, total, sum_columns
from growthledger.operators.asof import asof_join

# Maximum difference between the timestamps of a redemption and its matching order.
TOLERANCE_SECONDS = 600


def _with_nearest_order(
    redemptions: DataFrame,
    columns: Sequence[str],
    orders: DataFrame,
    tolerance_seconds: int,
) -> DataFrame:
    """Select the redemptions' `columns` and add `match`, the user's nearest order within the tolerance, or null."""
    joined = asof_join(
        redemptions.select("user_identifier", "identifier", "used_date", *columns),
        orders.select("user_identifier", "order_id", "created_date", "amount"),
        "user_identifier",
        row_order=("used_date", "identifier"),
        event_order=("created_date", "order_id"),
    )
    prev_gap = col("used_date") - col("earlier.created_date")
    next_gap = col("later.created_date") - col("used_date")
    nearest_order = when(
        prev_gap.isNull() | (next_gap < prev_gap), col("later")
    ).otherwise(col("earlier"))
    within_tolerance = least(prev_gap, next_gap) <= make_dt_interval(
        secs=lit(tolerance_seconds)
    )
    return joined.withColumn("match", when(within_tolerance, nearest_order))


def attribute_to_orders(
    redemptions: DataFrame,
    orders: DataFrame,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Match each redemption to its holder's nearest order within the tolerance; a tie goes to the earlier order."""
    return _with_nearest_order(
        redemptions, ["min_order_amount"], orders, tolerance_seconds
    ).select(
        "identifier",
        "match.order_id",
        micros_between("match.created_date", "used_date").alias("offset_micros"),
        col("match.amount").alias("order_amount"),
        (col("match.amount") < col("min_order_amount")).alias("below_minimum"),
    )


def group_return(
    redemptions: DataFrame,
    coupons: DataFrame,
    orders: DataFrame,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Compute coupon cost, order revenue and revenue per cost by group, for redemptions matched to an order.

    An order's revenue is split evenly among its redemptions to avoid double counting.
    """
    redemptions_per_order = F.sum("matched_count").over(Window.partitionBy("order_id"))
    per_coupon = (
        _with_nearest_order(
            redemptions, ["coupon_identifier", "benefit"], orders, tolerance_seconds
        )
        .dropna(subset="match")
        .groupBy("match.order_id", "match.amount", "coupon_identifier")
        .agg(count("*").alias("matched_count"), total("benefit").alias("coupon_cost"))
        .withColumn(
            "revenue", col("amount") * (col("matched_count") / redemptions_per_order)
        )
        .groupBy("coupon_identifier")
        .agg(*sum_columns("matched_count", "coupon_cost", "revenue"))
    )
    return sum_by_group(per_coupon, coupons, []).withColumn(
        "revenue_per_cost", ratio("revenue", "coupon_cost")
    )


def issue_to_order_funnel(
    issuances: DataFrame,
    coupons: DataFrame,
    orders: DataFrame,
    horizons: Sequence[int] = (4, 7, 10),
) -> DataFrame:
    """Count coupons whose holder placed their next order within each horizon, per issue week and group."""
    user_issuances = issuances.dropna(subset="user_identifier")
    with_next_order = asof_join(
        user_issuances.select(
            "user_identifier", "identifier", "coupon_identifier", "got_date"
        ),
        orders.select("user_identifier", "order_id", "created_date"),
        "user_identifier",
        row_order=("got_date", "identifier"),
        event_order=("created_date", "order_id"),
        sides=["later"],
    )
    issued_day = local_day("got_date")
    lag_days = datediff(local_day("later.created_date"), issued_day)
    per_coupon = with_next_order.groupBy(
        week_of(issued_day).alias("issue_week"), "coupon_identifier"
    ).agg(count("*").alias("issued_count"), *horizon_counts(lag_days, horizons))
    return sum_by_group(per_coupon, coupons, ["issue_week"])
