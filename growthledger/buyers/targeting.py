"""Buyer profiling and segmentation for offer targeting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, datediff, lit

from growthledger.coupons.measures import is_used
from growthledger.functions.days import day_literal, on_or_before
from growthledger.functions.measures import total
from growthledger.operators.quantiles import exact_percentiles
from growthledger.storage.folders import materialize

_QUINTILES = (20, 40, 60, 80)


def buyer_profiles(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's `recency_days`, `frequency` and `monetary` value from orders through `as_of`."""
    return (
        orders.filter(on_or_before("created_date", as_of))
        .groupBy("user_identifier")
        .agg(
            datediff(day_literal(as_of), F.max("order_day")).alias("recency_days"),
            count("*").alias("frequency"),
            total("amount").alias("monetary"),
        )
    )


def with_coupon_counts(users: DataFrame, issued_coupons: DataFrame) -> DataFrame:
    """Add `coupons_used` and `coupons_available` to a DataFrame with one row per user."""
    counts = (
        issued_coupons.filter(col("status").isin("USED", "AVAILABLE"))
        .groupBy("user_identifier")
        .agg(
            count_if(is_used()).alias("coupons_used"),
            count_if(~is_used()).alias("coupons_available"),
        )
    )
    return users.join(counts, "user_identifier", "left").fillna(
        {"coupons_used": 0, "coupons_available": 0}
    )


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value: 1, plus 1 per full 20% ranked lower.

    This is equivalent to counting the quintile thresholds a value exceeds, so twelve exact thresholds
    replace three global rankings, and ties get the same score.
    """
    profiles = materialize(buyer_profiles(orders, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metric_values = profiles.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    thresholds = {name: [] for name in metrics}
    for row in exact_percentiles(metric_values, "score", "merit", _QUINTILES).collect():
        thresholds[row.score] = [row[f"p{percentile}"] for percentile in _QUINTILES]
    return profiles.withColumns(
        {
            name: sum(
                ((metric > threshold).cast("int") for threshold in thresholds[name]),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def lapsed_buyers(
    members: DataFrame,
    orders: DataFrame,
    issued_coupons: DataFrame,
    as_of: date,
    idle_days: int = 14,
) -> DataFrame:
    """Return members whose last order was more than `idle_days` before `as_of` and who have no available coupon."""
    inactive_buyers = buyer_profiles(orders, as_of).filter(
        col("recency_days") > idle_days
    )
    return (
        with_coupon_counts(
            inactive_buyers.join(members, "user_identifier", "left_semi"),
            issued_coupons,
        )
        .filter("coupons_available = 0")
        .select(
            "user_identifier",
            col("frequency").alias("order_count"),
            date_sub(day_literal(as_of), "recency_days").alias("last_order_day"),
            col("recency_days").alias("idle_days"),
            "coupons_used",
        )
    )
