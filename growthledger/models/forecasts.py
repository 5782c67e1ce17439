"""Forecasts of buyer revenue and coupon group spend."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    try_divide,
    weekday,
    when,
)

from growthledger.coupons.joins import GROUP_KEY
from growthledger.functions.days import day_literal, on_or_before
from growthledger.functions.measures import coalesce_zero, ratio, total
from growthledger.models import linear
from growthledger.models.linear import log_scale
from growthledger.storage.folders import materialize

# Prior weight, in orders, used to shrink a buyer's mean order value toward the mean across buyers.
PRIOR_ORDERS = 3

# A group's smoothing half-life spans about this many redemptions, clamped to these bounds in days.
REDEMPTION_WINDOW_SIZE = 300
HALF_LIFE_DAYS = (3, 14)
PROFILE_WEEKS = 8

_PACE_FEATURES = ("few_orders", "idle_days", "tenure", "missed_orders")


def _buyer_features_as_of(
    members: DataFrame, orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build order rate features for members who had ordered by `cutoff`, with labels from the following horizon."""
    days_ago = datediff(day_literal(cutoff), "order_day")
    is_past = days_ago >= 0
    is_recent = days_ago.between(0, horizon_days - 1)
    is_future = days_ago < 0
    buyers = (
        orders.filter(
            on_or_before("created_date", cutoff + timedelta(days=horizon_days))
        )
        .groupBy("user_identifier")
        .agg(
            count_if(is_past).alias("orders"),
            total("amount", is_past & (col("amount") > 0)).alias("revenue"),
            count_if(is_recent).alias("recent_orders"),
            total("amount", is_recent).alias("past_revenue"),
            F.max(days_ago).alias("days_since_first"),
            F.min(when(is_past, days_ago)).alias("days_since_last"),
            count_if(is_future).alias("later_orders"),
            total("amount", is_future).alias("actual_revenue"),
        )
        .filter("orders > 0")
        .join(members, "user_identifier", "left_semi")
    )
    recency = col("days_since_last")
    tenure = least(col("days_since_first") + 1, lit(horizon_days))
    # Smooth rates with two extra weeks of exposure, so that a first order yesterday doesn't imply one order per day.
    rate_while_active = col("orders") / (col("days_since_first") - recency + 14)
    return buyers.withColumns(
        {
            "pace": log(horizon_days * (col("recent_orders") + 0.5) / (tenure + 14)),
            "few_orders": 1 / col("orders"),
            "idle_days": log_scale(least(recency, lit(2 * horizon_days))),
            "tenure": log_scale(tenure),
            "missed_orders": log_scale(recency * rate_while_active),
        }
    )


def train_buyer_value(
    members: DataFrame,
    orders: DataFrame,
    cutoff: date,
    horizon_days: int,
    model_path: str,
) -> None:
    """Train a Poisson model of order counts from recent order rates, with labels from the horizon ending at `cutoff`."""
    training_df = _buyer_features_as_of(
        members, orders, cutoff - timedelta(days=horizon_days), horizon_days
    )
    linear.train(
        training_df,
        model_path,
        "poisson",
        "later_orders",
        _PACE_FEATURES,
        offset="pace",
    )


def forecast_buyer_value(
    members: DataFrame,
    orders: DataFrame,
    cutoff: date,
    horizon_days: int,
    model_path: str,
) -> DataFrame:
    """Return each buyer's revenue in the horizon up to `cutoff`, and actual and predicted revenue in the next.

    The forecast is the saved model's expected order count times the buyer's smoothed mean order value.
    """
    buyers = materialize(_buyer_features_as_of(members, orders, cutoff, horizon_days))
    prior_mean = buyers.agg(avg(col("revenue") / col("orders"))).scalar()
    order_value = (col("revenue") + PRIOR_ORDERS * prior_mean) / (
        col("orders") + PRIOR_ORDERS
    )
    return linear.predict(buyers, model_path).select(
        "user_identifier",
        "past_revenue",
        "actual_revenue",
        (col("prediction") * order_value).alias("predicted_revenue"),
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return greatest(least(value, lit(upper)), lit(lower))


def forecast_group_spend(
    daily_spend: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return each group's forecast and actual daily spend for the days after `cutoff`.

    The forecast is the group's recent weekly level, distributed by the day-of-week seasonality of all groups.
    The level is an exponentially weighted mean whose half-life shortens as volume grows: low-volume
    groups need weeks of data to smooth out noise, while high-volume groups can track their campaigns.
    """
    window_days = 7 * PROFILE_WEEKS
    cutoff_day = day_literal(cutoff)
    days_ago = datediff(cutoff_day, "used_day")
    spend = greatest("used_amount", lit(0))
    weekday_profile = (
        daily_spend.filter(days_ago.between(0, window_days - 1))
        .groupBy(weekday("used_day").alias("weekday"))
        .agg(F.sum(spend).alias("weekday_spend"))
    )
    date_spine = sequence(
        date_sub(cutoff_day, window_days - 1), date_add(cutoff_day, horizon_days)
    )
    group_window = Window.partitionBy(GROUP_KEY)
    redemptions_per_day = (
        F.sum(when(days_ago >= 0, col("used_count"))).over(group_window) / window_days
    )
    half_life = _clamp(
        try_divide(lit(REDEMPTION_WINDOW_SIZE), redemptions_per_day), *HALF_LIFE_DAYS
    )
    weight = col("weight")
    share = ratio(
        F.sum(weight * spend).over(group_window),
        F.sum(weight * col("weekday_spend")).over(group_window),
    )
    return (
        daily_spend.filter(days_ago >= 0)
        .select(GROUP_KEY)
        .distinct()
        .withColumn("used_day", explode(date_spine))
        .withColumn("weekday", weekday("used_day"))
        .join(daily_spend, [GROUP_KEY, "used_day"], "left")
        .join(weekday_profile, "weekday", "left")
        .withColumn("weight", when(days_ago >= 0, F.pow(0.5, days_ago / half_life)))
        .withColumn("forecast_amount", coalesce_zero(share * col("weekday_spend")))
        .filter(days_ago < 0)
        .select(
            GROUP_KEY,
            col("used_day").alias("forecast_day"),
            coalesce_zero("used_amount").alias("actual_amount"),
            "forecast_amount",
        )
    )
