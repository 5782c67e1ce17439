"""Conversion from sign-up to first order, and from each order to the next.

Lags are differences between business dates, not 24-hour periods. A funnel's date range selects
its cohorts only; the converting orders may fall outside that range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    product,
    sequence,
    struct,
    when,
    xxhash64,
)

from growthledger.buyers.history import (
    first_order_days,
    with_order_sequence,
    nth_orders,
    capped_order_step,
)
from growthledger.functions.days import (
    DayRange,
    day_literal,
    local_day,
    month_of,
    on_or_before,
)
from growthledger.functions.measures import horizon_counts, horizon_name, ratio
from growthledger.operators.pruning import prefilter_by_ids
from growthledger.operators.reshape import union_by_name
from growthledger.operators.skew import join_lookup

# Conversion horizons used in the funnel spreadsheets, in days.
FIRST_ORDER_HORIZONS = (4, 7, 10)
REORDER_HORIZONS = (4, 7, 10, 14)


def funnel_counts(
    df: DataFrame,
    keys: Sequence[Column | str],
    lag_days: Column | str,
    horizons: Sequence[int],
) -> DataFrame:
    """Compute `cohort_size` and the conversion count within each horizon, grouped by `keys`."""
    return df.groupBy(*keys).agg(
        count("*").alias("cohort_size"), *horizon_counts(lag_days, horizons)
    )


def _daily_funnel(
    df: DataFrame, lag_days: str, horizons: Sequence[int], keep_empty_cohorts: bool
) -> DataFrame:
    counts = funnel_counts(df, ["cohort_day"], lag_days, horizons)
    return (
        counts
        if keep_empty_cohorts
        else counts.filter(col(horizon_name(min(horizons))) > 0)
    )


def _filter_orders_within_horizon(
    orders: DataFrame, days: DayRange | None, horizons: Sequence[int]
) -> DataFrame:
    """Drop orders after the last cohort's longest horizon. Earlier orders are always needed."""
    return (
        orders.filter(
            on_or_before("created_date", days.widened(after=max(0, *horizons)).end)
        )
        if days
        else orders
    )


def first_order_lags(
    signups: DataFrame, orders: DataFrame, days: DayRange | None = None
) -> DataFrame:
    """Return members who signed up in `days`, with `first_order_day` and `lag_days` (null if they have no orders)."""
    if days is not None:
        signups = signups.filter(days.covers("signup_at"))
        orders = prefilter_by_ids(
            orders, "user_identifier", signups.select("user_identifier")
        )
    return (
        signups.select("user_identifier", col("signup_day").alias("cohort_day"))
        .join(first_order_days(orders), "user_identifier", "left")
        .withColumn("lag_days", datediff("first_order_day", "cohort_day"))
    )


def first_order_funnel(
    signups: DataFrame,
    orders: DataFrame,
    days: DayRange | None = None,
    horizons: Sequence[int] = FIRST_ORDER_HORIZONS,
    keep_empty_cohorts: bool = False,
) -> DataFrame:
    """Count members and first-order conversions within each horizon, by sign-up day.

    To match the spreadsheets, days with no conversions within the shortest horizon are dropped
    unless `keep_empty_cohorts` is set.
    """
    cohorts = first_order_lags(
        signups, _filter_orders_within_horizon(orders, days, horizons), days
    )
    return _daily_funnel(cohorts, "lag_days", horizons, keep_empty_cohorts)


def repeat_order_funnel(
    orders: DataFrame,
    n: int,
    days: DayRange | None = None,
    horizons: Sequence[int] = REORDER_HORIZONS,
    keep_empty_cohorts: bool = False,
) -> DataFrame:
    """Count buyers and those who reordered within each horizon, by the day of their n-th order.

    Empty cohorts are handled as in `first_order_funnel`.
    """
    cohorts = nth_orders(_filter_orders_within_horizon(orders, days, horizons), n, days)
    return _daily_funnel(cohorts, "gap_days", horizons, keep_empty_cohorts)


def repeat_order_funnel_by_step(
    orders: DataFrame, horizons: Sequence[int] = REORDER_HORIZONS
) -> DataFrame:
    """Compute the repeat-order funnel for all order numbers, including empty cohorts."""
    keys = [
        capped_order_step("order_seq").alias("step"),
        col("order_day").alias("cohort_day"),
    ]
    return funnel_counts(
        with_order_sequence(orders),
        keys,
        datediff(local_day("next_time"), "order_day"),
        horizons,
    )


def duplicate_order_impact(orders: DataFrame, horizon_days: int = 4) -> DataFrame:
    """Measure how much duplicate orders inflate second-order conversion, by month of first order.

    The funnel counts two orders with the same user and timestamp as an immediate reorder.
    """

    def count_conversions(df: DataFrame, output_column: str) -> DataFrame:
        month = month_of("cohort_day").alias("cohort_month")
        counts = funnel_counts(nth_orders(df, 1), [month], "gap_days", [horizon_days])
        return counts.withColumnRenamed(horizon_name(horizon_days), output_column)

    deduplicated_orders = orders.select("user_identifier", "created_date").distinct()
    return (
        count_conversions(orders, "reported_returns")
        .join(
            count_conversions(deduplicated_orders, "true_returns"),
            ["cohort_month", "cohort_size"],
        )
        .withColumn(
            "overstatement",
            ratio(col("reported_returns") - col("true_returns"), "true_returns"),
        )
    )


def funnel_by_first_incentive(
    orders: DataFrame,
    redemptions: DataFrame,
    campaign_spends: DataFrame,
    horizons: Sequence[int] = REORDER_HORIZONS,
) -> DataFrame:
    """Compute monthly second-order conversion by the incentive type redeemed on the buyer's first order day."""
    key_columns = ["user_identifier", col("used_day").alias("cohort_day")]
    incentives = (
        union_by_name(
            redemptions.select(*key_columns, lit(True).alias("coupon")),
            campaign_spends.filter("used_point > 0").select(
                *key_columns, lit(True).alias("points")
            ),
        )
        .groupBy("user_identifier", "cohort_day")
        .agg(bool_or("coupon").alias("coupon"), bool_or("points").alias("points"))
    )
    coupon, points = col("coupon"), col("points")
    incentive = (
        when(coupon & points, "both")
        .when(coupon, "coupon")
        .when(points, "points")
        .otherwise("none")
    )
    buyers = nth_orders(orders, 1).join(
        incentives, ["user_identifier", "cohort_day"], "left"
    )
    keys = [month_of("cohort_day").alias("cohort_month"), incentive.alias("incentive")]
    return funnel_counts(buyers, keys, "gap_days", horizons)


def _lags_as_of(signups: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    return first_order_lags(
        signups.filter(on_or_before("signup_at", as_of)),
        orders.filter(on_or_before("created_date", as_of)),
    )


def matured_rates(
    signups: DataFrame,
    orders: DataFrame,
    as_of: date,
    horizons: Sequence[int] = FIRST_ORDER_HORIZONS,
    pooled_horizon: int = 7,
) -> DataFrame:
    """Compute daily first-order conversion rates, which are null until the cohort's full horizon has elapsed.

    The pooled rate smooths the `pooled_horizon` rate over a trailing 7-day window of cohorts.
    """

    def mask_immature_rate(horizon: int, rate: Column) -> Column:
        return when(date_add("cohort_day", horizon) <= day_literal(as_of), rate)

    daily = funnel_counts(
        _lags_as_of(signups, orders, as_of), ["cohort_day"], "lag_days", horizons
    )
    daily_with_pooled_rate = (
        daily.withColumn(
            "week_end", explode(sequence("cohort_day", date_add("cohort_day", 6)))
        )
        .groupBy("week_end")
        .agg(
            F.max(
                when(col("week_end") == col("cohort_day"), struct(*daily.columns))
            ).alias("last_day"),
            ratio(F.sum(horizon_name(pooled_horizon)), F.sum("cohort_size")).alias(
                "pooled"
            ),
        )
        .dropna(subset="last_day")
        .select("last_day.*", "pooled")
    )
    return daily_with_pooled_rate.select(
        "cohort_day",
        "cohort_size",
        *[
            mask_immature_rate(days, ratio(horizon_name(days), "cohort_size")).alias(
                f"rate_{days}d"
            )
            for days in horizons
        ],
        mask_immature_rate(pooled_horizon, col("pooled")).alias(
            f"pooled_rate_{pooled_horizon}d"
        ),
    )


def first_order_survival(
    signups: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days to first order for each sign-up month.

    Members with no order by `as_of` are right-censored at their account age to avoid bias against recent cohorts.
    """
    has_ordered = col("first_order_day").isNotNull()
    duration = greatest(
        datediff(coalesce("first_order_day", day_literal(as_of)), "cohort_day"), lit(0)
    )
    event_counts = (
        _lags_as_of(signups, orders, as_of)
        .groupBy(
            month_of("cohort_day").alias("cohort_month"), duration.alias("lag_days")
        )
        .agg(
            count_if(has_ordered).alias("converted"),
            count_if(~has_ordered).alias("censored"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    at_risk = F.sum(col("converted") + col("censored")).over(
        cohort_window.orderBy(desc("lag_days"))
    )
    survival = product(1 - col("converted") / col("at_risk")).over(
        cohort_window.orderBy("lag_days")
    )
    return event_counts.select(
        "cohort_month", "lag_days", at_risk.alias("at_risk"), "converted", "censored"
    ).withColumn("survival", survival)


def sample_members(
    signups: DataFrame, orders: DataFrame, fraction: float = 0.1, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return a deterministic sample of members and all of their orders.

    Sampling on a hash of the user id filters both tables at scan time, before any shuffle.
    """
    in_sample = (
        pmod(xxhash64("user_identifier", lit(seed)), lit(1_000_000))
        < fraction * 1_000_000
    )
    members = signups.filter(in_sample)
    return members, join_lookup(
        orders.filter(in_sample),
        members.select("user_identifier"),
        "user_identifier",
        "left_semi",
    )


def sampled_rates(
    signups: DataFrame,
    sampled_members: DataFrame,
    sampled_orders: DataFrame,
    horizons: Sequence[int] = FIRST_ORDER_HORIZONS,
) -> DataFrame:
    """Return the exact cohort size and sample-based first-order conversion rates for each sign-up month."""
    sizes = signups.groupBy(month_of("signup_day").alias("cohort_month")).agg(
        count("*").alias("cohort_size")
    )
    lags = first_order_lags(sampled_members, sampled_orders)
    estimated_rates = funnel_counts(
        lags, [month_of("cohort_day").alias("cohort_month")], "lag_days", horizons
    ).select(
        "cohort_month",
        col("cohort_size").alias("sampled_users"),
        *[
            ratio(horizon_name(days), "cohort_size").alias(f"rate_{days}d")
            for days in horizons
        ],
    )
    return sizes.join(estimated_rates, "cohort_month", "left").fillna(
        {"sampled_users": 0}
    )
