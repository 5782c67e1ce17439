"""Buyer activity, retention, reactivation and churn metrics.

Orders are first deduplicated to one row per buyer and day or week. This bounds each buyer's window
partition by the number of calendar periods, regardless of their order count.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from growthledger.functions.days import (
    DayRange,
    day_literal,
    on_or_before,
    week_of,
    weeks_between,
)
from growthledger.functions.measures import (
    distinct_estimate,
    distinct_sketch,
    ratio,
    total,
    sum_columns,
)
from growthledger.operators.calendar import fill_calendar, explode_days
from growthledger.operators.reshape import union_by_name
from growthledger.storage.folders import materialize


def active_periods(orders: DataFrame, period: Column) -> DataFrame:
    """Return one row per buyer and active `period`, with the buyer's `previous` and `next` active periods."""
    buyer_window = Window.partitionBy("user_identifier").orderBy("period")
    periods = orders.select("user_identifier", period.alias("period")).distinct()
    return periods.withColumns(
        {
            "previous": lag("period").over(buyer_window),
            "next": lead("period").over(buyer_window),
        }
    )


def active_buyers(orders: DataFrame, days: DayRange) -> DataFrame:
    """Return the distinct users with an order in `days`."""
    return (
        orders.filter(days.covers("created_date")).select("user_identifier").distinct()
    )


def _filter_orders_with_lookback(
    orders: DataFrame, days: DayRange, period_days: int
) -> DataFrame:
    """Filter to orders within a trailing window of `period_days` ending on any day in `days`."""
    whole_days = DayRange(days.start, days.end, strict_days=True)
    return orders.filter(
        whole_days.covers("created_date", lookback_days=period_days - 1)
    )


def rolling_buyers(
    orders: DataFrame, days: DayRange, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling distinct buyers per day, and stickiness as the ratio of the shortest to longest window.

    Each active day counts its buyer until the window expires or the buyer's next active day begins.
    These intervals never overlap, so sums can replace distinct counts, and active days are
    pre-aggregated before being exploded into report days.
    """
    min_period = min(periods)
    max_period = max(periods)
    coverage_days = least(datediff("next", "period"), lit(max_period))
    interval_counts = (
        active_periods(
            _filter_orders_with_lookback(orders, days, max_period), col("order_day")
        )
        .groupBy("period", date_add("period", coverage_days - 1).alias("last_day"))
        .agg(count("*").alias("buyers"))
    )
    age_days = datediff("report_day", "period")
    daily = (
        explode_days(interval_counts, "period", "last_day", days)
        .groupBy("report_day")
        .agg(
            *[
                total("buyers", age_days < period_days).alias(f"buyers_{period_days}d")
                for period_days in periods
            ]
        )
    )
    return fill_calendar(daily, days).withColumn(
        "stickiness", ratio(f"buyers_{min_period}d", f"buyers_{max_period}d")
    )


def approx_rolling_buyers(
    orders: DataFrame, days: DayRange, periods: Sequence[int] = (30, 90)
) -> DataFrame:
    """Count orders and estimate distinct buyers per day and trailing window. Only daily sketches are shuffled."""
    daily_sketches = materialize(
        _filter_orders_with_lookback(orders, days, max(periods))
        .groupBy("order_day")
        .agg(
            count("*").alias("order_count"),
            distinct_sketch("user_identifier").alias("buyers"),
        )
    )

    def aggregate_trailing_window(period_days: int) -> DataFrame:
        merged = (
            explode_days(
                daily_sketches,
                "order_day",
                date_add("order_day", period_days - 1),
                days,
            )
            .groupBy("report_day")
            .agg(
                *sum_columns("order_count"),
                distinct_estimate("buyers").alias("approx_buyers"),
            )
        )
        filled = fill_calendar(merged, days)
        return filled.select(
            "report_day",
            lit(period_days).alias("period_days"),
            "order_count",
            "approx_buyers",
        )

    return union_by_name(*map(aggregate_trailing_window, periods))


def growth_accounting(orders: DataFrame, days: DayRange) -> DataFrame:
    """Count new, retained, returning and churned buyers, week over week, for each week that overlaps `days`."""
    week = col("period")
    is_retained = col("previous") == date_sub(week, 7)
    status = (
        when(isnull("previous"), "new")
        .when(is_retained, "retained")
        .otherwise("returning")
    )
    next_week = date_add(week, 7)
    churns_next_week = ~next_week.eqNullSafe(col("next"))
    transitions = array(
        struct(week.alias("week_start"), status.alias("move")),
        struct(
            next_week.alias("week_start"),
            when(churns_next_week, "churned").alias("move"),
        ),
    )
    transition = col("move")
    weekly = (
        active_periods(orders, week_of("order_day"))
        .select(inline(transitions))
        .groupBy("week_start")
        .agg(
            count_if(transition != "churned").alias("active_users"),
            *[
                count_if(transition == name).alias(f"{name}_users")
                for name in ("new", "retained", "returning", "churned")
            ],
        )
    )
    weeks = DayRange(days.start - timedelta(days=days.start.weekday()), days.end)
    return fill_calendar(weekly, weeks, "week_start", step_days=7).withColumn(
        "quick_ratio", ratio(col("new_users") + col("returning_users"), "churned_users")
    )


def weekly_retention(signups: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that ordered in each week, through the week of `as_of`."""
    as_of_week_end = as_of + timedelta(days=6 - as_of.weekday())
    members = signups.filter(on_or_before("signup_at", as_of_week_end)).select(
        "user_identifier", week_of("signup_day").alias("cohort_week")
    )
    active_counts = (
        orders.select("user_identifier", week_of("order_day").alias("week"))
        .distinct()
        .join(members, "user_identifier")
        .groupBy(
            "cohort_week", weeks_between("cohort_week", "week").alias("week_offset")
        )
        .agg(count("*").alias("active_users"))
    )
    offsets = sequence(
        lit(0), weeks_between("cohort_week", week_of(day_literal(as_of)))
    )
    return (
        members.groupBy("cohort_week")
        .agg(count("*").alias("cohort_size"))
        .withColumn("week_offset", explode(offsets))
        .join(active_counts, ["cohort_week", "week_offset"], "left")
        .fillna({"active_users": 0})
        .withColumn("retention", ratio("active_users", "cohort_size"))
    )
