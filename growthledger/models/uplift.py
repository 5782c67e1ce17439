"""Estimate incremental orders per coupon group by comparing recipients with stratified controls."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    isnotnull,
    lead,
    least,
    length,
    lit,
    posexplode,
    split,
    sqrt,
    struct,
    when,
)

from growthledger.coupons.joins import GROUP_KEY, with_group
from growthledger.coupons.measures import is_used
from growthledger.functions.days import day_literal, minute_of_day
from growthledger.functions.measures import coalesce_zero, ratio, total, sum_columns
from growthledger.operators.reshape import union_by_name
from growthledger.operators.sizing import repartition_and_join, spread
from growthledger.storage.folders import materialize

# Issue kinds initiated by the service. Members who claim a coupon already intend to order (self-selection bias).
PUSHED_KINDS = ("AUTO", "MANUAL")

_MAX_BUCKET = 8
_MINUTES_PER_DAY = 24 * 60
_STRATUM_KEYS = ["day", "tenure", "habit"]
_SUM_COLUMNS = ("members", "same_day", "later", "squares")


def _log2_bucket(count: Column) -> Column:
    """Map counts 0, 1, 2-3, 4-7, ... to buckets 0, 1, 2, 3, ..., capped at _MAX_BUCKET."""
    return when(count > 0, least(length(F.bin(count)), lit(_MAX_BUCKET))).otherwise(0)


def _remaining_order_shares(orders: DataFrame) -> Column:
    """Return an array of the share of orders placed at or after each minute of the day, with a trailing 0."""
    order_counts = np.zeros(_MINUTES_PER_DAY + 1)
    for minute, count in (
        orders.groupBy(minute_of_day("created_date")).count().collect()
    ):
        order_counts[minute] = count
    shares = np.cumsum(order_counts[::-1])[::-1] / max(order_counts.sum(), 1)
    return split(lit(",".join(map(str, shares))), ",").cast("array<double>")


def _build_treatments(
    issuances: DataFrame, coupons: DataFrame, issue_history: DataFrame
) -> DataFrame:
    """Aggregate pushed coupons into a `gift` struct per user, `day` and group: first issue minute and redeemed cost."""
    pushed_ids = issue_history.filter(col("issue_kind").isin(*PUSHED_KINDS)).select(
        "issued_coupon_identifier"
    )
    issued = with_group(issuances, coupons).select(
        "identifier",
        "user_identifier",
        col("issued_day").alias("day"),
        GROUP_KEY,
        minute_of_day("got_date").alias("minute"),
        when(is_used(), col("benefit")).alias("cost"),
    )
    pushed = repartition_and_join(
        issued, pushed_ids.toDF("identifier"), "identifier", "left_semi"
    )
    treatment = struct(
        GROUP_KEY,
        F.min("minute").alias("gift_minute"),
        total("cost").alias("coupon_cost"),
    )
    return (
        spread(pushed, "user_identifier", "day")
        .groupBy("user_identifier", "day", GROUP_KEY)
        .agg(treatment.alias("gift"))
    )


def _member_intervals(
    members: DataFrame,
    orders: DataFrame,
    treatments: DataFrame,
    lookback_days: int,
    outcome_days: int,
) -> DataFrame:
    """Split each member's history into intervals of constant state, from `day` to `next_day`.

    Each interval has the member's stratum, the `same_day` and `later` order counts of the outcome window
    starting on `day`, and any treatment (`gift`) that day. Additional same-day treatments get zero-length intervals.
    Each order changes the counts on only a few days, which avoids generating a row per member and calendar day.
    Those change rows are exploded after repartitioning by member, so they are never shuffled.
    """
    order_times = orders.select(
        "user_identifier",
        col("order_day").alias("day"),
        minute_of_day("created_date").alias("minute"),
    )
    per_minute = (
        spread(order_times, "user_identifier", "day")
        .groupBy("user_identifier", "day", "minute")
        .count()
    )
    per_day = per_minute.groupBy("user_identifier", "day").agg(
        F.sum("count").alias("orders"),
        collect_list(struct("minute", "count")).alias("minutes"),
    )
    events = spread(
        union_by_name(per_day, treatments, members.withColumn("age", lit(0))),
        "user_identifier",
    )
    # Steps 0-4: orders enter the outcome window, are placed, enter the lookback window, reach its oldest day, exit it.
    day_offsets = (
        when(
            isnotnull("orders"),
            lit([1 - outcome_days, 0, 1, lookback_days, lookback_days + 1]),
        )
        .when(isnotnull("age"), lit([0, *(2**bucket for bucket in range(_MAX_BUCKET))]))
        .otherwise(lit([0]))
    )
    member_window = Window.partitionBy("user_identifier").orderBy("day")
    same_day_window = member_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        events.select("*", posexplode(day_offsets).alias("step", "shift"))
        .selectExpr(
            "user_identifier",
            "day + shift AS day",
            "CASE step WHEN 0 THEN orders WHEN 1 THEN -orders END AS later",
            "CASE step WHEN 2 THEN orders WHEN 4 THEN -orders END AS earlier",
            "IF(step = 1, minutes, NULL) AS minutes",
            "IF(step = 3, minutes, NULL) AS oldest_minutes",
            "age + shift AS age",
            "signup_minute",
            "gift",
        )
        .select(
            "day",
            "gift",
            *[
                F.max(name).over(same_day_window).alias(name)
                for name in ("minutes", "oldest_minutes", "signup_minute")
            ],
            lead("day").over(member_window).alias("next_day"),
            F.max("age").over(member_window).alias("age"),
            *[
                coalesce_zero(F.sum(name).over(member_window)).alias(name)
                for name in ("earlier", "later")
            ],
        )
        .filter(
            "age IS NOT NULL AND (gift IS NOT NULL OR next_day IS DISTINCT FROM day)"
        )
        .withColumn("same_day", _cumulative_orders(lit(_MINUTES_PER_DAY)))
        .withColumns(
            {"tenure": _log2_bucket(col("age")), "habit": _log2_bucket(col("earlier"))}
        )
        .withColumns(
            {"members": lit(1), "squares": F.pow(col("same_day") + col("later"), 2)}
        )
    )


def _cumulative_orders(cutoff_minute: Column, minutes_col: str = "minutes") -> Column:
    """Count a member's orders for the day up to and including `cutoff_minute`."""
    minute_counts = F.filter(minutes_col, lambda x: x.minute <= cutoff_minute)
    return coalesce_zero(
        aggregate(minute_counts, lit(0).cast("long"), lambda acc, x: acc + x["count"])
    )


def _aggregate_strata(intervals: DataFrame, required_strata: DataFrame) -> DataFrame:
    """Total _SUM_COLUMNS per stratum as a running sum of member entries and exits, for at least `required_strata`."""
    exits = intervals.dropna(subset="next_day").withColumn("day", col("next_day"))
    deltas = union_by_name(
        intervals,
        exits.withColumns({name: -col(name) for name in _SUM_COLUMNS}),
        required_strata.select(_STRATUM_KEYS),
    )
    running_window = Window.partitionBy("tenure", "habit").orderBy("day")
    daily = deltas.groupBy(_STRATUM_KEYS).agg(*sum_columns(*_SUM_COLUMNS))
    return daily.select(
        *_STRATUM_KEYS,
        *[
            F.sum(name).over(running_window).alias(f"all_{name}")
            for name in _SUM_COLUMNS
        ],
    )


def group_uplift(
    signups: DataFrame,
    orders: DataFrame,
    issuances: DataFrame,
    coupons: DataFrame,
    issue_history: DataFrame,
    as_of: date,
    lookback_days: int = 28,
    outcome_days: int = 14,
) -> DataFrame:
    """Estimate each group's incremental orders from pushed coupons, with standard error and cost per incremental order.

    A recipient is a member who was issued the group's coupons on a given day. Their outcome is the number of
    orders after the minute of the first such coupon, through `outcome_days` calendar days. Controls are members
    who received none that day and are in the same stratum: similar tenure, and a similar order count in the
    preceding `lookback_days`, which for a recipient end at the issue time. Same-day control orders are
    prorated by the share of orders typically placed after that minute.
    Recipients are included only if their outcome window is complete by `as_of` and they have at least one control.

    This is an observational estimate. Targeting on anything other than tenure and order frequency confounds it,
    and controls who receive the group's coupons a few days later bias it downward. `holdout_lift` has neither bias.
    """
    members = signups.select(
        "user_identifier",
        col("signup_day").alias("day"),
        minute_of_day("signup_at").alias("signup_minute"),
    )
    treatments = _build_treatments(issuances, coupons, issue_history)
    is_complete = col("day") <= day_literal(as_of - timedelta(days=outcome_days - 1))
    intervals = materialize(
        _member_intervals(
            members, orders, treatments, lookback_days, outcome_days
        ).filter(is_complete)
    )

    remaining_shares = _remaining_order_shares(orders)
    # On their sign-up day, members cannot order before the sign-up minute.
    start_minute = when(col("age") == 0, col("signup_minute")).otherwise(0)
    rest_of_day = least(
        coalesce_zero(
            ratio(
                remaining_shares[col("gift_minute") + 1], remaining_shares[start_minute]
            )
        ),
        lit(1.0),
    )
    pre_treatment_orders, aged_out_orders = (
        _cumulative_orders(col("gift_minute"), name)
        for name in ("minutes", "oldest_minutes")
    )
    treated = intervals.filter("gift IS NOT NULL").select("*", "gift.*")
    treated_outcomes = treated.select(
        GROUP_KEY,
        "day",
        "tenure",
        _log2_bucket(col("earlier") + pre_treatment_orders - aged_out_orders).alias(
            "habit"
        ),
        lit(1).alias("recipients"),
        (col("same_day") - pre_treatment_orders + col("later")).alias("orders"),
        rest_of_day.alias("rest_of_day"),
        "coupon_cost",
    )

    # Here _SUM_COLUMNS cover the group's recipients, who are excluded from the controls of their start-of-day stratum.
    recipients = col("recipients")
    controls = col("all_members") - col("members")
    expected_orders = (
        expr(
            "recipients * (all_later - later) + rest_of_day * (all_same_day - same_day)"
        )
        / controls
    )
    variance = expr(
        "abs(all_squares / all_members - pow((all_same_day + all_later) / all_members, 2))"
    )
    incremental_orders = col("extra_orders")
    return (
        union_by_name(
            treated_outcomes, treated.select(GROUP_KEY, *_STRATUM_KEYS, *_SUM_COLUMNS)
        )
        .groupBy(GROUP_KEY, *_STRATUM_KEYS)
        .agg(
            *sum_columns(
                *_SUM_COLUMNS, "recipients", "orders", "rest_of_day", "coupon_cost"
            )
        )
        .join(_aggregate_strata(intervals, treated_outcomes), _STRATUM_KEYS)
        .filter((recipients > 0) & (controls > 0))
        .groupBy(GROUP_KEY)
        .agg(
            F.sum(recipients).alias("recipients"),
            F.sum("orders").alias("observed_orders"),
            F.sum(expected_orders).alias("expected_orders"),
            F.sum(col("orders") - expected_orders).alias("extra_orders"),
            sqrt(F.sum(variance * recipients * (1 + recipients / controls))).alias(
                "standard_error"
            ),
            *sum_columns("coupon_cost"),
        )
        .withColumn(
            "cost_per_extra_order",
            when(incremental_orders > 0, ratio("coupon_cost", incremental_orders)),
        )
    )
