"""Funnels and buyer order sessions, updated incrementally from streams of sign-ups and qualifying orders."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, window

from growthledger.buyers.funnels import (
    FIRST_ORDER_HORIZONS,
    REORDER_HORIZONS,
    funnel_counts,
    repeat_order_funnel,
)
from growthledger.buyers.history import earliest_orders
from growthledger.functions.days import hours
from growthledger.functions.measures import total, sum_columns
from growthledger.operators.reshape import union_by_name
from growthledger.storage.facts import FactTable
from growthledger.storage.table import Batch
from growthledger.streaming.live import LiveTable
from growthledger.streaming.rollup import IncrementalRollup

SESSION_GAP_HOURS = 14 * 24


def live_first_order_funnel(
    signups: DataFrame,
    orders: DataFrame,
    folder: str,
    horizons: Sequence[int] = FIRST_ORDER_HORIZONS,
) -> LiveTable:
    """Build the live first-order funnel, including empty cohorts. An order may arrive before its user's sign-up."""

    def get_earliest_days(facts: DataFrame) -> DataFrame:
        return facts.groupBy("user_identifier").agg(
            *[F.min(name).alias(name) for name in ("cohort_day", "order_day")]
        )

    def compute_funnel(users: DataFrame) -> DataFrame:
        lag_days = datediff("order_day", "cohort_day")
        return funnel_counts(
            users.dropna(subset="cohort_day"), ["cohort_day"], lag_days, horizons
        )

    events = union_by_name(
        signups.select("user_identifier", col("signup_day").alias("cohort_day")),
        orders.select("user_identifier", "order_day"),
    )
    return IncrementalRollup(
        events, folder, "user_identifier", get_earliest_days, compute_funnel
    ).live()


def live_repeat_order_funnel(
    orders: DataFrame, n: int, folder: str, horizons: Sequence[int] = REORDER_HORIZONS
) -> LiveTable:
    """Build the live funnel from order n to n + 1. A late-arriving earlier order can change its buyer's cohort."""
    return IncrementalRollup(
        orders.select("user_identifier", "created_date"),
        folder,
        "user_identifier",
        fold=lambda facts: earliest_orders(facts, n + 1).drop("order_seq"),
        report=lambda facts: repeat_order_funnel(
            facts, n, horizons=horizons, keep_empty_cohorts=True
        ),
    ).live()


def partial_order_sessions(orders: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate each buyer's orders into partial sessions using tumbling windows of `gap_hours`.

    No gap within a window is long enough to end a session, and each buyer has at most one row per window.
    """
    return (
        orders.groupBy("user_identifier", window("created_date", f"{gap_hours} hours"))
        .agg(
            F.min("created_date").alias("spell_start"),
            F.max("created_date").alias("spell_end"),
            count("*").alias("order_count"),
            total("amount").alias("revenue"),
        )
        .drop("window")
    )


def join_spells(pieces: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each buyer's partial sessions that overlap or are at most `gap_hours` apart."""
    user_window = Window.partitionBy("user_identifier").orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "after_gap", col("spell_start") > max_previous_end + hours(gap_hours)
        )
        .withColumn("spell", count_if("after_gap").over(user_window))
        .groupBy("user_identifier", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            *sum_columns("order_count", "revenue"),
        )
        .drop("spell")
    )


def build_live_order_sessions(
    orders: DataFrame, folder: str, gap_hours: int = SESSION_GAP_HOURS
) -> LiveTable:
    """Sessionize each buyer's orders, splitting on gaps over `gap_hours`. A late order may merge two sessions."""
    merge_sessions = partial(join_spells, gap_hours=gap_hours)
    sessions = FactTable(
        orders.sparkSession, f"{folder}/spells", "user_identifier", merge_sessions
    )
    sessions.create(partial_order_sessions(orders, gap_hours))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        sessions.add(partial_order_sessions(batch_df, gap_hours), batch)

    return LiveTable(orders, folder, process_batch, sessions.has_batch, sessions.read)
