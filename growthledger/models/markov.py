"""Markov chain models for attributing first orders to coupon groups and projecting buyer lifecycle states."""

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from growthledger.coupons.joins import GROUP_KEY, with_group
from growthledger.functions.days import day_literal, week_of, weeks_between
from growthledger.functions.measures import ratio
from growthledger.operators.reshape import union_by_name
from growthledger.operators.skew import get_shuffle_partitions
from growthledger.operators.small import collect_at_most, create_small_df
from growthledger.operators.timeline import (
    with_running_aggregates,
    first_after,
    last_before,
)
from growthledger.storage.folders import materialize

BUYER_STATES = ("prospect", "active", "cooling", "lapsed")
PROSPECT, ACTIVE, COOLING, LAPSED = range(len(BUYER_STATES))
COOLING_WEEKS = 2

# Target number of groups per attribution task, which limits replication of the chain when there are few groups.
GROUPS_PER_TASK = 64

# The solver restarts after storing this many search directions, each a vector with one value per group.
_MAX_SEARCH_DIRECTIONS = 64


def group_transitions(
    signups: DataFrame, orders: DataFrame, issuances: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Count the transitions between coupon groups on members' paths to their first order.

    A transition goes from the `previous` group (null at the start) to either a group or a terminal
    state, whose outcome is in `converted`. The terminal event is added to the member's timeline with
    the coupons, so a coupon is on a path if and only if a terminal event follows it.
    """
    first_orders = orders.groupBy("user_identifier").agg(
        F.min("created_date").alias("time")
    )
    terminal_events = signups.join(first_orders, "user_identifier", "left").select(
        "user_identifier",
        isnull("time").alias("never"),
        "time",
        isnotnull("time").alias("converted"),
    )
    touchpoints = with_group(
        issuances.dropna(subset="user_identifier"), coupons
    ).select(
        "user_identifier",
        lit(False).alias("never"),
        col("got_date").alias("time"),
        "identifier",
        GROUP_KEY,
    )
    transitions = with_running_aggregates(
        union_by_name(touchpoints, materialize(terminal_events)),
        "user_identifier",
        ["never", "time", "identifier"],
        previous=last_before(GROUP_KEY),
        coming_end=first_after("converted"),
    )
    path_transitions = transitions.filter(
        "converted IS NOT NULL OR coming_end IS NOT NULL"
    )
    return path_transitions.groupBy("previous", GROUP_KEY, "converted").agg(
        F.count("*").alias("steps")
    )


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Return each group's removal effect (the fraction of conversions lost without it) and its share of all effects.

    The loss is the probability of ever reaching the group times the probability of converting from it.
    One sparse linear system per group gives both. Groups are sharded across tasks, and the
    transition counts are replicated to every shard.
    """
    transition_counts = materialize(transitions)
    num_groups, conversions = transition_counts.selectExpr(
        "count(DISTINCT previous)", "sum(IF(converted, steps, 0))"
    ).first()
    num_shards = min(
        num_groups // GROUPS_PER_TASK + 1,
        get_shuffle_partitions(transitions.sparkSession),
    )

    def solve_shard(table: pa.Table) -> pa.Table:
        return _lost_conversions(
            table, slice(table["share"][0].as_py(), None, num_shards)
        )

    replicated = transition_counts.dropna(subset="previous").withColumn(
        "share", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    # Set the partition count explicitly, or AQE would coalesce these small but compute-heavy shards into one task.
    by_shard = replicated.repartition(4 * num_shards, "share").groupBy("share")
    losses = materialize(
        by_shard.applyInArrow(
            solve_shard, f"{GROUP_KEY} BIGINT, touches BIGINT, lost DOUBLE"
        )
    )
    total_lost = losses.agg(F.sum("lost")).scalar()
    effects = {
        "removal_effect": ratio("lost", lit(conversions or 0)),
        "credit_share": ratio("lost", total_lost),
    }
    return losses.withColumns(effects).drop("lost")


def _lost_conversions(transitions: pa.Table, shard: slice) -> pa.Table:
    """Compute the expected conversions passing through each group in `shard`, a slice of the groups sorted by id."""
    groups, sources = np.unique(transitions["previous"].to_numpy(), return_inverse=True)
    counts = transitions["steps"].to_numpy()
    is_nonterminal = transitions[GROUP_KEY].is_valid().to_numpy()
    visits = np.bincount(sources, counts)
    conversions = np.bincount(
        sources, counts * transitions["converted"].fill_null(False).to_numpy()
    )
    sources, targets = sources[is_nonterminal], np.searchsorted(
        groups, transitions[GROUP_KEY].drop_null().to_numpy()
    )
    # Each group's inflow equals its outflow, so this scaling makes the system positive definite.
    flows = counts[is_nonterminal] / np.sqrt(visits[sources] * visits[targets])

    def apply_matrix(vector: np.ndarray) -> np.ndarray:
        return vector - np.bincount(targets, flows * vector[sources], len(groups))

    losses = []
    for group in range(len(groups))[shard]:
        # Expected visits to every group on a path starting from this one, up to the scaling above.
        expected_visits = _solve_gcr(apply_matrix, np.arange(len(groups)) == group)
        losses.append(
            np.sqrt(visits[group])
            / expected_visits[group]
            * (expected_visits @ (conversions / np.sqrt(visits)))
        )
    return pa.table(
        {
            GROUP_KEY: groups[shard],
            "touches": visits[shard].astype(np.int64),
            "lost": np.maximum(losses, 0.0),
        }
    )


def _solve_gcr(
    apply_matrix: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite, nonsymmetric system by generalized conjugate residuals (Eisenstat et al., 1983)."""
    solution = np.zeros(len(rhs))
    residual = rhs.astype(float)
    directions = np.empty((_MAX_SEARCH_DIRECTIONS, len(rhs)))
    matvecs = np.empty((_MAX_SEARCH_DIRECTIONS, len(rhs)))
    num_stored = 0
    while np.linalg.norm(residual) > 1e-13:
        matvec = apply_matrix(residual)
        projections = matvecs[:num_stored] @ matvec
        matvec -= projections @ matvecs[:num_stored]
        norm = np.linalg.norm(matvec)
        directions[num_stored], matvecs[num_stored] = (
            residual - projections @ directions[:num_stored]
        ) / norm, matvec / norm
        step = matvecs[num_stored] @ residual
        solution += step * directions[num_stored]
        residual -= step * matvecs[num_stored]
        num_stored = (num_stored + 1) % _MAX_SEARCH_DIRECTIONS
    return solution


def _buyer_state_in_week(week: Column) -> Column:
    idle_weeks = week - col("order_week")
    return (
        when(idle_weeks > COOLING_WEEKS, LAPSED)
        .when(idle_weeks > 0, COOLING)
        .when(idle_weeks == 0, ACTIVE)
        .otherwise(PROSPECT)
    )


def state_transitions(signups: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Count member-weeks by `state` and `next_state` (null in the last week), both indexes into BUYER_STATES.

    A member's history is split into intervals, each from an order week or the sign-up to the next order
    week. Identical intervals are aggregated first to avoid exploding to one row per member and week.
    """

    def week_offset(day_col: str) -> Column:
        """Return the week relative to `as_of`: 0 for the same week, -1 for the previous one."""
        return weeks_between(week_of(day_literal(as_of)), week_of(day_col))

    order_weeks = orders.select(
        "user_identifier", week_offset("order_day").alias("order_week")
    )
    signup_weeks = signups.select(
        "user_identifier", week_offset("signup_day").alias("signup_week")
    )
    user_window = Window.partitionBy("user_identifier").orderBy("order_week")
    week = col("week")
    next_state = when(week + 1 == col("next_order_week"), ACTIVE).when(
        week < 0, _buyer_state_in_week(week + 1)
    )
    return (
        union_by_name(signup_weeks, order_weeks.filter("order_week <= 0").distinct())
        .select(
            "order_week",
            first("signup_week").over(user_window).alias("signup_week"),
            lead("order_week").over(user_window).alias("next_order_week"),
        )
        .filter("signup_week <= 0")
        .groupBy(
            "order_week",
            "next_order_week",
            greatest("order_week", "signup_week").alias("first_week"),
        )
        .agg(F.count("*").alias("members"))
        .withColumn("last_week", coalesce(col("next_order_week") - 1, lit(0)))
        .filter("first_week <= last_week")
        .withColumn("week", explode(sequence("first_week", "last_week")))
        .groupBy(
            _buyer_state_in_week(week).alias("state"), next_state.alias("next_state")
        )
        .agg(F.sum("members").alias("member_weeks"))
    )


def project_states(transitions: DataFrame, weeks: int = 12) -> DataFrame:
    """Project the expected members per state for each of the next `weeks`. States with no exits are absorbing."""
    transition_counts = np.zeros((len(BUYER_STATES), len(BUYER_STATES)))
    member_counts = np.zeros(len(BUYER_STATES))
    for state, next_state, count in collect_at_most(
        transitions, transition_counts.size + member_counts.size, "kinds of transition"
    ):
        if next_state is None:
            member_counts[state] = count
        else:
            transition_counts[state, next_state] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (weeks_ahead, name, float(expected))
        for weeks_ahead in range(weeks + 1)
        for name, expected in zip(
            BUYER_STATES,
            member_counts @ np.linalg.matrix_power(transition_matrix, weeks_ahead),
            strict=True,
        )
    ]
    return create_small_df(
        transitions.sparkSession,
        rows,
        "weeks_ahead INT, buyer_state STRING, expected_users DOUBLE",
    )
