"""Randomized trials of coupon campaigns: arm assignment and order lift measurement."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    expr,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    sqrt,
    struct,
    var_samp,
    when,
    xxhash64,
)

from growthledger.coupons.joins import GROUP_KEY
from growthledger.functions.days import day_literal, hours, start_of_day
from growthledger.functions.measures import coalesce_zero, ratio, total
from growthledger.operators.reshape import union_by_name
from growthledger.operators.skew import join_lookup
from growthledger.storage.folders import materialize
from growthledger.storage.table import StoredTable

TREATED, HOLDOUT = "TREATED", "HOLDOUT"

# Members with at least this many orders share one stratum.
LAST_STRATUM = 3

# Hashes are binned by their leading bits and counted, to avoid sorting an entire stratum.
_BIN_BITS = 16


def unassigned_members(
    members: DataFrame, orders: DataFrame, assignments: DataFrame, group_id: int
) -> DataFrame:
    """Return members never assigned to the group's trial, with their capped order count as `stratum`."""
    assigned = (
        assignments.filter(col(GROUP_KEY) == group_id)
        .select("user_identifier")
        .distinct()
    )
    stratum = least(coalesce_zero("count"), lit(LAST_STRATUM)).cast("int")
    return (
        members.join(assigned, "user_identifier", "left_anti")
        .join(orders.groupBy("user_identifier").count(), "user_identifier", "left")
        .select("user_identifier", stratum.alias("stratum"))
    )


def assign_arms(
    candidates: DataFrame,
    arm_table: StoredTable,
    group_id: int,
    holdout_fraction: float,
    seed: int,
) -> DataFrame:
    """Assign an `arm` to the group's new candidates, append them to `arm_table`, and return all its assignments.

    In each stratum, `holdout_fraction` of the members (rounded down) are held out, chosen by the lowest hash
    of user, group and seed. Previously assigned members keep their arms and count towards the fraction.
    """
    if not 0 <= holdout_fraction <= 1:
        raise ValueError(
            f"the holdout share must lie between 0 and 1, not {holdout_fraction}"
        )
    group_candidates = candidates.select(
        lit(group_id).cast("long").alias(GROUP_KEY), "user_identifier", "stratum"
    )
    arm_table.create(group_candidates.withColumn("arm", lit(TREATED)).schema)
    assigned = arm_table.read().filter(col(GROUP_KEY) == group_id)
    user_hash = xxhash64(lit(seed).cast("long"), GROUP_KEY, "user_identifier")
    unassigned = group_candidates.join(assigned, "user_identifier", "left_anti")
    hashed = materialize(
        unassigned.withColumns(
            {"lot": user_hash, "bin": shiftright(user_hash, 64 - _BIN_BITS)}
        )
    )
    cutoffs = _holdout_cutoffs(
        hashed, assigned, Fraction(holdout_fraction).limit_denominator(1_000_000)
    )
    arm = when(struct("lot", "user_identifier") <= col("cutoff"), HOLDOUT).otherwise(
        TREATED
    )
    arm_table.append(
        hashed.join(broadcast(cutoffs), "stratum", "left").select(
            *group_candidates.columns, arm.alias("arm")
        )
    )
    return arm_table.read().filter(col(GROUP_KEY) == group_id).drop(GROUP_KEY)


def _holdout_cutoffs(
    hashed: DataFrame, assigned: DataFrame, fraction: Fraction
) -> DataFrame:
    """Return the hash and ID of the last member to hold out as `cutoff`, for each stratum below its holdout quota."""
    stratum_window = Window.partitionBy("stratum")
    holdout_count = count_if(col("arm") == HOLDOUT)
    cutoff_bins = (
        union_by_name(hashed, assigned)
        .groupBy("stratum", "bin")
        .agg(
            count("*").alias("members"),
            count("lot").alias("lots"),
            holdout_count.alias("held_out"),
        )
        .withColumns(
            {name: F.sum(name).over(stratum_window) for name in ("members", "held_out")}
        )
        .withColumn(
            "lower_lots",
            F.sum("lots").over(stratum_window.orderBy("bin")) - col("lots"),
        )
        .withColumn(
            "wanted",
            expr(
                f"members * {fraction.numerator} DIV {fraction.denominator} - held_out - lower_lots"
            ),
        )
        .filter("wanted BETWEEN 1 AND lots")
    )
    return (
        hashed.join(broadcast(cutoff_bins), ["stratum", "bin"])
        .withColumn(
            "place", row_number().over(stratum_window.orderBy("lot", "user_identifier"))
        )
        .filter("place = wanted")
        .select("stratum", struct("lot", "user_identifier").alias("cutoff"))
    )


def holdout_lift(
    assignments: DataFrame,
    members: DataFrame,
    orders: DataFrame,
    as_of: date,
    period_hours: int = 14 * 24,
) -> DataFrame:
    """Estimate the intention-to-treat lift in orders per member, and its standard error, for each group with a trial.

    Members are analyzed in their first assigned arm, regardless of the coupons they received. Orders are counted
    for `period_hours` after that assignment. Periods still incomplete at the end of `as_of` are excluded.
    """
    first_assignment = F.min(struct("assigned_at", "assignment_id", "arm")).alias(
        "first"
    )
    participants = materialize(
        assignments.filter(col("arm").isin(TREATED, HOLDOUT))
        .dropna()
        .groupBy(GROUP_KEY, "user_identifier")
        .agg(first_assignment)
        .select(GROUP_KEY, "user_identifier", "first.assigned_at", "first.arm")
        .filter(
            col("assigned_at") + hours(period_hours)
            <= start_of_day(date_add(day_literal(as_of), 1))
        )
        .join(members, "user_identifier", "left_semi")
    )
    # Build one row per member, with at most one period per group, to avoid shuffling the orders of hot keys.
    periods = participants.groupBy("user_identifier").agg(
        collect_list(struct(GROUP_KEY, "assigned_at")).alias("periods")
    )
    ordered_at = col("created_date")
    order_counts = (
        join_lookup(
            orders.select("user_identifier", ordered_at), periods, "user_identifier"
        )
        .select("user_identifier", ordered_at, inline("periods"))
        .filter(
            (ordered_at >= col("assigned_at"))
            & (ordered_at < col("assigned_at") + hours(period_hours))
        )
        .groupBy(GROUP_KEY, "user_identifier")
        .count()
    )
    treated_orders, holdout_orders = (
        when(col("arm") == arm, coalesce_zero("count")) for arm in (TREATED, HOLDOUT)
    )
    return (
        participants.join(order_counts, [GROUP_KEY, "user_identifier"], "left")
        .groupBy(GROUP_KEY)
        .agg(
            count(treated_orders).alias("treated_users"),
            count(holdout_orders).alias("holdout_users"),
            total(treated_orders).alias("treated_orders"),
            total(holdout_orders).alias("holdout_orders"),
            (avg(treated_orders) - avg(holdout_orders)).alias("lift"),
            sqrt(
                _variance_of_mean(treated_orders) + _variance_of_mean(holdout_orders)
            ).alias("std_error"),
        )
        .withColumn("extra_orders", col("lift") * col("treated_users"))
    )


def _variance_of_mean(outcome: Column) -> Column:
    return ratio(var_samp(outcome), count(outcome))
