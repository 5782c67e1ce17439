"""Coupon liability: the potential cost of outstanding coupons."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, least, when

from growthledger.coupons.measures import is_used
from growthledger.functions.days import day_literal, local_day, on_or_before
from growthledger.functions.measures import total, sum_columns
from growthledger.operators.calendar import get_day_range, explode_days
from growthledger.operators.sizing import repartition_and_join, spread
from growthledger.storage.folders import materialize

_EVENTS = ("issued", "used", "revoked", "expired")


def with_lifecycle_end(issuances: DataFrame, validity: DataFrame) -> DataFrame:
    """Add each coupon's `ending` and `end_day`. The end day is never before the issue day, and is null if open-ended.

    Used coupons end at redemption, and all others at the earlier of revocation and expiry. Coupons with
    no end timestamp are dropped unless their status is `AVAILABLE`, since their end day is unknown.
    """
    invalidated_at = least("revoked_at", "expires_at")
    end_time = when(is_used(), col("used_date")).otherwise(invalidated_at)
    end_reason = (
        when(is_used(), "used")
        .when(col("revoked_at") == invalidated_at, "revoked")
        .otherwise("expired")
    )
    end_day = when(end_time.isNotNull(), greatest(local_day(end_time), "issued_day"))
    validity_lookup = validity.withColumnRenamed(
        "issued_coupon_identifier", "identifier"
    )
    return (
        repartition_and_join(issuances, validity_lookup, "identifier", "left")
        .filter(end_time.isNotNull() | (col("status") == "AVAILABLE"))
        .withColumns({"ending": end_reason, "end_day": end_day})
    )


def daily_liability(
    issuances: DataFrame, validity: DataFrame, as_of: date
) -> DataFrame:
    """Compute daily liability movements and outstanding balances from the first issue day through `as_of`.

    A user's coupon balance is computed only on days with events. A transition from zero adds a holder
    and a transition to zero removes one. Daily balances are the cumulative sums of the deltas.
    """
    events = with_lifecycle_end(
        issuances.filter(on_or_before("got_date", as_of)), validity
    ).selectExpr(
        "user_identifier",
        "benefit",
        "stack(2, issued_day, 'issued', 1, end_day, ending, -1) AS (day, event, coupons)",
    )
    amount_cols = [f"{event}_amount" for event in _EVENTS]
    balance = F.sum("coupons").over(
        Window.partitionBy("user_identifier").orderBy("day")
    )
    holder_delta = (balance > 0).cast("int") - (balance > col("coupons")).cast("int")
    # Pre-aggregate by day to limit skew: even a hot user has at most one row per day in the window partition.
    user_deltas = (
        spread(
            events.filter(col("day") <= day_literal(as_of)), "user_identifier", "day"
        )
        .groupBy("user_identifier", "day")
        .agg(
            *sum_columns("coupons"),
            *[
                total("benefit", col("event") == e).alias(f"{e}_amount")
                for e in _EVENTS
            ],
        )
    )
    daily_deltas = materialize(
        spread(user_deltas, "user_identifier")
        .withColumn("holders", when(isnotnull("user_identifier"), holder_delta))
        .groupBy("day")
        .agg(*sum_columns("coupons", "holders", *amount_cols))
    )
    return (
        explode_days(
            daily_deltas,
            "day",
            day_literal(as_of),
            replace(get_day_range(daily_deltas, "day"), end=as_of),
        )
        .groupBy("report_day")
        .agg(
            *[
                total(name, col("day") == col("report_day")).alias(name)
                for name in amount_cols
            ],
            total(expr(" - ".join(amount_cols))).alias("outstanding_amount"),
            total("coupons").alias("outstanding_count"),
            *sum_columns("holders"),
        )
    )
