"""Point spend, updated incrementally from streams of spends and grants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from growthledger.functions.days import local_day
from growthledger.functions.measures import sum_columns
from growthledger.operators.reshape import union_by_name
from growthledger.points.metrics import LOOKBACK_DAYS
from growthledger.streaming.live import LiveTable
from growthledger.streaming.rollup import IncrementalRollup

_MEASURES = ("spend_count", "used_amount")


def live_spend(
    spends: DataFrame,
    grants: DataFrame,
    folder: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> LiveTable:
    """Build a live table of daily spend against grants made that day or in the preceding `lookback_days`.

    A spend and its grant may arrive in either order. A stream-stream join would keep every spend in
    state, with all spends for a hot grant in one task. This stores one sum per grant and day instead.
    """

    def aggregate_by_grant(facts: DataFrame) -> DataFrame:
        return facts.groupBy("grant_id", "grant_day", "used_day").agg(
            *sum_columns(*_MEASURES)
        )

    def compute_daily_spend(facts: DataFrame) -> DataFrame:
        grant_age_days = datediff(
            "used_day", F.max("grant_day").over(Window.partitionBy("grant_id"))
        )
        within_lookback = facts.withColumn("age", grant_age_days).filter(
            col("age").between(0, lookback_days)
        )
        return within_lookback.groupBy("used_day").agg(*sum_columns(*_MEASURES))

    events = union_by_name(
        grants.select(
            col("identifier").alias("grant_id"), local_day("date").alias("grant_day")
        ).dropna(),
        spends.dropna(subset=["accumulated_point_id", "created_date"]).select(
            col("accumulated_point_id").alias("grant_id"),
            local_day("created_date").alias("used_day"),
            lit(1).cast("long").alias("spend_count"),
            col("used_point").alias("used_amount"),
        ),
    )
    return IncrementalRollup(
        events, folder, "grant_id", aggregate_by_grant, compute_daily_spend
    ).live()
