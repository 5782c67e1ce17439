"""As-of join: match each row to the events nearest in time with the same join key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, explode, lit, struct, when

from growthledger.operators.reshape import union_by_name
from growthledger.operators.timeline import (
    with_running_aggregates,
    first_after,
    last_before,
)

# On equal timestamps, "earlier" candidates sort before the left rows and "later" candidates sort after them.
_DIRECTION_SIGNS = {"earlier": -1, "later": 1}


def asof_join(
    df: DataFrame,
    events: DataFrame,
    join_key: str,
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    sides: Sequence[Literal["earlier", "later"]] = ("earlier", "later"),
) -> DataFrame:
    """Join each row to the nearest event at or before it (`earlier`) and at or after it (`later`).

    `row_order` and `event_order` each name a time column and a unique integer id column. Events must have a
    non-null key and time. Ties are broken by lowest id. Each match is a struct of the event's columns, or null.

    Both inputs are unioned into one timeline per key, so the cost scales with the sum of their row
    counts rather than the product.
    """
    row_time, row_id = row_order
    event_time, event_id = event_order
    direction = col("lane")
    left_rows = df.select(
        join_key,
        col(row_time).alias("time"),
        lit(0).alias("lane"),
        col(row_id).alias("tie"),
        struct(*df.drop(join_key).columns).alias("row"),
    )
    candidates = events.withColumn(
        "lane", explode(lit([_DIRECTION_SIGNS[side] for side in sides]))
    ).select(
        join_key,
        col(event_time).alias("time"),
        direction,
        # Sort the lowest id closest to the left rows in both directions.
        when(direction < 0, bitwise_not(event_id))
        .otherwise(col(event_id))
        .alias("tie"),
        struct(*events.drop(join_key).columns).alias("event"),
    )
    nearest_by_side = {
        "earlier": last_before(when(direction < 0, col("event"))),
        "later": first_after(when(direction > 0, col("event"))),
    }
    aggs = {side: nearest_by_side[side] for side in sides}
    matched = with_running_aggregates(
        union_by_name(left_rows, candidates), join_key, ["time", "lane", "tie"], **aggs
    )
    return matched.filter(direction == 0).select(join_key, "row.*", *sides)
