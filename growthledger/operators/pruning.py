"""Semi-join pruning: propagate a filter by join key to a table that lacks the filter column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from growthledger.operators.skew import fits_broadcast

# The largest prime below 2**28. The bitmap is broadcast, with at most one row per 64-bit word.
BITMAP_BITS = 268_435_399


def prefilter_by_ids(df: DataFrame, join_key: str, ids: DataFrame) -> DataFrame:
    """Before a shuffle, prune rows whose integer `join_key` is not in the single-column DataFrame `ids`.

    Each id sets a bit in a bounded-size bitmap, which is broadcast to filter `df` without shuffling it.
    Ids collide modulo BITMAP_BITS, so false positives are possible and an exact join must still
    follow. If `df` is small enough to broadcast, it is returned unchanged.
    """
    if fits_broadcast(df):
        return df
    word, mask = _bitmap_position(ids[0])
    bitmap = ids.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    word, mask = _bitmap_position(col(join_key))
    return df.join(
        broadcast(bitmap),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def _bitmap_position(identifier: Column) -> tuple[Column, Column]:
    bit_index = pmod(identifier.cast("long"), lit(BITMAP_BITS))
    return shiftright(bit_index, 6), call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
