"""Exact percentiles of large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    floor,
    log2,
    signum,
    when,
)

# Values are binned on a logarithmic scale, so the whole 64-bit range takes under 130,000 bins.
BINS_PER_DOUBLING = 1_024


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute `value_count`, `mean` and a `p<N>` column for each requested percentile (1 to 100), per group.

    Uses the nearest-rank method without interpolation: each percentile is the group's smallest integer value
    with at least that share of rows at or below it. Rows with a null group or value are ignored.

    Spark's built-in exact percentile holds an entire group in one task's memory. To avoid that, this counts
    rows per value, ranks each group's relatively few bins, and ranks values only within those narrow bins.
    """
    double_value = col("value").cast("double")
    value_counts = (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, col(value_col).alias("value"))
        .agg(count("*").alias("rows"))
        .withColumn(
            "bin",
            floor(
                signum(double_value) * log2(1 + F.abs(double_value)) * BINS_PER_DOUBLING
            ),
        )
    )
    group_window = Window.partitionBy(group_col)
    bins = (
        value_counts.groupBy(group_col, "bin")
        .agg(
            F.sum("rows").alias("bin_rows"),
            F.sum(double_value * col("rows")).alias("bin_sum"),
        )
        .select(
            group_col,
            "bin",
            "bin_rows",
            (
                F.sum("bin_rows").over(group_window.orderBy("bin")) - col("bin_rows")
            ).alias("rows_below"),
            F.sum("bin_rows").over(group_window).alias("value_count"),
            F.sum("bin_sum").over(group_window).alias("value_sum"),
        )
    )
    target_ranks = {p: expr(f"(value_count * {p:d} + 99) DIV 100") for p in percentiles}
    first_rank = col("rows_below") + 1
    last_rank = col("rows_below") + col("bin_rows")
    target_bins = bins.filter(
        exists(
            array(*target_ranks.values()),
            lambda rank: rank.between(first_rank, last_rank),
        )
    )
    bin_window = Window.partitionBy(group_col, "bin").orderBy("value")
    return (
        value_counts.join(target_bins, [group_col, "bin"])
        .withColumn("rank", col("rows_below") + F.sum("rows").over(bin_window))
        .groupBy(group_col, "value_count")
        .agg(
            (F.max("value_sum") / col("value_count")).alias("mean"),
            *[
                F.min(when(col("rank") >= rank, col("value"))).alias(f"p{p}")
                for p, rank in target_ranks.items()
            ],
        )
    )
