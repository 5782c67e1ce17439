"""Skew-aware running aggregates over each key's ordered rows.

`Window.partitionBy(user)` sends all of a user's rows to a single task, and a shared account can
hold a third of a table. This module range-partitions each hot key into slices, using boundaries
sampled from its rows. The window is evaluated per slice, and a summary table with one row per slice
propagates values across the boundaries. Without hot keys, the plan is a single ordinary window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from growthledger.functions.days import as_column
from growthledger.functions.measures import coalesce_zero
from growthledger.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from growthledger.storage.folders import materialize

# Sampled boundaries produce uneven slices, so use several slices per task to balance the load.
SLICES_PER_TASK = 8

# Bounds the size of both broadcast tables. Fewer boundaries mean larger slices but the same result.
MAX_SLICE_BOUNDARIES = 2**15 - 1


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per slice and then merged.

    `along` evaluates it over a window of either input rows or slice summaries. `summarize`
    aggregates one slice, given its values and their sort keys. `extend` merges a row's result
    within its slice with the value carried over from the other slices.
    """

    value: Column
    along: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    extend: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum `value` over the key's preceding rows, defaulting to 0."""
    return RunningAggregate(
        as_column(value),
        along=lambda name, window: coalesce_zero(
            F.sum(name).over(_preceding_rows(window))
        ),
        summarize=lambda values, _: F.sum(values),
        extend=lambda partial_sum, offset: partial_sum + coalesce_zero(offset),
    )


def count_before() -> RunningAggregate:
    """Count the key's preceding rows."""
    return sum_before(lit(1))


def min_before(value: Column | str) -> RunningAggregate:
    """Take the minimum `value` over the key's preceding rows."""
    return RunningAggregate(
        as_column(value),
        along=lambda name, window: F.min(name).over(_preceding_rows(window)),
        summarize=lambda values, _: F.min(values),
        extend=least,
    )


def last_before(value: Column | str) -> RunningAggregate:
    """Take the last non-null `value` in the key's preceding rows."""
    return RunningAggregate(
        as_column(value),
        along=lambda name, window: last(name, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        extend=coalesce,
    )


def first_after(value: Column | str) -> RunningAggregate:
    """Take the first non-null `value` in the key's following rows."""
    return RunningAggregate(
        as_column(value),
        # Use lead because an unbounded following frame would be re-evaluated for every row.
        along=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summarize=lambda values, sort_key: min_by(
            values, when(values.isNotNull(), sort_key)
        ),
        extend=coalesce,
    )


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    hot: HotKeys | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column for each entry in `aggregates`.

    The `order` columns sort each key's rows, ascending with nulls first, and must be unique within a key.
    `rows` is scanned an extra time to detect hot keys, unless `hot` is provided, and again to extract
    their rows if there are any, so materialize it first if it is expensive to compute.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    input_df = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
    key_window = Window.partitionBy(key).orderBy(*order)
    if not hot:
        return _run(input_df, key_window, aggregates)

    sort_key = struct(*order)
    sliced_df = _assign_slices(
        materialize(input_df.filter(hot.matches())), hot, sort_key
    )
    summary_df = sliced_df.groupBy(key, "_slice").agg(
        *[
            agg.summarize(col(name), sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    carryover_df = _run(
        summary_df, Window.partitionBy(key).orderBy("_slice"), aggregates
    )
    carryover_df = carryover_df.toDF(
        *[f"_carried_{name}" for name in carryover_df.columns]
    )
    join_condition = col(key).eqNullSafe(col(f"_carried_{key}")) & (
        col("_slice") == col("_carried__slice")
    )
    return (
        _run(sliced_df, Window.partitionBy(key, "_slice").orderBy(*order), aggregates)
        .join(broadcast(carryover_df), join_condition, "left")
        .withColumns(
            {
                name: agg.extend(col(name), col(f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .select(input_df.columns)
        .unionByName(_run(input_df.filter(~hot.matches()), key_window, aggregates))
    )


def _run(
    rows: DataFrame, window: WindowSpec, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns(
        {name: agg.along(name, window) for name, agg in aggregates.items()}
    )


def _assign_slices(rows: DataFrame, hot: HotKeys, sort_key: Column) -> DataFrame:
    """Add a `_slice` index to hot key rows: the number of the key's boundaries at or before the row."""
    rows_per_slice = max(1, hot.rows_per_task // SLICES_PER_TASK)
    max_boundaries = min(
        SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
        MAX_SLICE_BOUNDARIES,
    )
    # Sample boundaries by hash so they are deterministic across re-evaluations and task retries.
    boundary_df = (
        rows.select(
            xxhash64(sort_key).alias("draw"),
            col(hot.key).alias("_cut_key"),
            sort_key.alias("cut"),
        )
        .filter(pmod("draw", lit(rows_per_slice)) == 0)
        .orderBy("draw", "_cut_key", "cut")
        .limit(max_boundaries)
        .groupBy("_cut_key")
        .agg(sort_array(collect_list("cut")).alias("_cuts"))
    )
    search_df = rows.join(
        broadcast(boundary_df), col(hot.key).eqNullSafe(col("_cut_key")), "left"
    ).withColumns({"_passed": lit(0), "_position": sort_key})
    # Unroll the binary search into projections so it stays within whole-stage codegen.
    for bit in reversed(range(max_boundaries.bit_length())):
        step_sql = f"_passed + IF(get(_cuts, _passed + {2**bit - 1}) <= _position, {2**bit}, 0)"
        search_df = search_df.withColumn("_passed", expr(step_sql))
    # The optimizer traces join keys back through projections, which would double the expression at
    # every search step. The explode acts as a barrier, since it doesn't trace through generators.
    return search_df.select(*rows.columns, explode(array("_passed")).alias("_slice"))
