"""Totals, ratios and other measures shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    rint,
    try_divide,
    when,
)

from growthledger.functions.days import as_column

# HyperLogLog sketches of 2^14 registers take at most 16 KB and have a standard error under 1%.
SKETCH_BITS = 14


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(as_column(value), lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are no non-null values."""
    value = as_column(value)
    return coalesce_zero(F.sum(value if condition is None else when(condition, value)))


def sum_columns(*names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the original name."""
    return [total(name).alias(name) for name in names]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), as_column(denominator))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int = 3
) -> Column:
    """Return a ratio rounded to match the report sheets, or 0 if the denominator is 0.

    The double is scaled and then rounded half to even, so 1/16 is 0.062 and 203/400 is 0.507.
    Spark's decimal-based rounding functions give 0.063 or 0.508 for these.
    """
    scale = 10**decimals
    return coalesce_zero(rint(ratio(numerator, denominator) * scale) / scale)


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(value, SKETCH_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Merge HyperLogLog sketches across rows and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def horizon_name(days: int) -> str:
    """Return the name of the column that counts conversions within `days`."""
    return f"within_{days}d"


def horizon_counts(lag_days: Column | str, horizons: Sequence[int]) -> list[Column]:
    """Count the rows with `lag_days` <= each horizon. Negative lags are included; nulls are not."""
    return [
        count_if(as_column(lag_days) <= days).alias(horizon_name(days))
        for days in horizons
    ]
