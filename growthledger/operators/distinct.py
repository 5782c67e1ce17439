"""Exact distinct user counts alongside additive aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from growthledger.operators.sizing import spread


def aggregate_with_users(
    df: DataFrame,
    keys: Sequence[str],
    additive: Mapping[str, Column],
    users: Mapping[str, Column],
) -> DataFrame:
    """Group by `keys`. `additive` holds sums and counts; each condition in `users` gives the number
    of distinct non-null `user_identifier` values with a row that meets it.

    Several `count_distinct` in one aggregate make Spark copy every input row once for each. Going
    through one row per group and user copies nothing, and spreads a huge group over its users.
    Those rows are nearly as many as the input's, so the tasks that hold them grow in number with it.
    """
    user_keys = (*keys, "user_identifier")
    grouped = spread(df, *user_keys).groupBy(*user_keys)
    per_user = grouped.agg(
        *[measure.alias(name) for name, measure in additive.items()],
        *[bool_or(condition).alias(name) for name, condition in users.items()],
    )
    return per_user.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in additive],
        *[count(when(col(name), col("user_identifier"))).alias(name) for name in users],
    )
