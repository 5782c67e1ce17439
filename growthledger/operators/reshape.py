"""Reshape DataFrames between long and wide formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from growthledger.storage.folders import materialize


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _pivot_by_label(
    df: DataFrame, day_col: str, labels: Sequence[str] | None
) -> GroupedData:
    if labels is not None:
        return df.groupBy(day_col).pivot("label", list(labels))
    # Inferring the pivot values takes an extra pass, so materialize the input to avoid recomputing it.
    return materialize(df).groupBy(day_col).pivot("label")


def pivot_sum(
    df: DataFrame, day_col: str, value_col: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per day and one column per `label`, summing `value_col`. Missing combinations are null.

    If `labels` is omitted, they are inferred and sorted; Spark fails if there are more than `spark.sql.pivotMaxValues`.
    """
    return _pivot_by_label(df, day_col, labels).agg(F.sum(value_col))


def pivot_blocks(
    df: DataFrame,
    day_col: str,
    metrics: Sequence[str],
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot two or more summed metrics by `label` into one row per day, with columns named `<label>_<metric>`."""
    return _pivot_by_label(df, day_col, labels).agg(
        *[F.sum(metric).alias(metric) for metric in metrics]
    )


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per key and metric, with the name in `metric` and the value, cast to double, in `value`."""
    metrics_df = df.select(
        *keys, *[quoted_col(metric).cast("double").alias(metric) for metric in metrics]
    )
    return metrics_df.unpivot(
        list(keys), [quoted_col(metric) for metric in metrics], "metric", "value"
    )


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
