"""Label aggregated rows with user-defined rules."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

OUTLIER = "outlier"

RowFunction = Callable[[Mapping[str, Any]], str | None]

# Column expressions and SQL strings run in Spark's generated code; functions run as Python UDFs.
Classifier = Column | str | RowFunction


def python_classifier(label_fn: RowFunction, input_cols: Sequence[str]) -> Column:
    """Build a label column from a row-level function. Only `input_cols` are serialized to Python.

    Rows are transferred in Arrow batches and passed to the function as mappings of native Python
    values, so nulls become None and 64-bit ids keep their precision.
    """

    @arrow_udf("string")
    def label_batch(batch: pa.Array) -> pa.Array:
        return pa.array([label_fn(row) for row in batch.to_pylist()], pa.string())

    # Mark the UDF nondeterministic so Spark doesn't inline it into the outlier filter and evaluate it twice per row.
    return label_batch.asNondeterministic()(struct(*input_cols))


def classify(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a `label` column. The classifier can use every column, including both keys and measures."""
    if isinstance(classifier, str):
        classifier = expr(classifier)
    elif not isinstance(classifier, Column):
        classifier = python_classifier(classifier, df.columns)
    return df.withColumn("label", classifier.cast("string"))


def drop_outliers(labeled_df: DataFrame, outlier_label: str = OUTLIER) -> DataFrame:
    """Drop rows whose label is `outlier_label` or null."""
    return labeled_df.filter(col("label") != outlier_label)
