"""Training, persistence and scoring of generalized linear models over named feature columns."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log1p, when

from growthledger.functions.days import as_column
from growthledger.storage.folders import CURRENT, Folder, staged

# Light L2 regularization keeps the coefficients of rare categories and collinear features from diverging.
RIDGE = 0.001


def log_scale(value: Column | str, unit: float = 1) -> Column:
    """Return ln(1 + value / unit), treating null and negative values as 0."""
    return log1p(greatest(as_column(value) / unit, lit(0.0)))


def indicator(condition: Column) -> Column:
    """Encode a condition as a binary feature: 1 if true, otherwise 0."""
    return when(condition, 1.0).otherwise(0.0)


def train(
    examples: DataFrame,
    path: str,
    family: Literal["binomial", "poisson"],
    label: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    offset: str | None = None,
) -> None:
    """Fit a model and save it under `path`, replacing any earlier one.

    Iteratively reweighted least squares (IRLS) needs only a few passes over the data. Two pseudo-observations
    with placeholder features and labels 0 and 1 act as a prior, keeping the fit defined however small the input.
    """
    numeric_inputs = [*numeric_cols, offset] if offset else list(numeric_cols)
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double"),
        *[lit(0.0) for _ in numeric_inputs],
        *[lit("none") for _ in categorical_cols],
    )
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
    stages = []
    if categorical_cols:
        stages.append(
            StringIndexer(
                inputCols=list(categorical_cols),
                outputCols=index_cols,
                handleInvalid="keep",
            )
        )
        stages.append(OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols))
    stages.append(
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features")
    )
    regression = GeneralizedLinearRegression(
        family=family, labelCol=label, regParam=RIDGE, tol=1e-3
    )
    stages.append(regression.setOffsetCol(offset) if offset else regression)
    with staged(
        examples.select(
            col(label).cast("double"), *numeric_inputs, *categorical_cols
        ).union(prior)
    ) as training_df:
        save_model(Pipeline(stages=stages).fit(training_df), path)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model as the current version under `path`."""
    with Folder(SparkSession.active(), path).next_version() as version_path:
        model.save(version_path)


def predict(df: DataFrame, path: str) -> DataFrame:
    """Score `df` with the current model under `path`. A linear model adds `prediction`, a probability or mean count."""
    return PipelineModel.load(f"{path}/{CURRENT}").transform(df)
