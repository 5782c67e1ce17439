"""The two daily coupon reports: spend (redeemed amount) and usage rate of issued coupons.

Each is built in two steps. Coupons are first aggregated into a fine-grained detail table. A classifier
then labels the detail rows, with access to both keys and metrics, and the rows are summed by day and label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from growthledger.coupons.joins import join_definitions_and_history
from growthledger.coupons.labels import TERMS_CLASSIFIER_SQL
from growthledger.coupons.measures import issuance_measures
from growthledger.functions.days import DayRange
from growthledger.functions.measures import (
    coalesce_zero,
    ratio,
    rounded_ratio,
    sum_columns,
)
from growthledger.operators.classify import Classifier, classify, drop_outliers
from growthledger.operators.reshape import (
    quoted_col,
    pivot_blocks,
    pivot_sum,
    unpivot_metrics,
)
from growthledger.operators.sizing import repartition_and_join, spread

# Metric columns for each label in a usage sheet, in output order.
USAGE_METRICS = (
    "issued_count",
    "available_count",
    "used_count",
    "user_rate",
    "use_rate",
)

# A column or SQL expression over the issued coupon, its definition and its issuance record. Column names can be
# qualified, as in `coupon.identifier`; an unqualified name resolves to the first of those tables that has it.
Dimension = Column | str


def _build_detail_records(
    issued: DataFrame,
    coupons: DataFrame,
    history: DataFrame,
    dimension: Dimension | None,
    by_date: bool,
) -> tuple[DataFrame, str]:
    """Join the three tables and return the result with the name of the dimension column to group by."""
    if dimension is None:
        names = coupons.select("identifier", "name")
        issue_kinds = history.select("issued_coupon_identifier", "issue_kind")
        return (
            join_definitions_and_history(
                issued.drop("name", "issue_kind"), names, issue_kinds, by_date
            ),
            "coupon_identifier",
        )
    # Pack each table's columns into a struct named after the table; Spark prunes the unused fields.
    records = join_definitions_and_history(
        issued.selectExpr(
            "identifier", "coupon_identifier", "struct(*) AS issued_coupon"
        ),
        coupons.selectExpr("identifier", "struct(*) AS coupon"),
        history.selectExpr(
            "issued_coupon_identifier", "struct(*) AS coupon_issued_history"
        ),
        by_date,
    )
    tables = {
        "coupon_issued_history": history,
        "coupon": coupons,
        "issued_coupon": issued,
    }
    unqualified_cols = {
        name: col(table)[name]
        for table, df in tables.items()
        for name in df.columns
        if name not in tables
    }
    dimension_expr = expr(dimension) if isinstance(dimension, str) else dimension
    return (
        records.withColumns(unqualified_cols).withColumn("dimension", dimension_expr),
        "dimension",
    )


def spend_detail(
    redemptions: DataFrame,
    coupons: DataFrame,
    history: DataFrame,
    days: DayRange | None = None,
    dimension: Dimension | None = None,
) -> DataFrame:
    """Count and sum redemptions of `coupons` by day, coupon (or `dimension`), issue kind, benefit and name."""
    if days is not None:
        redemptions = redemptions.filter(days.covers("used_date"))
    return spend_of_records(
        *_build_detail_records(
            redemptions, coupons, history, dimension, by_date=days is not None
        )
    )


def spend_of_records(
    records: DataFrame, dimension_col: str = "coupon_identifier"
) -> DataFrame:
    """Compute `spend_detail` from redemptions already joined with their definitions and issuance records."""
    return records.groupBy(
        "used_day",
        dimension_col,
        "issue_kind",
        "benefit",
        col("name").alias("coupon_name"),
    ).agg(count("*").alias("used_count"), F.sum("benefit").alias("used_amount"))


def spend_by_label(
    detail: DataFrame, classifier: Classifier = TERMS_CLASSIFIER_SQL
) -> DataFrame:
    """Sum the spend detail by day and label, excluding outliers."""
    labelled = drop_outliers(classify(detail, classifier))
    return labelled.groupBy("used_day", "label").agg(
        *sum_columns("used_count", "used_amount")
    )


def spend_matrix(
    detail: DataFrame,
    classifier: Classifier = TERMS_CLASSIFIER_SQL,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot the redeemed amount to one row per day and one column per label, filling missing values with 0."""
    matrix = pivot_sum(
        spend_by_label(detail, classifier), "used_day", "used_amount", labels
    )
    return matrix.select(
        "used_day",
        *[coalesce_zero(quoted_col(label)).alias(label) for label in matrix.columns[1:]]
    )


def issuance_detail(
    issuances: DataFrame,
    coupons: DataFrame,
    history: DataFrame,
    days: DayRange | None = None,
    dimension: Dimension | None = None,
) -> DataFrame:
    """Aggregate issuances of `coupons` by issue day, coupon (or `dimension`), minimum order, benefit and issue kind.

    Unless `days` is strict, coupons issued exactly at midnight after the range are included as a partial extra day.
    """
    if days is not None:
        issuances = issuances.filter(days.covers("got_date", close_at_midnight=True))
    return issuance_of_records(
        *_build_detail_records(
            issuances, coupons, history, dimension, by_date=days is not None
        )
    )


def issuance_of_records(
    records: DataFrame, dimension_col: str = "coupon_identifier"
) -> DataFrame:
    """Compute `issuance_detail` from issued coupons already joined with their definitions and issuance records."""
    return issuance_measures(
        records,
        ["issued_day", dimension_col, "min_order_amount", "benefit", "issue_kind"],
    )


def usage_by_label(
    detail: DataFrame, classifier: Classifier = TERMS_CLASSIFIER_SQL
) -> DataFrame:
    """Sum the issuance detail by day and label, excluding outliers, and add `user_rate` and `use_rate`.

    Distinct user counts are summed across detail rows, so a user holding different coupons with the same
    label is counted once for each. Use `usage_metrics_long` for true distinct counts.
    """
    count_cols = (
        "issued_count",
        "issued_users",
        "available_count",
        "used_count",
        "used_users",
        "expired_count",
    )
    totals = (
        drop_outliers(classify(detail, classifier))
        .groupBy("issued_day", "label")
        .agg(*sum_columns(*count_cols))
    )
    return totals.withColumns(
        {
            "user_rate": rounded_ratio("used_users", "issued_users"),
            "use_rate": rounded_ratio("used_count", "issued_count"),
        }
    )


def usage_matrix(
    detail: DataFrame,
    classifier: Classifier = TERMS_CLASSIFIER_SQL,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot USAGE_METRICS by label to one row per issue day, with nulls where a label had no coupons."""
    return pivot_blocks(
        usage_by_label(detail, classifier), "issued_day", USAGE_METRICS, labels
    )


def usage_metrics_long(issuances: DataFrame, history: DataFrame) -> DataFrame:
    """Return USAGE_METRICS in long format, without the report sheets' double counting and rounding.

    Each coupon is counted once regardless of how many issuance records it has, and is manual if any of them is.
    User counts are distinct per day and label.
    """
    manual_records = history.filter("issue_kind = 'MANUAL'").withColumnRenamed(
        "issued_coupon_identifier", "identifier"
    )
    with_kind = repartition_and_join(
        issuances, spread(manual_records, "identifier").distinct(), "identifier", "left"
    )
    labelled = drop_outliers(classify(with_kind, TERMS_CLASSIFIER_SQL))
    metrics = issuance_measures(labelled, ["issued_day", "label"]).withColumns(
        {
            "user_rate": coalesce_zero(ratio("used_users", "issued_users")),
            "use_rate": ratio("used_count", "issued_count"),
        }
    )
    return unpivot_metrics(metrics, ["issued_day", "label"], USAGE_METRICS)
