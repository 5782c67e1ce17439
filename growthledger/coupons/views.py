"""Intermediate steps of the coupon reports, exposed as views for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from growthledger.coupons import measures, reports
from growthledger.coupons.joins import (
    GROUP_KEY,
    with_coupon_definition,
    with_issue_kind,
)
from growthledger.coupons.labels import TERMS_CLASSIFIER_SQL, TERM_LABELS
from growthledger.coupons.measures import (
    is_used,
    issuance_measures,
    spend_measures,
    status_bucket,
)
from growthledger.coupons.selection import CouponSelector, listed_coupons, listed_groups
from growthledger.functions.days import DayRange
from growthledger.functions.days import local_day, week_of
from growthledger.functions.measures import rounded_ratio, total
from growthledger.operators.classify import classify, drop_outliers
from growthledger.operators.reshape import pivot_blocks, pivot_sum, unpivot_metrics
from growthledger.periods import REPORTING_PERIOD
from growthledger.sources.tables import Tables


def _spend_detail(
    spark: SparkSession, data_dir: str, dimension: reports.Dimension | None = None
) -> DataFrame:
    tables = Tables.parquet(spark, data_dir)
    history = tables["coupon_issued_history"]
    return reports.spend_detail(
        tables.redemptions, tables["coupon"], history, dimension=dimension
    )


def redemptions_in_period(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the redemptions within `days`."""
    redemptions = Tables.parquet(spark, data_dir).redemptions.filter(
        days.covers("used_date")
    )
    return redemptions.select("identifier", "used_date", "used_day", "benefit")


def tracked_issued_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issued coupons tracked by the spend job. It has both ID lists, so group IDs take precedence."""
    tables = Tables.parquet(spark, data_dir)
    tracked = tables["tracked_coupon"]
    selector = CouponSelector(
        listed_coupons(tracked, "coupon_spend"), listed_groups(tracked, "coupon_spend")
    )
    selected = with_coupon_definition(
        tables["issued_coupon"], selector.select(tables["coupon"])
    )
    return selected.select("identifier", "coupon_identifier", GROUP_KEY)


def issued_coupon_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issued coupon that has a definition, with its name and group."""
    tables = Tables.parquet(spark, data_dir)
    joined = with_coupon_definition(tables["issued_coupon"], tables["coupon"])
    return joined.select(
        "identifier", "coupon_identifier", col("name").alias("coupon_name"), GROUP_KEY
    )


def issuance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issued coupon and issuance record, the grain at which the reports count."""
    tables = Tables.parquet(spark, data_dir)
    records = with_issue_kind(tables["issued_coupon"], tables["coupon_issued_history"])
    return records.select("identifier", "status", "benefit", "issue_kind")


def coupon_status_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issued coupon with its status bucket."""
    issued = Tables.parquet(spark, data_dir)["issued_coupon"]
    return issued.select("identifier", "status", status_bucket().alias("bucket"))


def days_to_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redemption with the calendar days since issuance, negative if it predates the issue day."""
    redemptions = Tables.parquet(spark, data_dir).redemptions.withColumn(
        "issued_day", local_day("got_date")
    )
    delay_days = datediff("used_day", "issued_day")
    return redemptions.select(
        "identifier", "issued_day", "used_day", delay_days.alias("delay_days")
    )


def daily_spend_per_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate redemption count, redeemed amount and non-null benefit count by day and coupon."""
    by_coupon = Tables.parquet(spark, data_dir).redemptions.groupBy(
        "used_day", "coupon_identifier"
    )
    return by_coupon.agg(*spend_measures(), count("benefit").alias("valued_count"))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coupons in each status bucket by issue day."""
    return measures.daily_status_counts(Tables.parquet(spark, data_dir).issuances)


def daily_redeemed_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the issued and redeemed amounts by issue day."""
    by_day = Tables.parquet(spark, data_dir).issuances.groupBy("issued_day")
    return by_day.agg(
        total("benefit").alias("issued_amount"),
        total("benefit", is_used()).alias("used_amount"),
    )


def daily_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct recipients by issue day and coupon."""
    keys = ["issued_day", "coupon_identifier"]
    return issuance_measures(Tables.parquet(spark, data_dir).issuances, keys).select(
        *keys, "issued_users"
    )


def daily_redeemers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct redeeming users by coupon issue day."""
    metrics = issuance_measures(
        Tables.parquet(spark, data_dir).issuances, ["issued_day"]
    )
    return metrics.select("issued_day", "used_users")


def use_rates_per_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coupon's usage rate by coupon count and by user count, rounded as in the report sheets."""
    metrics = issuance_measures(
        Tables.parquet(spark, data_dir)["issued_coupon"], ["coupon_identifier"]
    )
    return metrics.select(
        "coupon_identifier",
        rounded_ratio("used_count", "issued_count").alias("use_rate"),
        rounded_ratio("used_users", "issued_users").alias("user_rate"),
    )


def spend_detail_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend detail with coupon group as the dimension."""
    return _spend_detail(spark, data_dir, dimension=GROUP_KEY)


def labelled_spend_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each spend detail row with its category, including outliers."""
    return classify(_spend_detail(spark, data_dir), TERMS_CLASSIFIER_SQL)


def reported_spend_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend detail rows used in the report, excluding outliers."""
    return drop_outliers(labelled_spend_detail(spark, data_dir))


def spend_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend grouped and sorted by day and category."""
    return reports.spend_by_label(_spend_detail(spark, data_dir)).orderBy(
        "used_day", "label"
    )


def first_spend_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest day that a full refresh of the spend report would write."""
    return reported_spend_detail(spark, data_dir).agg(
        F.min("used_day").alias("first_day")
    )


def weekly_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spend to one row per week and one column per category, with nulls where a category had no spend."""
    daily = reports.spend_by_label(_spend_detail(spark, data_dir))
    return pivot_sum(
        daily.withColumn("week_start", week_of("used_day")),
        "week_start",
        "used_amount",
        TERM_LABELS,
    )


def usage_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the issuance detail by day and category, and add usage rates."""
    tables = Tables.parquet(spark, data_dir)
    detail = reports.issuance_detail(
        tables.issuances, tables["coupon"], tables["coupon_issued_history"]
    )
    return reports.usage_by_label(detail)


def usage_by_label_and_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the usage report to one row per day, category and metric."""
    return unpivot_metrics(
        usage_by_label(spark, data_dir), ["issued_day", "label"], reports.USAGE_METRICS
    )


def weekly_usage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weekly issued and used counts by category, with nulls where a category had no coupons."""
    daily = usage_by_label(spark, data_dir).withColumn(
        "week_start", week_of("issued_day")
    )
    return pivot_blocks(
        daily, "week_start", ["issued_count", "used_count"], TERM_LABELS
    )
