"""Intermediate views of the point report, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from growthledger.functions.days import DayRange
from growthledger.periods import REPORTING_PERIOD
from growthledger.points import metrics
from growthledger.sources.tables import Tables


def reported_grants(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the campaign grants in scope for the report: those issued during `days` or the preceding eight days."""
    return metrics.recent_grants(Tables.parquet(spark, data_dir).campaign_grants, days)


def reported_spends(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the spend rows that the report aggregates."""
    tables = Tables.parquet(spark, data_dir)
    spends = metrics.reported_spends(
        tables["point_used_history"], tables.campaign_grants, days
    )
    return spends.select(
        "accumulated_point_id", "used_point", "created_date", "used_day"
    )


def job_grant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookback start date and the number of eligible campaign grants for each configured point job."""
    tables = Tables.parquet(spark, data_dir)
    return metrics.job_grant_windows(tables["tracking_job"], tables.campaign_grants)
