"""Predefined point reports over the Parquet tables in `data_dir`. If `days` is None, they cover all dates."""

from pyspark.sql import DataFrame, SparkSession

from growthledger.functions.days import DayRange
from growthledger.periods import HISTORY
from growthledger.points import metrics
from growthledger.sources.tables import Tables


def point_spend(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Campaign points spent per day."""
    tables = Tables.parquet(spark, data_dir)
    return metrics.daily_spend(
        tables["point_used_history"], tables.campaign_grants, days
    )


def point_spend_daily_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily campaign point spend by grant age, showing what the lookback includes and excludes."""
    tables = Tables.parquet(spark, data_dir)
    return metrics.spend_by_grant_age(
        tables["point_used_history"], tables.campaign_grants
    )


def point_lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of monthly campaign point spend covered by each lookback of up to 60 days."""
    tables = Tables.parquet(spark, data_dir)
    return metrics.lookback_coverage(
        tables["point_used_history"], tables.campaign_grants
    )


def point_grant_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign grant redemption totals and redeeming user counts per grant day."""
    tables = Tables.parquet(spark, data_dir)
    return metrics.grant_redemption(
        tables.campaign_grants, tables["point_used_history"]
    )


def point_liability_daily(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Return end-of-day outstanding points and the number of users with a positive balance."""
    tables = Tables.parquet(spark, data_dir)
    return metrics.daily_liability(
        tables["point_grant"], tables["point_used_history"], days
    )


def point_overdraft_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grants that were ever overdrawn, with the time of their first overdraft."""
    tables = Tables.parquet(spark, data_dir)
    return metrics.overdrafts(tables["point_grant"], tables["point_used_history"])
