"""Intermediate funnel steps exposed as views, for drilling down from a metric to individual buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from growthledger.buyers import activity, funnels, history
from growthledger.functions.days import DayRange, local_day, month_of, week_of
from growthledger.operators.calendar import get_day_range, fill_calendar
from growthledger.periods import REPORTING_PERIOD
from growthledger.sources.tables import Tables


def member_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular members with the column names used by the funnels."""
    return Tables.parquet(spark, data_dir).members


def qualifying_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that qualify as purchases."""
    return Tables.parquet(spark, data_dir).orders


def order_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, qualifying or not, with the business day, week and month derived from the UTC timestamp."""
    orders = Tables.parquet(spark, data_dir)["user_order"].select(
        "order_id", "created_date"
    )
    day = local_day("created_date")
    return orders.withColumns(
        {"order_day": day, "order_week": week_of(day), "order_month": month_of(day)}
    )


def daily_orders(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return zero-filled daily order counts and revenue. The default range spans the first order to the last."""
    orders = Tables.parquet(spark, data_dir).orders
    by_day = orders.groupBy(col("order_day").alias("report_day"))
    days = days or get_day_range(orders, "order_day")
    return fill_calendar(
        by_day.agg(count("*").alias("order_count"), F.sum("amount").alias("revenue")),
        days,
    )


def buyers_in_period(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the users who ordered in `days`."""
    return activity.active_buyers(Tables.parquet(spark, data_dir).orders, days)


def first_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first order day."""
    return history.first_order_days(Tables.parquet(spark, data_dir).orders)


def member_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sign-ups with their first order day, or null if they have no orders."""
    tables = Tables.parquet(spark, data_dir)
    return funnels.first_order_lags(tables.signups, tables.orders)


def first_week_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members counted as 7-day conversions, including those whose order predates their sign-up."""
    return member_first_orders(spark, data_dir).filter(col("lag_days") <= 7)


def all_signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-order funnel, including days with no 4-day conversions, which the spreadsheet omits."""
    tables = Tables.parquet(spark, data_dir)
    return funnels.first_order_funnel(
        tables.signups, tables.orders, keep_empty_cohorts=True
    )


def numbered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its sequence number in the buyer's order history."""
    sequenced = history.with_order_sequence(Tables.parquet(spark, data_dir).orders)
    return sequenced.select("order_id", "user_identifier", "order_seq")


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the buyer's previous order day and the gap in days."""
    gaps = history.with_order_gaps(
        history.with_order_sequence(Tables.parquet(spark, data_dir).orders)
    )
    return gaps.select("order_id", "order_day", "prev_order_day", "gap_days")


def third_order_cohort(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return buyers whose third order falls in `days`, with the number of days to their fourth."""
    return history.nth_orders(Tables.parquet(spark, data_dir).orders, n=3, days=days)


def third_order_cohort_orders(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return all purchases of buyers whose third order falls in `days`."""
    orders = history.cohort_orders(
        Tables.parquet(spark, data_dir).orders, n=3, days=days
    )
    return orders.select("order_id", "user_identifier", "order_day", "amount")


def fourth_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third-to-fourth-order funnel for days with at least one conversion in every horizon."""
    return funnels.repeat_order_funnel(Tables.parquet(spark, data_dir).orders, n=3)


def repeat_buyer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases of repeat buyers, with their second order day as `cohort_day`."""
    orders = history.cohort_orders(Tables.parquet(spark, data_dir).orders, n=2)
    return orders.select("order_id", "user_identifier", "order_day", "cohort_day")
