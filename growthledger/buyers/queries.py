"""Predefined buyer reports over the Parquet tables in `data_dir`. If `days` is None, no date filter is applied."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthledger.buyers import activity, economics, funnels, history, targeting
from growthledger.functions.days import DayRange
from growthledger.periods import AS_OF, HISTORY, REPORTING_PERIOD
from growthledger.sources.tables import Tables
from growthledger.storage.export import export_parquet
from growthledger.storage.folders import new_scratch_folder
from growthledger.storage.table import StoredTable


def first_order_funnel(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count members who placed a first order within 4, 7 and 10 days, by sign-up day."""
    tables = Tables.parquet(spark, data_dir)
    return funnels.first_order_funnel(tables.signups, tables.orders, days)


def repeat_order_funnel(
    spark: SparkSession, data_dir: str, days: DayRange | None = None, n: int = 1
) -> DataFrame:
    """Count buyers who reordered within 4, 7, 10 and 14 days, by the day of their n-th order."""
    return funnels.repeat_order_funnel(Tables.parquet(spark, data_dir).orders, n, days)


def signup_first_order_lag(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return members who signed up in `days`, with the number of days to their first order, if any."""
    tables = Tables.parquet(spark, data_dir)
    return funnels.first_order_lags(tables.signups, tables.orders, days)


def first_order_funnel_matured(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute daily first-order conversion rates, which are null until the cohort's full horizon has elapsed."""
    tables = Tables.parquet(spark, data_dir)
    return funnels.matured_rates(tables.signups, tables.orders, as_of)


def first_order_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the survival curve of days to first order for each sign-up month."""
    tables = Tables.parquet(spark, data_dir)
    return funnels.first_order_survival(tables.signups, tables.orders, as_of)


def sampled_first_order_funnel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of members with their orders, and estimate monthly conversion from it."""
    tables = Tables.parquet(spark, data_dir)
    store = store or new_scratch_folder(spark, "member-sample")
    members_table = StoredTable(spark, f"{store}/members")
    orders_table = StoredTable(spark, f"{store}/orders")
    sampled_members, sampled_orders = funnels.sample_members(
        tables.signups, tables["user_order"]
    )
    members_table.overwrite(sampled_members)
    orders_table.overwrite(sampled_orders)
    return funnels.sampled_rates(
        tables.signups, members_table.read(), tables.rules.orders(orders_table.read())
    )


def order_funnel_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat-order funnel for all order numbers."""
    return funnels.repeat_order_funnel_by_step(Tables.parquet(spark, data_dir).orders)


def duplicate_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate first orders inflate each month's count of 4-day repeat buyers."""
    return funnels.duplicate_order_impact(Tables.parquet(spark, data_dir).orders)


def repeat_funnel_by_first_incentive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute second-order conversion by acquisition incentive: coupon, points, both or none."""
    tables = Tables.parquet(spark, data_dir)
    return funnels.funnel_by_first_incentive(
        tables.orders, tables.redemptions, tables.campaign_spends
    )


def cohort_order_history(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD, n: int = 2
) -> DataFrame:
    """Return the full sequenced order history of buyers whose n-th order falls in `days`."""
    tables = Tables.parquet(spark, data_dir)
    orders = tables.rules.orders(tables["user_order"], keep_undated=True)
    return history.cohort_order_history(orders, n, days)


def reorder_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the time to the next order, by order number."""
    return history.reorder_gap_percentiles(Tables.parquet(spark, data_dir).orders)


def active_buyers_rolling(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Compute exact 1-day, 7-day and 28-day active buyer counts for each day."""
    return activity.rolling_buyers(Tables.parquet(spark, data_dir).orders, days)


def approx_active_buyers(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Estimate 30-day and 90-day active buyer counts for each day."""
    return activity.approx_rolling_buyers(Tables.parquet(spark, data_dir).orders, days)


def growth_accounting(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Count new, retained, returning and churned buyers per week."""
    return activity.growth_accounting(Tables.parquet(spark, data_dir).orders, days)


def weekly_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that ordered in each week since sign-up."""
    tables = Tables.parquet(spark, data_dir)
    return activity.weekly_retention(tables.signups, tables.orders, as_of)


def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return targeting.rfm_scores(Tables.parquet(spark, data_dir).orders, as_of)


def lapsed_buyer_audience(
    spark: SparkSession, data_dir: str, store: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export the win-back audience (lapsed members with no available coupon) as Parquet to `<store>/current`."""
    tables = Tables.parquet(spark, data_dir)
    audience = targeting.lapsed_buyers(
        tables.members, tables.orders, tables["issued_coupon"], as_of
    )
    return export_parquet(
        audience, store or new_scratch_folder(spark, "win-back-audience")
    )


def acquisition_cost_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coupon and point acquisition cost per new buyer, by week of first order."""
    tables = Tables.parquet(spark, data_dir)
    costs = economics.incentive_costs(tables.redemptions, tables.campaign_spends)
    return economics.acquisition_cost(tables.orders, costs)


def cohort_payback(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare monthly revenue with incentive costs for each monthly sign-up cohort."""
    tables = Tables.parquet(spark, data_dir)
    costs = economics.incentive_costs(tables.redemptions, tables.campaign_spends)
    return economics.cohort_payback(tables.signups, tables.orders, costs, as_of)


def daily_growth_scorecard(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Report daily sign-ups, orders, revenue, coupon spend and point spend."""
    return economics.daily_scorecard(Tables.parquet(spark, data_dir), days)
