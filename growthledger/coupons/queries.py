"""Predefined coupon reports over the Parquet tables in `data_dir`. If `days` is None, no date filter is applied."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthledger.coupons import (
    audience,
    labels,
    liability,
    orders,
    performance,
    reports,
    selection,
    trials,
)
from growthledger.coupons.selection import CouponSelector, listed_coupons, listed_groups
from growthledger.functions.days import DayRange
from growthledger.periods import AS_OF, MONITORED_PERIOD, REPORTING_PERIOD
from growthledger.sources.tables import Tables
from growthledger.storage.folders import new_scratch_folder
from growthledger.storage.table import StoredTable


def coupon_spend(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the daily redeemed amount, pivoted by coupon category."""
    tables = Tables.parquet(spark, data_dir)
    detail = reports.spend_detail(
        tables.redemptions, tables["coupon"], tables["coupon_issued_history"], days
    )
    return reports.spend_matrix(detail, labels.TERMS_CLASSIFIER_SQL, labels.TERM_LABELS)


def coupon_usage_rate(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return daily issuance counts and usage rates, with five metric columns per coupon category."""
    tables = Tables.parquet(spark, data_dir)
    detail = reports.issuance_detail(
        tables.issuances, tables["coupon"], tables["coupon_issued_history"], days
    )
    return reports.usage_matrix(detail, labels.TERMS_CLASSIFIER_SQL, labels.TERM_LABELS)


def coupon_spend_detail(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Aggregate brand coupon redemption counts and amounts by day, coupon, issue kind and benefit."""
    tables = Tables.parquet(spark, data_dir)
    selector = CouponSelector(
        coupon_ids=listed_coupons(tables["tracked_coupon"], "brand_spend")
    )
    coupons = selector.select(tables["coupon"])
    return reports.spend_detail(
        tables.redemptions, coupons, tables["coupon_issued_history"], days
    )


def coupon_issuance_detail(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Aggregate issuance and status metrics for the tracked groups by issue day, coupon, terms and issue kind."""
    tables = Tables.parquet(spark, data_dir)
    selector = CouponSelector(
        group_ids=listed_groups(tables["tracked_coupon"], "coupon_usage")
    )
    coupons = selector.select(tables["coupon"])
    return reports.issuance_detail(
        tables.issuances, coupons, tables["coupon_issued_history"], days
    )


def coupon_issuance_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate issuance metrics by coupon name instead of coupon ID."""
    tables = Tables.parquet(spark, data_dir)
    history = tables["coupon_issued_history"]
    return reports.issuance_detail(
        tables.issuances, tables["coupon"], history, dimension="name"
    )


def coupon_spend_custom_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by day and category, using a Python classifier on the coupon name."""
    tables = Tables.parquet(spark, data_dir)
    detail = reports.spend_detail(
        tables.redemptions, tables["coupon"], tables["coupon_issued_history"]
    )
    return reports.spend_by_label(detail, labels.make_name_classifier())


def coupon_usage_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five usage metrics in long format for dashboards, counting each coupon and user once."""
    tables = Tables.parquet(spark, data_dir)
    return reports.usage_metrics_long(tables.issuances, tables["coupon_issued_history"])


def coupon_selection_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each configured coupon job's coverage and the redeemed amount outside its selection."""
    tables = Tables.parquet(spark, data_dir)
    return selection.selection_by_job(
        tables["tracking_job"],
        tables["tracked_coupon"],
        tables["coupon"],
        tables["issued_coupon"],
    )


def coupon_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up issuance, usage and distinct users by month, group and coupon, with subtotals."""
    tables = Tables.parquet(spark, data_dir)
    return performance.usage_rollup(tables.issuances, tables["coupon"])


def top_coupons_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coupons by spend for each week."""
    tables = Tables.parquet(spark, data_dir)
    return performance.top_by_week(tables.redemptions, tables["coupon"])


def coupon_spend_anomalies(
    spark: SparkSession, data_dir: str, days: DayRange = MONITORED_PERIOD
) -> DataFrame:
    """Detect daily spend anomalies per coupon group against a trailing four-week baseline."""
    tables = Tables.parquet(spark, data_dir)
    daily_spend = performance.daily_group_spend(tables.redemptions, tables["coupon"])
    return performance.spend_anomalies(daily_spend, days)


def coupon_redemption_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each group's cumulative redemption rate over the 30 days after issuance."""
    tables = Tables.parquet(spark, data_dir)
    return performance.redemption_curve(tables.issuances, tables["coupon"], as_of)


def approx_redemption_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-redemption percentiles per group, for setting validity periods."""
    tables = Tables.parquet(spark, data_dir)
    return performance.approx_redemption_delay(tables.redemptions, tables["coupon"])


def history_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily redeemed amount dropped or double-counted due to missing or duplicate issuance records."""
    tables = Tables.parquet(spark, data_dir)
    return performance.history_reconciliation(
        tables.redemptions, tables["coupon_issued_history"]
    )


def approx_coupon_reach(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Store a sketch of holders per group and day, and estimate weekly, monthly and overall reach from them."""
    tables = Tables.parquet(spark, data_dir)
    sketch_table = StoredTable(
        spark, table_path or new_scratch_folder(spark, "reach-sketches")
    )
    sketch_table.overwrite(
        audience.daily_reach_sketches(tables.issuances, tables["coupon"])
    )
    return audience.reach_by_period(sketch_table.read())


def approx_heavy_coupon_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that received more than 0.1% of a month's coupons."""
    return audience.heavy_holders(Tables.parquet(spark, data_dir).issuances)


def coupon_group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in redeeming users between pairs of coupon groups."""
    tables = Tables.parquet(spark, data_dir)
    return audience.group_overlap(tables.redemptions, tables["coupon"])


def coupon_greedy_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten coupons by greedy maximum coverage of distinct redeeming users."""
    return audience.greedy_reach(Tables.parquet(spark, data_dir).redemptions)


def coupon_redemption_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that redeemed four or more coupons within 24 hours."""
    return audience.redemption_bursts(Tables.parquet(spark, data_dir).redemptions)


def coupon_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each redeemed coupon to the order it was most likely used on."""
    tables = Tables.parquet(spark, data_dir)
    return orders.attribute_to_orders(tables.redemptions, tables.orders)


def coupon_issue_to_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coupons whose holder ordered within 4, 7 and 10 days, by issue week and group."""
    tables = Tables.parquet(spark, data_dir)
    return orders.issue_to_order_funnel(
        tables.issuances, tables["coupon"], tables.orders
    )


def coupon_group_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attributed order revenue with coupon cost for each group."""
    tables = Tables.parquet(spark, data_dir)
    return orders.group_return(tables.redemptions, tables["coupon"], tables.orders)


def coupon_liability_daily(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the end-of-day value, count and holder count of outstanding coupons for each day."""
    tables = Tables.parquet(spark, data_dir)
    return liability.daily_liability(
        tables.issuances, tables["issued_coupon_validity"], as_of
    )


def campaign_holdout_draw(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    group_id: int = 20,
    holdout_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Randomize unassigned members into a group's two trial arms, stratified by past orders, and store the result."""
    tables = Tables.parquet(spark, data_dir)
    candidates = trials.unassigned_members(
        tables.members, tables.orders, tables["campaign_assignment"], group_id
    )
    arm_table = StoredTable(
        spark, table_path or new_scratch_folder(spark, "trial-draws")
    )
    return trials.assign_arms(candidates, arm_table, group_id, holdout_fraction, seed)


def coupon_holdout_lift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each campaign's incremental orders within 14 days, relative to its randomized holdout."""
    tables = Tables.parquet(spark, data_dir)
    return trials.holdout_lift(
        tables["campaign_assignment"], tables.members, tables.orders, as_of
    )
