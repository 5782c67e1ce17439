"""Unit economics: revenue versus coupon and campaign point costs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, greatest, lit, sequence

from growthledger.buyers.history import first_order_days, prefilter_active_buyer_orders
from growthledger.functions.days import (
    DayRange,
    day_literal,
    month_of,
    months_between,
    on_or_before,
    week_of,
)
from growthledger.functions.measures import ratio, total, sum_columns
from growthledger.operators.calendar import fill_calendar
from growthledger.operators.pruning import prefilter_by_ids
from growthledger.operators.reshape import union_by_name
from growthledger.sources.tables import Tables, join_spends_to_grants

_COST_COLUMNS = ("coupon_cost", "point_cost")


def incentive_costs(redemptions: DataFrame, campaign_spends: DataFrame) -> DataFrame:
    """One row per redemption or point spend: `user_identifier`, `day`, and its `coupon_cost` or `point_cost`."""
    key_columns = ["user_identifier", col("used_day").alias("day")]
    return union_by_name(
        redemptions.select(*key_columns, col("benefit").alias("coupon_cost")),
        campaign_spends.select(*key_columns, col("used_point").alias("point_cost")),
    )


def acquisition_cost(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate new buyers and their incentive costs through their first order day, by week of first order."""
    daily_costs = costs.groupBy("user_identifier", "day").agg(
        *sum_columns(*_COST_COLUMNS)
    )
    is_acquisition_cost = col("day") <= col("first_order_day")
    return (
        first_order_days(orders)
        .join(daily_costs, "user_identifier", "left")
        .groupBy("user_identifier", "first_order_day")
        .agg(*[total(cost, is_acquisition_cost).alias(cost) for cost in _COST_COLUMNS])
        .groupBy(week_of("first_order_day").alias("cohort_week"))
        .agg(count("*").alias("new_buyers"), *sum_columns(*_COST_COLUMNS))
        .withColumn(
            "cost_per_buyer",
            ratio(col("coupon_cost") + col("point_cost"), "new_buyers"),
        )
    )


def cohort_payback(
    signups: DataFrame, orders: DataFrame, costs: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly revenue, costs and cumulative net per member by sign-up month, through the month of `as_of`."""
    as_of_month = month_of(day_literal(as_of))
    members = signups.select(
        "user_identifier", month_of("signup_day").alias("cohort_month")
    )
    revenue = orders.select(
        "user_identifier", col("order_day").alias("day"), col("amount").alias("revenue")
    )
    monthly_totals = (
        union_by_name(revenue, costs)
        .groupBy("user_identifier", month_of("day").alias("month"))
        .agg(*sum_columns("revenue", *_COST_COLUMNS))
        .join(members, "user_identifier")
        .groupBy(
            "cohort_month",
            months_between("cohort_month", "month").alias("month_offset"),
        )
        .agg(*sum_columns("revenue", *_COST_COLUMNS))
    )
    net_revenue = col("revenue") - col("coupon_cost") - col("point_cost")
    cumulative_net = F.sum(net_revenue).over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return (
        members.filter(col("cohort_month") <= as_of_month)
        .groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "month_offset",
            explode(sequence(lit(0), months_between("cohort_month", as_of_month))),
        )
        .join(monthly_totals, ["cohort_month", "month_offset"], "left")
        .fillna(0)
        .withColumn("net_per_member", ratio(cumulative_net, "cohort_size"))
    )


def daily_scorecard(tables: Tables, days: DayRange) -> DataFrame:
    """Build a daily scorecard of sign-ups, orders, buyers, revenue and incentive costs.

    Reads only the rows in `days`, plus those buyers' earlier orders, which are needed to identify new buyers.
    """
    days = days.whole_days()
    pruned = tables.during(days, "app_user", "issued_coupon", "point_used_history")
    signups = pruned.signups.filter(days.covers("signup_at"))
    issuances = pruned.issuances.filter(days.covers("got_date"))
    orders = prefilter_active_buyer_orders(
        tables.orders.filter(on_or_before("created_date", days.end)), days
    )
    spends = pruned["point_used_history"].filter(days.covers("created_date"))
    grants = prefilter_by_ids(
        tables.campaign_grants, "identifier", spends.select("accumulated_point_id")
    )
    costs = incentive_costs(
        tables.redemptions.filter(days.covers("used_date")),
        join_spends_to_grants(spends, grants),
    )
    # Only the existence of earlier orders matters, so bucket them into the day before the range.
    clamped_day = greatest("order_day", date_sub(day_literal(days.start), 1))
    first_day = F.min("day").over(Window.partitionBy("user_identifier"))
    buyer_days = (
        orders.groupBy("user_identifier", clamped_day.alias("day"))
        .agg(count("*").alias("order_count"), F.sum("amount").alias("revenue"))
        .withColumns(
            {"buyers": lit(1), "new_buyers": (col("day") == first_day).cast("int")}
        )
    )
    metric_rows = union_by_name(
        signups.select(col("signup_day").alias("day"), lit(1).alias("signups")),
        issuances.select(
            col("issued_day").alias("day"), lit(1).alias("coupons_issued")
        ),
        buyer_days,
        costs,
    )
    daily = metric_rows.groupBy(col("day").alias("report_day")).agg(
        *sum_columns(
            "signups",
            "order_count",
            "buyers",
            "new_buyers",
            "revenue",
            "coupons_issued",
            *_COST_COLUMNS
        )
    )
    incentive_share = ratio(col("coupon_cost") + col("point_cost"), "revenue")
    return fill_calendar(daily, days).withColumn("incentive_share", incentive_share)
