"""Performance metrics for coupons and coupon groups over time."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    element_at,
    explode,
    get,
    greatest,
    grouping,
    isnotnull,
    lag,
    last,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from growthledger.coupons.joins import (
    GROUP_KEY,
    with_coupon_definition,
    with_group,
    with_record_count,
)
from growthledger.coupons.measures import is_used, spend_measures
from growthledger.functions.days import (
    DayRange,
    day_literal,
    local_day,
    month_of,
    seconds_between,
    on_or_before,
    week_of,
)
from growthledger.functions.measures import ratio, total, sum_columns
from growthledger.operators.calendar import explode_days
from growthledger.operators.sizing import spread

# Grouping columns for each grain of the usage rollup.
_GRAINS = {
    "coupon": ["issue_month", GROUP_KEY, "coupon_identifier"],
    "group": ["issue_month", GROUP_KEY],
    "month": ["issue_month"],
    "total": [],
}


def usage_rollup(issuances: DataFrame, coupons: DataFrame) -> DataFrame:
    """Roll up issuance, usage and exact distinct users by month, group and coupon, with subtotals and a grand total.

    When sorted by month, group and coupon, a user's rows are contiguous within each rollup cell. Counting only
    the first qualifying row per cell makes distinct counts additive, so user rows aren't duplicated for subtotals.
    """
    keys = _GRAINS["coupon"]
    additive_cols = ("issued_count", "used_count", "used_amount")
    user_keys = ("issue_month", "coupon_identifier", "user_identifier")
    per_user = (
        spread(issuances.withColumn("issue_month", month_of("issued_day")), *user_keys)
        .groupBy(*user_keys)
        .agg(
            count("*").alias("issued_count"),
            count_if(is_used()).alias("used_count"),
            total("benefit", is_used()).alias("used_amount"),
        )
    )
    has_user = isnotnull("user_identifier")
    user_conditions = {
        "issued_users": has_user,
        "used_users": has_user & (col("used_count") > 0),
    }
    preceding_window = (
        Window.partitionBy("user_identifier")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_cells = {
        f"last_{name}": last(when(condition, struct(*keys)), ignorenulls=True).over(
            preceding_window
        )
        for name, condition in user_conditions.items()
    }
    first_occurrence_counts = [
        count_if(condition & _cell_changed(col(f"last_{name}"), columns)).alias(
            f"{grain}_{name}"
        )
        for name, condition in user_conditions.items()
        for grain, columns in _GRAINS.items()
    ]
    level = sum(grouping(key).cast("int") for key in keys)
    return (
        spread(
            with_coupon_definition(per_user, coupons.drop("name")), "user_identifier"
        )
        .withColumns(previous_cells)
        .groupBy(*keys)
        .agg(*sum_columns(*additive_cols), *first_occurrence_counts)
        .rollup(*keys)
        .agg(
            get(lit(list(_GRAINS)), level).alias("grain"),
            *sum_columns(*additive_cols),
            *[
                get(
                    array(*[total(f"{grain}_{name}") for grain in _GRAINS]), level
                ).alias(name)
                for name in user_conditions
            ],
        )
        .select("grain", *keys, *additive_cols, *user_conditions)
    )


def _cell_changed(previous_cell: Column, columns: Sequence[str]) -> Column:
    """Return whether `previous_cell` is null or differs from the current row in any of `columns`."""
    return reduce(
        or_,
        [~previous_cell[name].eqNullSafe(col(name)) for name in columns],
        previous_cell.isNull(),
    )


def top_by_week(
    redemptions: DataFrame, coupons: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's `top_n` coupons by spend, with their share of weekly spend and previous week's rank."""
    weekly_spend = redemptions.groupBy(
        week_of("used_day").alias("week_start"), "coupon_identifier"
    ).agg(total("benefit").alias("used_amount"))
    week_window = Window.partitionBy("week_start")
    coupon_window = Window.partitionBy("coupon_identifier").orderBy("week_start")
    has_previous_week = lag("week_start").over(coupon_window) == date_sub(
        "week_start", 7
    )
    return (
        weekly_spend.join(
            coupons.withColumnRenamed("identifier", "coupon_identifier"),
            "coupon_identifier",
        )
        .withColumn(
            "place",
            row_number().over(
                week_window.orderBy(desc("used_amount"), "coupon_identifier")
            ),
        )
        .withColumn(
            "spend_share", ratio("used_amount", F.sum("used_amount").over(week_window))
        )
        .withColumn(
            "previous_place", when(has_previous_week, lag("place").over(coupon_window))
        )
        .filter(col("place") <= top_n)
        .select(
            "week_start",
            "place",
            "coupon_identifier",
            col("name").alias("coupon_name"),
            "used_amount",
            "spend_share",
            "previous_place",
        )
    )


def daily_group_spend(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Compute `used_count` and `used_amount` per group and `used_day`, omitting days without redemptions."""
    return (
        with_group(redemptions, coupons)
        .groupBy(GROUP_KEY, "used_day")
        .agg(*spend_measures())
    )


def _median(values: Column, length: int) -> Column:
    middle = F.slice(sort_array(values), (length + 1) // 2, 2 - length % 2)
    return (element_at(middle, 1).cast("double") + element_at(middle, -1)) / 2


def spend_anomalies(
    daily_spend: DataFrame,
    days: DayRange,
    baseline_days: int = 28,
    mad_threshold: float = 4,
) -> DataFrame:
    """Return the days on which a group's spend is more than `mad_threshold` median absolute deviations from the
    median of the preceding `baseline_days`. Days without redemptions count as 0.
    """
    is_report_day = col("used_day") == col("report_day")
    trailing_spend = (
        explode_days(daily_spend, "used_day", date_add("used_day", baseline_days), days)
        .groupBy(GROUP_KEY, "report_day")
        .agg(
            total("used_amount", is_report_day).alias("used_amount"),
            collect_list(when(~is_report_day, col("used_amount"))).alias("before"),
        )
        .withColumn(
            "before",
            concat("before", array_repeat(lit(0), baseline_days - size("before"))),
        )
    )
    abs_deviations = zip_with(
        "before", array_repeat("baseline", baseline_days), lambda a, b: F.abs(a - b)
    )
    deviation = col("used_amount") - col("baseline")
    return (
        trailing_spend.withColumn("baseline", _median(col("before"), baseline_days))
        .withColumn("spread", _median(abs_deviations, baseline_days))
        .filter(
            (col("spread") > 0) & (F.abs(deviation) > mad_threshold * col("spread"))
        )
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .select(
            GROUP_KEY,
            col("report_day").alias("used_day"),
            "used_amount",
            "baseline",
            "spread",
            "direction",
        )
    )


def redemption_curve(
    issuances: DataFrame, coupons: DataFrame, as_of: date, max_age_days: int = 30
) -> DataFrame:
    """Compute the cumulative redemption rate per group and age in days, among coupons that have reached that age."""
    delay_days = datediff(local_day("used_date"), "issued_day")
    outcomes = (
        with_group(issuances.filter(on_or_before("got_date", as_of)), coupons)
        .groupBy(
            GROUP_KEY,
            least(datediff(day_literal(as_of), "issued_day"), lit(max_age_days)).alias(
                "age_reached"
            ),
            when(
                is_used() & (delay_days <= max_age_days), greatest(delay_days, lit(0))
            ).alias("age_at_use"),
        )
        .agg(count("*").alias("coupons"))
    )
    is_observed = col("age_days") <= col("age_reached")
    return (
        outcomes.withColumn("age_days", explode(sequence(lit(0), lit(max_age_days))))
        .groupBy(GROUP_KEY, "age_days")
        .agg(
            total("coupons", is_observed).alias("observed_count"),
            total(
                "coupons", is_observed & (col("age_at_use") <= col("age_days"))
            ).alias("used_count"),
        )
        .withColumn("use_rate", ratio("used_count", "observed_count"))
    )


def approx_redemption_delay(
    redemptions: DataFrame,
    coupons: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate per-group percentiles of seconds from issue to use, with relative rank error at most 1 / `accuracy`."""
    delay_seconds = seconds_between("got_date", "used_date")
    estimates = percentile_approx(
        delay_seconds, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        with_group(redemptions.filter("got_date <= used_date"), coupons)
        .groupBy(GROUP_KEY)
        .agg(
            count("*").alias("redemptions"),
            *[
                estimates[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def history_reconciliation(redemptions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the daily redeemed value that reports omit or overcount by counting once per issuance record."""
    record_count = col("records")
    benefit = col("benefit")
    return (
        with_record_count(redemptions, history)
        .groupBy("used_day")
        .agg(
            count("*").alias("redemptions"),
            count_if(record_count == 0).alias("missing_count"),
            count_if(record_count > 1).alias("multiple_count"),
            total(benefit).alias("true_amount"),
            total(benefit * record_count).alias("reported_amount"),
            total(benefit, record_count == 0).alias("lost_amount"),
            total(benefit * (record_count - 1), record_count > 1).alias("extra_amount"),
        )
    )
