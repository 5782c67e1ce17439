"""Reward point metrics. Duplicate spend rows are each counted, and a negative spend is a refund."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from growthledger.functions.days import (
    DayRange,
    day_literal,
    local_day,
    month_of,
    try_parse_day,
)
from growthledger.functions.measures import (
    coalesce_zero,
    ratio,
    rounded_ratio,
    total,
    sum_columns,
)
from growthledger.operators.calendar import fill_calendar, explode_days
from growthledger.operators.distinct import aggregate_with_users
from growthledger.operators.pruning import prefilter_by_ids
from growthledger.operators.reshape import union_by_name
from growthledger.operators.skew import join_lookup
from growthledger.operators.timeline import with_running_aggregates, sum_before
from growthledger.sources.tables import join_spends_to_grants
from growthledger.storage.folders import materialize

# A spend is reported only if its grant was issued at most this many days before the range start or the spend.
LOOKBACK_DAYS = 8

_GRANT_KEY = "accumulated_point_id"


def recent_grants(
    grants: DataFrame, days: DayRange, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the grants issued during `days` or the preceding `lookback_days`."""
    return grants.filter(days.covers("date", lookback_days))


def reported_spends(
    spends: DataFrame,
    grants: DataFrame,
    days: DayRange | None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the spends in `days` against recent grants. If `days` is None, every dated grant qualifies."""
    if days is None:
        return join_spends_to_grants(spends, grants.filter("date IS NOT NULL"))
    return join_spends_to_grants(
        spends.filter(days.covers("created_date")),
        recent_grants(grants, days, lookback_days),
    )


def daily_spend(
    spends: DataFrame,
    grants: DataFrame,
    days: DayRange | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Sum the points spent per day against recent grants.

    The lookback is relative to the start of the range, so a day's total depends on the requested range:
    don't build a report by combining several shorter ranges. `spend_by_grant_age` has no such dependency.
    """
    reported_df = reported_spends(spends, grants, days, lookback_days)
    return reported_df.groupBy("used_day").agg(total("used_point").alias("used_amount"))


def spend_by_grant_age(
    spends: DataFrame, grants: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Split daily spend by grant age: within the lookback, older, or irregular (undated or issued after the spend day)."""
    grant_age = datediff("used_day", "grant_day")
    return (
        join_spends_to_grants(spends, grants)
        .groupBy("used_day")
        .agg(
            total("used_point", grant_age.between(0, lookback_days)).alias(
                "fresh_amount"
            ),
            total("used_point", grant_age > lookback_days).alias("older_amount"),
            total("used_point", grant_age.isNull() | (grant_age < 0)).alias(
                "irregular_amount"
            ),
            total("used_point").alias("total_amount"),
        )
    )


def lookback_coverage(
    spends: DataFrame, grants: DataFrame, max_days: int = 60
) -> DataFrame:
    """Compute the amount and share of monthly spend covered by each lookback from 0 to `max_days`."""
    grant_age = datediff("used_day", "grant_day")
    spend_by_age = (
        join_spends_to_grants(spends, grants)
        .groupBy(month_of("used_day").alias("used_month"), grant_age.alias("age"))
        .agg(*sum_columns("used_point"))
    )
    return (
        spend_by_age.withColumn(
            "lookback_days", explode(sequence(lit(0), lit(max_days)))
        )
        .groupBy("used_month", "lookback_days")
        .agg(
            total("used_point", col("age").between(0, col("lookback_days"))).alias(
                "covered_amount"
            ),
            total("used_point").alias("total_amount"),
        )
        .withColumn("coverage", ratio("covered_amount", "total_amount"))
    )


def _with_net_spend(grants: DataFrame, spends: DataFrame) -> DataFrame:
    net_spends = spends.groupBy(col(_GRANT_KEY).alias("identifier")).agg(
        F.sum("used_point").alias("net_spend")
    )
    return (
        grants.dropna(subset="date")
        .withColumn("grant_day", local_day("date"))
        .join(net_spends, "identifier", "left")
    )


def grant_redemption(grants: DataFrame, spends: DataFrame) -> DataFrame:
    """Aggregate grants, points and recipients per grant day, both in total and redeemed to date."""
    is_used = col("net_spend") > 0
    daily_totals = aggregate_with_users(
        _with_net_spend(grants, spends),
        ["grant_day"],
        additive={
            "grant_count": count("*"),
            "used_grants": count_if(is_used),
            "granted_points": total("amount"),
            "used_points": total("net_spend"),
        },
        users={"granted_users": lit(True), "used_users": is_used},
    )
    return daily_totals.withColumn("use_rate", ratio("used_points", "granted_points"))


def daily_use_rate(
    grants: DataFrame, spends: DataFrame, days: DayRange, rounded: bool = True
) -> DataFrame:
    """Compute the share of points spent to date per grant day in `days`, or 0 if its grants total zero points."""
    grants_in_range = grants.filter(days.covers("date"))
    by_day = _with_net_spend(
        grants_in_range,
        prefilter_by_ids(spends, _GRANT_KEY, grants_in_range.select("identifier")),
    ).groupBy("grant_day")
    spent = total("net_spend")
    granted = total("amount")
    return by_day.agg(
        (
            rounded_ratio(spent, granted)
            if rounded
            else coalesce_zero(ratio(spent, granted))
        ).alias("use_rate")
    )


def daily_liability(grants: DataFrame, spends: DataFrame, days: DayRange) -> DataFrame:
    """Compute daily granted, spent and outstanding points, and the number of users with a positive balance.

    Balances are evaluated only on days with transactions. A holder is added or removed whenever a balance
    becomes or stops being positive, and the daily count is the cumulative sum of those deltas.
    """
    valid_grants = grants.dropna(subset=["date", "user_identifier"])
    transactions = union_by_name(
        valid_grants.select(
            "user_identifier",
            local_day("date").alias("day"),
            col("amount").alias("granted_points"),
        ),
        join_spends_to_grants(spends, valid_grants).select(
            "user_identifier",
            col("used_day").alias("day"),
            col("used_point").alias("used_points"),
        ),
    )
    net_change = col("granted_points") - col("used_points")
    balance = F.sum(net_change).over(
        Window.partitionBy("user_identifier").orderBy("day")
    )
    daily_changes = (
        transactions.groupBy("user_identifier", "day")
        .agg(*sum_columns("granted_points", "used_points"))
        .withColumn("balance", balance)
        .withColumn(
            "holders",
            (col("balance") > 0).cast("int")
            - (col("balance") > net_change).cast("int"),
        )
        .groupBy("day")
        .agg(*sum_columns("granted_points", "used_points", "holders"))
    )
    is_report_day = col("day") == col("report_day")
    daily_totals = (
        explode_days(daily_changes, "day", day_literal(days.end), days)
        .groupBy("report_day")
        .agg(
            total("granted_points", is_report_day).alias("granted_points"),
            total("used_points", is_report_day).alias("used_points"),
            total(net_change).alias("outstanding_points"),
            total("holders").alias("holders"),
        )
    )
    return fill_calendar(daily_totals, days)


def overdrafts(grants: DataFrame, spends: DataFrame) -> DataFrame:
    """Find grants whose cumulative spend ever exceeded their amount, even if a refund later cleared the overdraft.

    A grant can be overdrawn only if its positive spends sum to more than its amount, so
    spends are sorted only for that small set of candidates.
    """
    dated_spends = spends.dropna(subset=[_GRANT_KEY, "created_date"]).withColumnRenamed(
        _GRANT_KEY, "identifier"
    )
    candidate_grants = materialize(
        dated_spends.groupBy("identifier")
        .agg(total("used_point", col("used_point") > 0).alias("drawn"))
        .join(grants, "identifier")
        .filter("drawn > amount")
        .select("identifier", "amount")
    )
    spend_by_timestamp = materialize(
        join_lookup(dated_spends, candidate_grants, "identifier")
        .groupBy("identifier", "amount", "created_date")
        .agg(
            total("used_point").alias("spent"),
            (count("*") - count_distinct(struct("used_point"))).alias("repeated_rows"),
        )
    )
    running_totals = with_running_aggregates(
        spend_by_timestamp,
        "identifier",
        ["created_date"],
        spent_before=sum_before("spent"),
    )
    cumulative_spend = col("spent_before") + col("spent")
    return (
        running_totals.groupBy("identifier", "amount")
        .agg(
            F.min(when(cumulative_spend > col("amount"), col("created_date"))).alias(
                "overdrawn_at"
            ),
            F.max(cumulative_spend).alias("peak_used"),
            F.sum("spent").alias("final_used"),
            *sum_columns("repeated_rows"),
        )
        .dropna(subset="overdrawn_at")
    )


def job_grant_windows(
    jobs: DataFrame, grants: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the grant window's start date (YYYY-MM-DD) and grant count for each point job with valid dates."""
    job_windows = (
        jobs.filter("job_type = 'point_spend'")
        .select(
            "job_name",
            date_sub(try_parse_day("start_date"), lookback_days).alias("first_day"),
            try_parse_day("end_date").alias("last_day"),
        )
        .filter("first_day <= last_day")
    )
    daily_counts = grants.groupBy(local_day("date").alias("day")).agg(
        count("*").alias("grant_count")
    )
    return (
        job_windows.withColumn("day", explode(sequence("first_day", "last_day")))
        .join(daily_counts, "day", "left")
        .groupBy(
            "job_name", col("first_day").cast("string").alias("grants_from"), "last_day"
        )
        .agg(*sum_columns("grant_count"))
    )
