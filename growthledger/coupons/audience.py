"""Coupon audience analytics: distinct holders, campaign overlap and accounts with excessive usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from growthledger.coupons.joins import GROUP_KEY, with_group
from growthledger.functions.days import hours, month_of, week_of
from growthledger.functions.measures import (
    distinct_estimate,
    distinct_sketch,
    coalesce_zero,
    sum_columns,
)
from growthledger.operators.small import create_small_df
from growthledger.operators.timeline import with_running_aggregates, sum_before
from growthledger.storage.folders import materialize, staged

# Pre-merge each month's sketches into this many buckets so that no single task receives them all.
SKETCH_MERGERS = 512


def daily_reach_sketches(issuances: DataFrame, coupons: DataFrame) -> DataFrame:
    """Count coupons issued to known users and build a mergeable distinct-user sketch per group and issue day."""
    return (
        with_group(issuances.dropna(subset="user_identifier"), coupons)
        .groupBy(GROUP_KEY, "issued_day")
        .agg(
            count("*").alias("issued_count"),
            distinct_sketch("user_identifier").alias("holders"),
        )
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each group's distinct holders per week, per month and overall."""
    periods = {
        "week": week_of("issued_day"),
        "month": month_of("issued_day"),
        "total": lit(None).cast("date"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(
            [GROUP_KEY, "issued_count", "holders"],
            list(periods),
            "grain",
            "period_start",
        )
        .groupBy(GROUP_KEY, "grain", "period_start")
        .agg(
            *sum_columns("issued_count"),
            distinct_estimate("holders").alias("approx_users"),
        )
    )


def heavy_holders(issuances: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all accounts with more than `min_share` of a month's coupons, and none below half that share.

    Only one frequent-items sketch per month and task is shuffled. With 10 / `min_share` counters, the
    error stays below 0.35 * `min_share` of the monthly total. The sketch never underestimates, so
    filtering at `min_share` produces no false negatives.
    """
    num_counters = round(10 / min_share)
    sketch = expr(f"approx_top_k_accumulate(user_identifier, {num_counters})")
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_counters // 5})"
    )
    monthly_estimates = (
        issuances.dropna(subset="user_identifier")
        .withColumn("merger", spark_partition_id() % SKETCH_MERGERS)
        .groupBy(month_of("issued_day").alias("issue_month"), "merger")
        .agg(count("*").alias("month_total"), sketch.alias("sketch"))
        .groupBy("issue_month")
        .agg(*sum_columns("month_total"), frequent_items.alias("frequent"))
    )
    return (
        monthly_estimates.select(
            "issue_month",
            "month_total",
            inline("frequent").alias("user_identifier", "approx_count"),
        )
        .filter(col("approx_count") >= min_share * col("month_total"))
        .select("issue_month", "user_identifier", "month_total", "approx_count")
    )


def count_baskets(redemptions: DataFrame, item_col: str) -> DataFrame:
    """Count `users` per `basket`, the sorted set of `item_col` values that a user redeemed.

    Basket size is bounded by the coupon catalog, regardless of how many coupons an account redeems.
    """
    return (
        redemptions.dropna(subset=["user_identifier", item_col])
        .groupBy("user_identifier")
        .agg(sort_array(collect_set(item_col)).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("users"))
    )


def _users_per_item(basket_counts: DataFrame) -> DataFrame:
    return (
        basket_counts.select(explode("basket").alias("item"), "users")
        .groupBy("item")
        .agg(*sum_columns("users"))
    )


def shared_users(basket_counts: DataFrame) -> DataFrame:
    """Count `shared_users` for each pair of overlapping groups, with `group_a` < `group_b`.

    Users are pre-aggregated by basket, which avoids a user-level self-join. Each distinct basket is
    exploded into group pairs, and their counts are partially aggregated before the shuffle.
    """
    return (
        basket_counts.select(
            "basket", "users", posexplode("basket").alias("place", "group_a")
        )
        .withColumn(
            "group_b", explode(F.slice("basket", col("place") + 2, size("basket")))
        )
        .groupBy("group_a", "group_b")
        .agg(F.sum("users").alias("shared_users"))
    )


def group_overlap(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Compute audience sizes, intersection, Jaccard index and lift for group pairs that share a redeeming user."""
    basket_counts = materialize(
        count_baskets(with_group(redemptions, coupons), GROUP_KEY)
    )
    audience_sizes = _users_per_item(basket_counts)
    total_users = basket_counts.agg(F.sum("users")).scalar()
    users_a = col("users_a")
    users_b = col("users_b")
    intersection = col("shared_users")
    return (
        shared_users(basket_counts)
        .join(audience_sizes.toDF("group_a", "users_a"), "group_a")
        .join(audience_sizes.toDF("group_b", "users_b"), "group_b")
        .select(
            "group_a",
            "group_b",
            users_a,
            users_b,
            intersection,
            (intersection / (users_a + users_b - intersection)).alias("jaccard"),
            (
                intersection.cast("double")
                * total_users
                / (users_a.cast("double") * users_b)
            ).alias("lift"),
        )
    )


def greedy_reach(redemptions: DataFrame, max_coupons: int = 10) -> DataFrame:
    """Select coupons by greedy maximum coverage, each adding the most redeeming users not yet covered.

    Each iteration scans the staged baskets once and collects only the top coupon to the driver.
    """
    marginal_gains: dict[int, int] = {}
    with staged(count_baskets(redemptions, "coupon_identifier")) as basket_counts:
        uncovered_baskets = basket_counts
        while len(marginal_gains) < max_coupons:
            top_coupon = (
                _users_per_item(uncovered_baskets)
                .orderBy(desc("users"), "item")
                .first()
            )
            if top_coupon is None:
                break
            marginal_gains[top_coupon.item] = top_coupon.users
            uncovered_baskets = uncovered_baskets.filter(
                ~array_contains("basket", top_coupon.item)
            )
        audience_sizes = dict(
            _users_per_item(basket_counts)
            .filter(col("item").isin(list(marginal_gains)))
            .collect()
        )
    rows, reached_users = [], 0
    for pick_no, (coupon_id, added_users) in enumerate(marginal_gains.items(), start=1):
        reached_users += added_users
        rows.append(
            (pick_no, coupon_id, audience_sizes[coupon_id], added_users, reached_users)
        )
    schema = "pick_no INT, coupon_identifier BIGINT, own_users BIGINT, added_users BIGINT, reached_users BIGINT"
    return create_small_df(redemptions.sparkSession, rows, schema)


def redemption_bursts(
    redemptions: DataFrame, window_hours: int = 24, min_redemptions: int = 4
) -> DataFrame:
    """Return the earliest peak window of each account with at least `min_redemptions` within `window_hours`.

    Uses a sweep line over the window start. Each redemption emits a +1 event `window_hours` before
    its timestamp and a -1 event at its timestamp. A running sum of these events gives the totals
    for every sliding window without comparing redemptions pairwise.
    """
    boundary_events = array(
        struct(
            (col("used_date") - hours(window_hours)).alias("time"), lit(1).alias("step")
        ),
        struct(col("used_date").alias("time"), lit(-1).alias("step")),
    )
    events = redemptions.dropna(subset="user_identifier").select(
        "user_identifier",
        "identifier",
        coalesce_zero("benefit").alias("benefit"),
        inline(boundary_events),
    )
    window_totals = with_running_aggregates(
        events,
        "user_identifier",
        ["time", "step", "identifier"],
        peak_count=sum_before("step"),
        peak_amount=sum_before(col("step") * col("benefit")),
    ).filter("step = -1")
    window_stats = struct(col("time").alias("peak_start"), "peak_count", "peak_amount")
    return (
        window_totals.groupBy("user_identifier")
        .agg(
            min_by(window_stats, struct(-col("peak_count"), "time")).alias("peak"),
            count("*").alias("total_count"),
        )
        .select("user_identifier", "peak.*", "total_count")
        .filter(col("peak_count") >= min_redemptions)
    )
