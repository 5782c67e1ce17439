"""Recommend the coupon groups that a user is likely to redeem next."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    md5,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from growthledger.coupons.audience import shared_users
from growthledger.coupons.joins import GROUP_KEY, with_group
from growthledger.functions.days import day_literal, on_or_before
from growthledger.functions.measures import sum_columns
from growthledger.operators.reshape import union_by_name
from growthledger.operators.skew import join_lookup
from growthledger.storage.folders import materialize

# Added to both the observed and expected shared user counts to shrink small-sample lift toward 1.
LIFT_SMOOTHING = 10


def recommend_groups(
    redemptions: DataFrame,
    coupons: DataFrame,
    last_day: date,
    top_k: int = 3,
    recent_days: int = 28,
) -> DataFrame:
    """Return the `top_k` unredeemed groups for each user with a redemption through `last_day`.

    The score is a naive Bayes log-odds. The prior is the group's user acquisition rate over the last
    `recent_days`, which decays for ended campaigns and one-time offers. It is multiplied by the
    co-occurrence lift with each group the user has redeemed, provided the two groups share users.
    Each distinct basket of groups is scored once, and the model is kept as a DataFrame.
    """
    history = with_group(
        redemptions.filter(on_or_before("used_date", last_day)), coupons
    ).dropna(subset="user_identifier")
    before_recent_window = datediff(day_literal(last_day), "used_day") >= recent_days
    users = materialize(
        history.groupBy("user_identifier").agg(
            sort_array(collect_set(GROUP_KEY)).alias("basket"),
            collect_set(when(before_recent_window, col(GROUP_KEY))).alias(
                "established"
            ),
        )
    )
    num_users, max_basket_size = users.agg(count("*"), F.max(size("basket"))).first()
    audience_size = count("*")
    num_established = count_if(array_contains("established", col(GROUP_KEY)))
    log_prior = log(
        (audience_size - num_established + 1) / (num_users - num_established + 2)
    )
    groups = users.withColumn(GROUP_KEY, explode("basket")).groupBy(GROUP_KEY)
    groups = materialize(
        groups.agg(audience_size.alias("audience"), log_prior.alias("prior"))
    )

    basket_id = md5(to_json("basket")).alias("basket_id")
    baskets = materialize(
        users.groupBy("basket").agg(count("*").alias("users")).select("*", basket_id)
    )
    basket_items = baskets.select("basket_id", explode("basket").alias("held"))
    evidence = union_by_name(
        basket_items.join(_pairwise_log_lift(baskets, groups, num_users), "held").drop(
            "held"
        ),
        _top_prior_candidates(
            baskets,
            groups.orderBy(desc("prior"), GROUP_KEY).limit(
                (max_basket_size or 0) + top_k
            ),
            top_k,
        ),
        basket_items.select(
            "basket_id", col("held").alias(GROUP_KEY), lit(True).alias("redeemed")
        ),
    )
    candidates = evidence.groupBy("basket_id", GROUP_KEY).agg(
        *sum_columns("evidence"), F.max("redeemed").alias("redeemed")
    )
    scored = (
        candidates.filter("redeemed IS NULL")
        .join(groups, GROUP_KEY)
        .withColumn("score", expr("prior + evidence"))
    )
    top_per_basket = (
        scored.withColumn(
            "place",
            row_number().over(
                Window.partitionBy("basket_id").orderBy(desc("score"), GROUP_KEY)
            ),
        )
        .filter(col("place") <= top_k)
        .groupBy("basket_id")
        .agg(collect_list(struct("place", GROUP_KEY, "score")).alias("best"))
    )
    recommendations = join_lookup(
        users.select("user_identifier", basket_id),
        materialize(top_per_basket),
        "basket_id",
    )
    return recommendations.select("user_identifier", inline("best"))


def _pairwise_log_lift(
    baskets: DataFrame, groups: DataFrame, num_users: int
) -> DataFrame:
    """Compute the log of the smoothed lift between each `held` group and every group that shares users with it."""
    audiences = groups.select(GROUP_KEY, "audience")
    expected_overlap = col("audience_a") / max(num_users, 1) * col("audience_b")
    lift = (col("shared_users") + LIFT_SMOOTHING) / (expected_overlap + LIFT_SMOOTHING)
    return materialize(
        shared_users(baskets)
        .join(audiences.toDF("group_a", "audience_a"), "group_a")
        .join(audiences.toDF("group_b", "audience_b"), "group_b")
        # Decimal sums are order-independent, so equal candidates stay tied.
        .withColumn("evidence", log(lift).cast("decimal(8, 6)"))
        .selectExpr(
            f"stack(2, group_a, group_b, group_b, group_a) AS (held, {GROUP_KEY})",
            "evidence",
        )
    )


def _top_prior_candidates(
    baskets: DataFrame, top_groups: DataFrame, top_k: int
) -> DataFrame:
    """Select enough of the highest-prior groups per basket to leave `top_k` after excluding the basket's own."""
    ranked = top_groups.select(
        GROUP_KEY,
        row_number().over(Window.orderBy(desc("prior"), GROUP_KEY)).alias("rank"),
    )
    basket_ranks = baskets.select(
        "basket_id", explode(sequence(lit(1), size("basket") + top_k)).alias("rank")
    )
    return join_lookup(basket_ranks, materialize(ranked), "rank").drop("rank")
