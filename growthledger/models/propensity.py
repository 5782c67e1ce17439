"""Propensity models for first-order conversion, reorders and coupon redemption.

Features are point-in-time correct: each example uses only data available at its own timestamp,
so the same features serve for both training and scoring.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lit,
    try_divide,
    weekday,
    when,
)

from growthledger.buyers.funnels import first_order_lags
from growthledger.coupons.joins import GROUP_KEY, with_coupon_definition
from growthledger.coupons.measures import is_used
from growthledger.functions.days import DayRange, day_literal, local_day
from growthledger.functions.measures import total
from growthledger.models import linear
from growthledger.models.linear import indicator, log_scale
from growthledger.operators.reshape import union_by_name
from growthledger.operators.timeline import (
    with_running_aggregates,
    count_before,
    first_after,
    last_before,
    min_before,
    sum_before,
)
from growthledger.sources.tables import Tables
from growthledger.storage.folders import materialize

ISSUE_KINDS = ("AUTO", "DOWNLOAD", "CODE", "MANUAL")


@dataclass(frozen=True)
class Examples:
    """A labeled dataset with a `key`, a `day`, a boolean `outcome`, and numeric and categorical features."""

    rows: DataFrame
    key: str
    outcome: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()

    def train(self, last_day: date, model_path: str) -> None:
        """Train on the examples through `last_day`. Their outcome windows must be complete."""
        train_df = self.rows.filter(col("day") <= day_literal(last_day))
        linear.train(
            train_df,
            model_path,
            "binomial",
            self.outcome,
            self.numbers,
            self.categories,
        )

    def score(self, days: DayRange, model_path: str) -> DataFrame:
        """Return the examples in `days` with their outcome to date and the saved model's `score`."""
        score_df = self.rows.filter(
            col("day").between(day_literal(days.start), day_literal(days.end))
        )
        return linear.predict(score_df, model_path).select(
            self.key, self.outcome, col("prediction").alias("score")
        )


def _build_examples(
    df: DataFrame,
    key: str,
    day: Column,
    outcome: tuple[str, Column],
    numeric_features: dict[str, Column],
    categorical_features: dict[str, Column] | None = None,
) -> Examples:
    label_name, label = outcome
    columns = {
        "day": day,
        label_name: coalesce(label, lit(False)),
        **numeric_features,
        **(categorical_features or {}),
    }
    selected = df.select(
        key, *[column.alias(alias) for alias, column in columns.items()]
    )
    return Examples(
        materialize(selected),
        key,
        label_name,
        tuple(numeric_features),
        tuple(categorical_features or ()),
    )


def first_order_examples(tables: Tables, horizon_days: int = 10) -> Examples:
    """Build examples for members with no order through their sign-up day, using coupons and points received by then."""
    grants = tables["point_grant"]
    daily_incentives = (
        union_by_name(
            tables.issuances.select(
                "user_identifier",
                col("issued_day").alias("day"),
                "identifier",
                "benefit",
            ),
            grants.select("user_identifier", local_day("date").alias("day"), "amount"),
        )
        .groupBy("user_identifier", "day")
        .agg(
            count("identifier").alias("coupons"),
            F.max("benefit").alias("benefit"),
            F.sum("amount").alias("points"),
        )
    )
    received_by_signup_day = col("day") <= col("cohort_day")
    members = (
        first_order_lags(tables.signups, tables.orders)
        .filter("lag_days IS NULL OR lag_days > 0")
        .join(daily_incentives, "user_identifier", "left")
        .groupBy("user_identifier", "cohort_day", "lag_days")
        .agg(
            total("coupons", received_by_signup_day).alias("coupons"),
            F.max(when(received_by_signup_day, col("benefit"))).alias("benefit"),
            total("points", received_by_signup_day).alias("points"),
        )
    )
    numeric_features = {
        "has_coupon": indicator(col("coupons") > 0),
        "coupons": log_scale("coupons"),
        "best_benefit": log_scale("benefit", 1_000),
        "points": log_scale("points", 1_000),
        "on_weekend": indicator(weekday("cohort_day") >= 5),
    }
    outcome = ("converted", col("lag_days") <= horizon_days)
    return _build_examples(
        members, "user_identifier", col("cohort_day"), outcome, numeric_features
    )


def reorder_examples(orders: DataFrame, horizon_days: int = 14) -> Examples:
    """Build one example per order, using its amount and the buyer's prior order count and order intervals."""
    order_history = with_running_aggregates(
        orders,
        "user_identifier",
        ["created_date", "order_id"],
        earlier=count_before(),
        first_day=min_before("order_day"),
        previous_day=last_before("order_day"),
        next_day=first_after("order_day"),
    )
    numeric_features = {
        "is_first": indicator(col("earlier") == 0),
        "earlier_orders": log_scale("earlier"),
        "last_gap": log_scale(datediff("order_day", "previous_day")),
        "mean_gap": log_scale(
            try_divide(datediff("order_day", "first_day"), "earlier")
        ),
        "amount": log_scale("amount", 1_000),
    }
    outcome = ("reordered", datediff("next_day", "order_day") <= horizon_days)
    return _build_examples(
        order_history, "order_id", col("order_day"), outcome, numeric_features
    )


def redemption_examples(tables: Tables, horizon_days: int = 14) -> Examples:
    """Build one example per issued coupon, using its terms, group, issue kind and the user's history."""
    day = local_day("time")
    coupon_events = tables.issuances.select(
        "user_identifier",
        col("got_date").alias("time"),
        lit("coupon").alias("event"),
        "identifier",
        "coupon_identifier",
        "benefit",
        "min_order_amount",
        (
            is_used() & (datediff(local_day("used_date"), "issued_day") <= horizon_days)
        ).alias("redeemed"),
    )
    # Timestamp ties are broken by event name, so a coupon's history includes a simultaneous sign-up but not an order.
    events = union_by_name(
        tables["app_user"].selectExpr(
            "identifier AS user_identifier",
            "created_date AS time",
            "'account' AS event",
        ),
        with_coupon_definition(coupon_events, tables["coupon"].drop("name"), "left"),
        tables.orders.selectExpr(
            "user_identifier",
            "created_date AS time",
            "'order' AS event",
            "order_id AS identifier",
        ),
    )
    is_order = col("event") == "order"
    coupons_with_history = with_running_aggregates(
        events,
        "user_identifier",
        ["time", "event", "identifier"],
        orders=sum_before(is_order.cast("int")),
        last_order_day=last_before(when(is_order, day)),
        signup_day=last_before(when(col("event") == "account", day)),
    ).filter("event = 'coupon'")
    issue_kind_flags = (
        tables["coupon_issued_history"]
        .filter(col("issue_kind").isin(*ISSUE_KINDS))
        .groupBy(col("issued_coupon_identifier").alias("identifier"))
        .agg(*[bool_or(col("issue_kind") == kind).alias(kind) for kind in ISSUE_KINDS])
    )
    account_age = datediff(day, "signup_day")
    numeric_features = {
        "benefit": log_scale("benefit", 1_000),
        "minimum_order": log_scale("min_order_amount", 1_000),
        "has_ordered": indicator(col("orders") > 0),
        "orders": log_scale("orders"),
        "monthly_orders": log_scale(30 * col("orders") / (account_age + 7)),
        "days_since_order": log_scale(datediff(day, "last_order_day")),
        "is_new": indicator(account_age == 0),
        "account_age": log_scale(account_age),
        **{f"is_{kind.lower()}": indicator(col(kind)) for kind in ISSUE_KINDS},
    }
    df = coupons_with_history.join(issue_kind_flags, "identifier", "left")
    categorical_features = {"coupon_group": col(GROUP_KEY).cast("string")}
    return _build_examples(
        df,
        "identifier",
        day,
        ("redeemed", col("redeemed")),
        numeric_features,
        categorical_features,
    )
