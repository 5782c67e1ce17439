"""Entry points for running models on the Parquet tables in `data_dir`.

Predictions are backtests: models train on earlier days only, and results include the actual outcomes.
Models are saved to `store`, which defaults to a new scratch folder. Retraining overwrites the saved model.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from growthledger.coupons.performance import daily_group_spend
from growthledger.functions.days import DayRange
from growthledger.models import (
    effects,
    forecasts,
    markov,
    propensity,
    recommendations,
    segments,
    uplift,
)
from growthledger.periods import AS_OF
from growthledger.sources.tables import Tables
from growthledger.storage.folders import materialize, new_scratch_folder
from growthledger.storage.table import StoredTable

# Number of most recent days held out from propensity model training.
HELD_OUT_DAYS = 75

LAST_RECOMMENDER_DAY = date(2024, 5, 31)


def _back_test(
    examples: propensity.Examples, horizon_days: int, as_of: date, model_path: str
) -> DataFrame:
    """Train, then score examples that follow the last training outcome window and have known outcomes by `as_of`."""
    last_training_day = as_of - timedelta(days=HELD_OUT_DAYS)
    horizon = timedelta(days=horizon_days)
    examples.train(last_training_day, model_path)
    return examples.score(
        DayRange(last_training_day + horizon + timedelta(days=1), as_of - horizon),
        model_path,
    )


def first_order_propensity(
    spark: SparkSession, data_dir: str, store: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Predict the probability that a new member with no order on their sign-up day orders within 10 days."""
    examples = propensity.first_order_examples(
        Tables.parquet(spark, data_dir), horizon_days=10
    )
    return _back_test(
        examples, 10, as_of, store or new_scratch_folder(spark, "first-order-model")
    )


def reorder_propensity(
    spark: SparkSession, data_dir: str, store: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Predict the probability that an order is followed by another within 14 days."""
    examples = propensity.reorder_examples(
        Tables.parquet(spark, data_dir).orders, horizon_days=14
    )
    return _back_test(
        examples, 14, as_of, store or new_scratch_folder(spark, "reorder-model")
    )


def coupon_redemption_propensity(
    spark: SparkSession, data_dir: str, store: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Predict the probability, at issue time, that a coupon is redeemed within 14 days."""
    examples = propensity.redemption_examples(
        Tables.parquet(spark, data_dir), horizon_days=14
    )
    return _back_test(
        examples, 14, as_of, store or new_scratch_folder(spark, "redemption-model")
    )


def buyer_value_forecast(
    spark: SparkSession, data_dir: str, store: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the revenue forecast for each buyer over the last eight weeks."""
    tables = Tables.parquet(spark, data_dir)
    horizon_days = 56
    model_path = store or new_scratch_folder(spark, "buyer-value-model")
    cutoff = as_of - timedelta(days=horizon_days)
    forecasts.train_buyer_value(
        tables.members, tables.orders, cutoff, horizon_days, model_path
    )
    return forecasts.forecast_buyer_value(
        tables.members, tables.orders, cutoff, horizon_days, model_path
    )


def coupon_spend_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the daily spend forecast for each coupon group over the last two weeks."""
    tables = Tables.parquet(spark, data_dir)
    daily_spend = materialize(daily_group_spend(tables.redemptions, tables["coupon"]))
    return forecasts.forecast_group_spend(
        daily_spend, as_of - timedelta(days=14), horizon_days=14
    )


def buyer_clusters(
    spark: SparkSession, data_dir: str, store: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency, spend and coupon use."""
    tables = Tables.parquet(spark, data_dir)
    model_path = store or new_scratch_folder(spark, "segment-model")
    return segments.segment_buyers(
        tables.orders, tables["issued_coupon"], as_of, model_path
    )


def coupon_group_recommendations(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: date = LAST_RECOMMENDER_DAY,
) -> DataFrame:
    """Save and return the top three coupon groups that each coupon user has not yet redeemed."""
    tables = Tables.parquet(spark, data_dir)
    output_table = StoredTable(
        spark, store or new_scratch_folder(spark, "group-suggestions")
    )
    output_table.overwrite(
        recommendations.recommend_groups(tables.redemptions, tables["coupon"], as_of)
    )
    return output_table.read()


def coupon_markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first orders to coupon groups using Markov chain removal effects."""
    tables = Tables.parquet(spark, data_dir)
    transitions = markov.group_transitions(
        tables.signups, tables.orders, tables.issuances, tables["coupon"]
    )
    return markov.removal_effects(transitions)


def buyer_state_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project how many current members will be prospects, active, cooling or lapsed over the next 12 weeks."""
    tables = Tables.parquet(spark, data_dir)
    return markov.project_states(
        markov.state_transitions(tables.signups, tables.orders, as_of)
    )


def coupon_adjusted_use_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coupon's use rate, both raw and adjusted for recipient effects."""
    return effects.adjusted_use_rates(Tables.parquet(spark, data_dir)["issued_coupon"])


def coupon_uplift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Estimate incremental orders and cost per incremental order for each coupon group."""
    tables = Tables.parquet(spark, data_dir)
    return uplift.group_uplift(
        tables.signups,
        tables.orders,
        tables.issuances,
        tables["coupon"],
        tables["coupon_issued_history"],
        as_of,
    )
