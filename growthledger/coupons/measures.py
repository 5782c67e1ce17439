"""Aggregate measures for issued coupons. Status matching is exact and case-sensitive: `used` is not `USED`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, when

from growthledger.functions.measures import total
from growthledger.operators.distinct import aggregate_with_users

# Statuses with a dedicated count column.
REPORTED_STATUSES = ("AVAILABLE", "USED", "EXPIRED")

ISSUANCE_MEASURES = (
    "issued_count",
    "issued_users",
    "available_count",
    "used_count",
    "used_users",
    "expired_count",
    "other_count",
    "used_amount",
)


def is_used() -> Column:
    """Return whether a coupon has been used."""
    return col("status") == "USED"


def status_bucket() -> Column:
    """Map the status to `available`, `used`, `expired` or `other`. A null status stays null."""
    is_reported = col("status").isin(*REPORTED_STATUSES)
    return when(is_reported, lower("status")).when(~is_reported, "other")


def status_counts() -> dict[str, Column]:
    """Return count expressions for all rows and for each status bucket, keyed by output column name."""
    status = col("status")
    return {
        "issued_count": F.count("*"),
        **{
            f"{name.lower()}_count": count_if(status == name)
            for name in REPORTED_STATUSES
        },
        "other_count": count_if(~status.isin(*REPORTED_STATUSES)),
    }


def daily_status_counts(issuances: DataFrame) -> DataFrame:
    """Compute `status_counts` per issue day."""
    return issuances.groupBy("issued_day").agg(
        *[count.alias(name) for name, count in status_counts().items()]
    )


def spend_measures() -> list[Column]:
    """Return the `used_count` and `used_amount` aggregate expressions for redemptions."""
    return [F.count("*").alias("used_count"), total("benefit").alias("used_amount")]


def issuance_measures(issued: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ISSUANCE_MEASURES by `keys`. `used_amount` is null only if every row is used and has a null benefit."""
    used_amount = F.sum(when(is_used(), col("benefit")).otherwise(0))
    aggregated = aggregate_with_users(
        issued,
        keys,
        additive={**status_counts(), "used_amount": used_amount},
        users={"issued_users": lit(True), "used_users": is_used()},
    )
    return aggregated.select(*keys, *ISSUANCE_MEASURES)
