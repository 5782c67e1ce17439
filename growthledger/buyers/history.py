"""Per-buyer order sequencing. Orders are always numbered over the full history, not just the reporting range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from growthledger.functions.days import DayRange, local_day, seconds_between
from growthledger.operators.pruning import prefilter_by_ids
from growthledger.operators.quantiles import exact_percentiles
from growthledger.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_lookup,
    get_shuffle_partitions,
)
from growthledger.operators.timeline import (
    with_running_aggregates,
    count_before,
    first_after,
    last_before,
)

# Order numbers at or above this value are reported in a single bucket.
MAX_ORDER_STEP = 10

# Config key for the largest row_number limit that Spark pushes down before the shuffle.
RANK_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_order_days(orders: DataFrame) -> DataFrame:
    """Return each buyer's `first_order_day`."""
    return orders.groupBy("user_identifier").agg(
        F.min("order_day").alias("first_order_day")
    )


def prefilter_active_buyer_orders(orders: DataFrame, days: DayRange) -> DataFrame:
    """Prefilter orders to buyers who ordered in `days`, without a shuffle. A few false positives may remain."""
    return prefilter_by_ids(
        orders,
        "user_identifier",
        orders.filter(days.covers("created_date")).select("user_identifier"),
    )


def earliest_orders(orders: DataFrame, count: int) -> DataFrame:
    """Return `created_date` and `order_seq` for each buyer's first `count` orders. Ties get distinct row numbers.

    Spark pushes the row_number limit down before the shuffle, so a hot key shuffles only a few rows per task.
    If `count` exceeds the session's pushdown threshold, the limit is first applied within salted partitions.
    """
    spark = orders.sparkSession
    if count > int(spark.conf.get(RANK_LIMIT_SETTING)):
        orders = _first_n_orders(
            orders,
            count,
            pmod(xxhash64("created_date"), lit(get_shuffle_partitions(spark))),
        )
    return _first_n_orders(orders, count)


def _first_n_orders(orders: DataFrame, count: int, *salt: Column) -> DataFrame:
    buyer_window = Window.partitionBy("user_identifier", *salt).orderBy("created_date")
    ranked = orders.select(
        "user_identifier",
        "created_date",
        row_number().over(buyer_window).alias("order_seq"),
    )
    return ranked.filter(col("order_seq") <= count)


def nth_orders(orders: DataFrame, n: int, days: DayRange | None = None) -> DataFrame:
    """Return each buyer's n-th order if it falls in `days`, with `cohort_day` and `gap_days` to the next order, if any.

    Only buyers who ordered in `days` are ranked, but the ranking covers their full history.
    """
    if days is not None:
        orders = prefilter_active_buyer_orders(orders, days)
    next_time = lead("created_date").over(
        Window.partitionBy("user_identifier").orderBy("order_seq")
    )
    nth = (
        earliest_orders(orders, n + 1)
        .withColumn("next_time", next_time)
        .filter(col("order_seq") == n)
    )
    if days is not None:
        nth = nth.filter(days.covers("created_date"))
    return nth.select(
        "user_identifier",
        local_day("created_date").alias("cohort_day"),
        datediff(local_day("next_time"), local_day("created_date")).alias("gap_days"),
    )


def with_order_sequence(
    orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `order_seq`, `previous_time` and `next_time` per buyer, ordered by timestamp (nulls last), then order id."""
    sequenced = with_running_aggregates(
        orders.withColumn("undated", isnull("created_date")),
        "user_identifier",
        ["undated", "created_date", "order_id"],
        hot_keys,
        order_seq=count_before(),
        previous_time=last_before("created_date"),
        next_time=first_after("created_date"),
        follows_undated=last_before("undated"),
    )
    return sequenced.withColumns(
        {
            "order_seq": col("order_seq") + 1,
            "previous_time": when(~col("follows_undated"), col("previous_time")),
        }
    ).drop("undated", "follows_undated")


def with_order_gaps(sequenced: DataFrame) -> DataFrame:
    """Add `prev_order_day` and `gap_days` (days since the previous order) to sequenced orders."""
    previous_day = local_day("previous_time")
    return sequenced.withColumns(
        {
            "prev_order_day": previous_day,
            "gap_days": datediff("order_day", previous_day),
        }
    )


def capped_order_step(order_seq: str) -> Column:
    """Return the order sequence number, capped at `MAX_ORDER_STEP`."""
    return least(col(order_seq), lit(MAX_ORDER_STEP)).cast("int")


def cohort_orders(
    orders: DataFrame,
    n: int,
    days: DayRange | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return all orders of buyers whose n-th order falls in `days`, with that order's day as `cohort_day`."""
    cohort = nth_orders(orders.dropna(subset="created_date"), n, days).select(
        "user_identifier", "cohort_day"
    )
    return join_lookup(orders, cohort, "user_identifier", hot=hot_keys)


def cohort_order_history(orders: DataFrame, n: int, days: DayRange) -> DataFrame:
    """Return the cohort's orders with sequence numbers and gaps, without sorting other buyers' orders."""
    hot_keys = find_hot_keys(orders, "user_identifier")
    return with_order_gaps(
        with_order_sequence(cohort_orders(orders, n, days, hot_keys), hot_keys)
    ).select(
        "order_id",
        "user_identifier",
        "order_seq",
        "order_day",
        "prev_order_day",
        "gap_days",
        "cohort_day",
    )


def reorder_gap_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Compute the mean and exact percentiles of seconds to the buyer's next order, by order number."""
    gaps = with_order_sequence(orders).select(
        capped_order_step("order_seq").alias("step"),
        seconds_between("created_date", "next_time").alias("gap"),
    )
    return exact_percentiles(gaps, "step", "gap", percentiles).toDF(
        "step",
        "gap_count",
        "mean_seconds",
        *[f"p{percentile}_seconds" for percentile in percentiles],
    )
