"""Incrementally maintained per-buyer state: first order times, last order time and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from growthledger.buyers.history import earliest_orders
from growthledger.functions.measures import total, sum_columns
from growthledger.operators.small import create_small_df
from growthledger.sources.replay import (
    NUM_MICRO_BATCHES,
    InputChanged,
    compute_checksum,
)
from growthledger.storage.facts import FactTable
from growthledger.storage.table import Batch, StoredTable

_FIRST_ORDER_TIME_COLUMNS = ("first_at", "second_at", "third_at")
_INGEST_LOG_SCHEMA = "first_id BIGINT, last_id BIGINT, parts INT, checksum STRING"


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Aggregate `orders` into one state row per buyer."""
    first_order_times = (
        earliest_orders(orders, len(_FIRST_ORDER_TIME_COLUMNS))
        .groupBy("user_identifier")
        .agg(
            *[
                F.max(when(col("order_seq") == order_seq, col("created_date"))).alias(
                    name
                )
                for order_seq, name in enumerate(_FIRST_ORDER_TIME_COLUMNS, start=1)
            ]
        )
    )
    order_stats = orders.groupBy("user_identifier").agg(
        F.max("created_date").alias("last_at"),
        count("*").alias("order_count"),
        total("amount").alias("total_amount"),
    )
    return first_order_times.join(order_stats, "user_identifier")


def merge_states(states: DataFrame) -> DataFrame:
    """Merge each buyer's partial states, built from disjoint sets of orders. Merge order doesn't matter."""
    sorted_times = sort_array(
        flatten(collect_list(array_compact(array(*_FIRST_ORDER_TIME_COLUMNS))))
    )
    return states.groupBy("user_identifier").agg(
        *[
            get(sorted_times, index).alias(name)
            for index, name in enumerate(_FIRST_ORDER_TIME_COLUMNS)
        ],
        F.max("last_at").alias("last_at"),
        *sum_columns("order_count", "total_amount"),
    )


class BuyerState:
    """The persisted state of all buyers."""

    def __init__(self, spark: SparkSession, path: str):
        self._states = FactTable(
            spark, f"{path}/states", "user_identifier", merge_states
        )
        self._intakes = StoredTable(spark, f"{path}/intakes")

    def apply(self, orders: DataFrame, batch_name: str) -> None:
        """Apply a batch of orders, which must not overlap any other batch. Idempotent per `batch_name`."""
        states = summarize_orders(orders)
        self._states.create(states)
        self._states.add(states, Batch(batch_name))

    def batches_of(
        self, orders: DataFrame, batches_per_ingest: int = NUM_MICRO_BATCHES
    ) -> dict[str, DataFrame]:
        """Split an append-only orders table into batches whose names always map to the same rows.

        Orders above the id high-water mark are recorded as a new ingest and bucketed by a hash of their id.
        Raises InputChanged if previously ingested orders have changed, since no batch could repair the state.
        """
        ingests = (
            self._intakes.read().orderBy("last_id").collect()
            if self._intakes.exists()
            else []
        )
        order_id, new_orders = col("order_id"), orders
        if ingests:
            if (
                compute_checksum(orders.filter(order_id <= ingests[-1].last_id))
                != ingests[-1].checksum
            ):
                raise InputChanged(
                    f"the orders up to id {ingests[-1].last_id} changed since they were taken in"
                )
            new_orders = orders.filter(order_id > ingests[-1].last_id)
        first_id, last_id = new_orders.agg(F.min(order_id), F.max(order_id)).first()
        if last_id is not None:
            ingests.append(
                (first_id, last_id, batches_per_ingest, compute_checksum(orders))
            )
            self._intakes.append(
                create_small_df(orders.sparkSession, ingests[-1:], _INGEST_LOG_SCHEMA)
            )
        self._states.create(summarize_orders(orders))
        return {
            f"orders {start_id} to {end_id}, part {bucket} of {num_buckets}": orders.filter(
                order_id.between(start_id, end_id)
                & (pmod(xxhash64(order_id), lit(num_buckets)) == bucket)
            )
            for start_id, end_id, num_buckets, _ in ingests
            for bucket in range(num_buckets)
        }

    def read(self) -> DataFrame:
        """Return the current state, one row per buyer."""
        return self._states.read()
