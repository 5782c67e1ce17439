"""Coupon reports, updated incrementally from streams of issued coupons and their change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from growthledger.coupons.joins import GROUP_KEY, prefilter_history, with_group
from growthledger.coupons.labels import TERMS_CLASSIFIER_SQL
from growthledger.coupons.measures import daily_status_counts, spend_measures
from growthledger.coupons.reports import spend_by_label, spend_detail
from growthledger.functions.days import local_day, month_of
from growthledger.functions.measures import ratio
from growthledger.maintenance.changes import (
    change_versions,
    latest_versions,
    snapshot_versions,
)
from growthledger.operators.classify import Classifier
from growthledger.operators.small import create_small_df
from growthledger.sources.tables import get_issuances, get_redemptions
from growthledger.storage.facts import FactTable
from growthledger.storage.folders import staged
from growthledger.storage.table import Batch, StoredTable
from growthledger.streaming.live import LiveTable
from growthledger.streaming.rollup import IncrementalRollup


def build_live_spend(
    issued: DataFrame,
    coupons: DataFrame,
    history: DataFrame,
    folder: str,
    classifier: Classifier = TERMS_CLASSIFIER_SQL,
) -> LiveTable:
    """Build a live table of spend per day and label from a stream of issued coupons.

    The spend detail is stored and labels are applied on read, so the classifier sees the same rows
    as in the batch report. Each micro-batch uses a batch join, so only its own issuance records
    are shuffled.
    """
    spark = issued.sparkSession
    redemptions = get_redemptions(issued)
    measures = ("used_count", "used_amount")

    def aggregate_spend(detail: DataFrame) -> DataFrame:
        return detail.groupBy(detail.drop(*measures).columns).agg(
            *[F.sum(name).alias(name) for name in measures]
        )

    table = FactTable(spark, f"{folder}/spend", "coupon_identifier", aggregate_spend)
    table.create(
        spend_detail(create_small_df(spark, [], redemptions.schema), coupons, history)
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with staged(batch_df) as redeemed:
            table.add(
                spend_detail(redeemed, coupons, prefilter_history(redeemed, history)),
                batch,
            )

    return LiveTable(
        redemptions,
        folder,
        process_batch,
        table.has_batch,
        lambda: spend_by_label(table.read(), classifier),
    )


def build_live_burn_rate(
    issued: DataFrame,
    coupons: DataFrame,
    folder: str,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> LiveTable:
    """Build a live table of spend per group and sliding window. Each micro-batch upserts only the changed windows."""
    windowed_spend = (
        with_group(get_redemptions(issued), coupons)
        .groupBy(
            window("used_date", window_duration, slide_duration).start.alias(
                "window_start"
            ),
            GROUP_KEY,
        )
        .agg(*spend_measures())
        .withColumn("month", month_of(col("window_start").cast("date")))
    )
    table = StoredTable(
        issued.sparkSession, f"{folder}/burn_rate", partition_by="month"
    )
    table.create(windowed_spend.schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(batch_df, ["window_start", GROUP_KEY], batch=batch)
        table.expire()

    return LiveTable(
        windowed_spend,
        folder,
        process_batch,
        table.has_batch,
        lambda: table.read().drop("month"),
        output_mode="update",
    )


def build_live_usage(issued: DataFrame, changes: DataFrame, folder: str) -> LiveTable:
    """Build a live table of status counts per issue day from the `issued` snapshot and its change stream."""

    def count_statuses(versions: DataFrame) -> DataFrame:
        return daily_status_counts(get_issuances(versions.filter("present")))

    facts = change_versions(changes).select(
        "identifier", "change_id", "present", "status", "got_date"
    )
    rollup = IncrementalRollup(
        facts, folder, "identifier", latest_versions, count_statuses
    )
    rollup.start_from(snapshot_versions(issued).select(facts.columns))
    return rollup.live(
        lambda counts: counts.withColumn(
            "use_rate", ratio("used_count", "issued_count")
        )
    )


def build_live_change_log(changes: DataFrame, folder: str) -> LiveTable:
    """Build a deduplicated, append-only change log table partitioned by `change_day`.

    Duplicates can arrive arbitrarily far apart, so tracking IDs in Spark would need unbounded state.
    They share a `change_day`, so each micro-batch is deduplicated against only the partitions it touches.
    """
    dated_changes = changes.select(
        "change_id",
        local_day("changed_at").alias("change_day"),
        *changes.drop("change_id").columns,
    )
    table = StoredTable(
        changes.sparkSession, f"{folder}/changes", partition_by="change_day"
    )
    table.create(dated_changes.schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with staged(batch_df.distinct()) as deduplicated:
            days = table.partitions_of(deduplicated)
            table.append(
                table.clustered(
                    deduplicated.join(table.read(days), "change_id", "left_anti")
                ),
                batch,
            )
        table.compact(days)
        table.expire()

    return LiveTable(dated_changes, folder, process_batch, table.has_batch, table.read)
