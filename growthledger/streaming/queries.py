"""Run the streaming reports over a replay of the Parquet tables in `data_dir`.

The tables are replayed out of order in several micro-batches. The stream stops after each one and resumes
from its checkpoint, and the result is read back from its output table. All of this is stored under
`store`, which defaults to a new scratch folder. Pass the same `store` to resume an interrupted replay.
"""

from pyspark.sql import DataFrame, SparkSession

from growthledger.sources.replay import NUM_MICRO_BATCHES, Replay
from growthledger.sources.tables import Tables
from growthledger.storage.folders import new_scratch_folder
from growthledger.streaming import buyers, coupons, points
from growthledger.streaming.live import LiveTable


class _SourceReplayer:
    """Loads the source tables and replays selected ones as streams."""

    def __init__(self, spark: SparkSession, data_dir: str, store: str | None):
        self.tables = Tables.parquet(spark, data_dir)
        self.folder = store or new_scratch_folder(spark, "live")
        self._replays: list[Replay] = []

    def stream(self, table_name: str) -> DataFrame:
        self._replays.append(
            Replay(
                self.tables[table_name], folder=f"{self.folder}/replays/{table_name}"
            )
        )
        return self._replays[-1].stream()

    def orders(self) -> DataFrame:
        return self.tables.rules.orders(self.stream("user_order"))

    def play(self, live_table: LiveTable) -> DataFrame:
        for batch_index in range(NUM_MICRO_BATCHES):
            for replay in self._replays:
                replay.deliver(batch_index)
            live_table.catch_up()
        return live_table.read()


def stream_coupon_spend(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute daily coupon spend per category from a stream of issued coupons."""
    replayer = _SourceReplayer(spark, data_dir, store)
    catalogue = replayer.tables["coupon"]
    history = replayer.tables["coupon_issued_history"]
    return replayer.play(
        coupons.build_live_spend(
            replayer.stream("issued_coupon"), catalogue, history, replayer.folder
        )
    )


def stream_coupon_burn_rate(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute spend per coupon group in one-hour windows sliding every 15 minutes, to detect campaign overspend."""
    replayer = _SourceReplayer(spark, data_dir, store)
    return replayer.play(
        coupons.build_live_burn_rate(
            replayer.stream("issued_coupon"), replayer.tables["coupon"], replayer.folder
        )
    )


def stream_coupon_usage(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute status counts per issue day, updated incrementally from the change log."""
    replayer = _SourceReplayer(spark, data_dir, store)
    changes = replayer.stream("issued_coupon_change")
    return replayer.play(
        coupons.build_live_usage(
            replayer.tables["issued_coupon"], changes, replayer.folder
        )
    )


def stream_change_landing(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the change log exactly once despite duplicate and out-of-order delivery."""
    replayer = _SourceReplayer(spark, data_dir, store)
    return replayer.play(
        coupons.build_live_change_log(
            replayer.stream("issued_coupon_change"), replayer.folder
        )
    )


def stream_first_order_funnel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the first-order funnel from streams of sign-ups and orders."""
    replayer = _SourceReplayer(spark, data_dir, store)
    signups = replayer.tables.rules.signups(replayer.stream("app_user"))
    return replayer.play(
        buyers.live_first_order_funnel(signups, replayer.orders(), replayer.folder)
    )


def stream_repeat_order_funnel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the funnel from second to third order from a stream of orders."""
    replayer = _SourceReplayer(spark, data_dir, store)
    return replayer.play(
        buyers.live_repeat_order_funnel(replayer.orders(), 2, replayer.folder)
    )


def stream_buyer_spells(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute each buyer's order sessions; a session ends after 14 days without an order."""
    replayer = _SourceReplayer(spark, data_dir, store)
    return replayer.play(
        buyers.build_live_order_sessions(replayer.orders(), replayer.folder)
    )


def stream_point_spend(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute daily campaign point spend by matching a stream of spends to a stream of grants."""
    replayer = _SourceReplayer(spark, data_dir, store)
    grants = replayer.tables.rules.campaign_grants(replayer.stream("point_grant"))
    return replayer.play(
        points.live_spend(
            replayer.stream("point_used_history"), grants, replayer.folder
        )
    )
