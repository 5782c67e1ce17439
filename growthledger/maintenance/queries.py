"""Predefined maintenance jobs over the Parquet tables in `data_dir`.

Jobs that write tables do so under `store` (a new scratch folder by default) and read their result back from there.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from growthledger.coupons.measures import daily_status_counts
from growthledger.maintenance import quality
from growthledger.maintenance.backfill import SpendBackfill
from growthledger.maintenance.buyer_state import BuyerState
from growthledger.maintenance.changes import (
    CouponMirror,
    UsageLedger,
    coupons_as_of,
    status_history,
)
from growthledger.maintenance.snapshot import Snapshot
from growthledger.periods import AS_OF
from growthledger.sources.replay import Replay
from growthledger.sources.tables import Tables, get_issuances
from growthledger.storage.folders import new_scratch_folder
from growthledger.storage.table import StoredTable


def source_snapshot_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Snapshot the seven source tables, partitioned by business month, and return the load manifest."""
    snapshot = Snapshot(spark, store or new_scratch_folder(spark, "snapshot"))
    snapshot.load(Tables.parquet(spark, data_dir))
    return snapshot.manifest()


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in accounts, orders, issuance records and point spends."""
    return quality.audit(Tables.parquet(spark, data_dir))


def issued_coupon_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Split the issued coupons into clean and quarantine tables, and return the failure reasons."""
    store = store or new_scratch_folder(spark, "validated-coupons")
    clean = StoredTable(spark, f"{store}/clean")
    quarantine = StoredTable(spark, f"{store}/quarantine")
    quality.quarantine_issued_coupons(
        Tables.parquet(spark, data_dir), clean, quarantine
    )
    return quarantine.read().select("identifier", "reason", "failed_checks")


def issued_coupon_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sync a replica of the issued coupons by merging the change log in batches."""
    tables = Tables.parquet(spark, data_dir)
    mirror = CouponMirror(spark, store or new_scratch_folder(spark, "coupon-mirror"))
    mirror.start_from(tables["issued_coupon"])
    for changes in Replay(tables["issued_coupon_change"], deliveries=2).batches():
        mirror.merge(changes)
    return mirror.read()


def coupon_status_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 status history of every issued coupon, so that past reports can be reproduced."""
    tables = Tables.parquet(spark, data_dir)
    history = StoredTable(spark, store or new_scratch_folder(spark, "status-history"))
    history.overwrite(
        status_history(tables["issued_coupon"], tables["issued_coupon_change"])
    )
    return history.read()


def coupon_usage_as_of(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF + timedelta(days=3)
) -> DataFrame:
    """Return point-in-time status counts per issue day at the end of `as_of`."""
    tables = Tables.parquet(spark, data_dir)
    issued_as_of = coupons_as_of(
        tables["issued_coupon"], tables["issued_coupon_change"], as_of
    )
    return daily_status_counts(get_issuances(issued_as_of))


def coupon_usage_restatement(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    name: str = f"changes after {AS_OF}",
) -> DataFrame:
    """Update the stored daily usage counts from the change log, and return the restated metrics."""
    tables = Tables.parquet(spark, data_dir)
    ledger = UsageLedger(spark, store or new_scratch_folder(spark, "usage-ledger"))
    ledger.restate(tables["issued_coupon"], tables["issued_coupon_change"], name)
    return ledger.restated(name)


def buyer_state_incremental(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply new orders to the stored buyer state in batches over two runs; the second replays the first batch."""
    store = store or new_scratch_folder(spark, "buyer-state")
    batches = list(
        BuyerState(spark, store)
        .batches_of(Tables.parquet(spark, data_dir).orders)
        .items()
    )
    for run_batches in (batches[:1], batches):
        state = BuyerState(spark, store)
        for name, orders in run_batches:
            state.apply(orders, name)
    return state.read()


def coupon_spend_backfill(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill daily spend per coupon group over two runs; the second skips completed months."""
    tables = Tables.parquet(spark, data_dir)
    store = store or new_scratch_folder(spark, "spend-history")
    initial_run = SpendBackfill(tables, store)
    initial_run.run(max_months=len(initial_run.pending_months()) // 2)
    resumed_run = SpendBackfill(tables, store)
    resumed_run.run()
    return resumed_run.read()
