"""Change data capture (CDC) processing for issued coupons.

Each change record holds the full after-image of its row. The highest `change_id` takes precedence, so
changes may be delivered late, out of order or more than once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from growthledger.coupons.measures import is_used
from growthledger.functions.days import month_of, on_or_before
from growthledger.functions.measures import total, sum_columns
from growthledger.operators.reshape import union_by_name
from growthledger.operators.timeline import (
    with_running_aggregates,
    first_after,
    last_before,
    sum_before,
)
from growthledger.sources.tables import get_issuances
from growthledger.storage.facts import FactTable
from growthledger.storage.folders import materialize
from growthledger.storage.table import Batch, StoredTable

_GROUP_KEYS = ["issued_day", "coupon_identifier"]
_METRICS = ("issued", "used", "amount")


def snapshot_versions(issued: DataFrame) -> DataFrame:
    """Convert snapshot rows to baseline versions that any change supersedes."""
    return issued.withColumns(
        {"change_id": lit(None).cast("long"), "present": lit(True)}
    )


def change_versions(changes: DataFrame) -> DataFrame:
    """Convert change records to coupon versions, with `present` set to false for deletes."""
    return changes.withColumn("present", col("change_kind") != "DELETE").drop(
        "change_kind", "changed_at"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each coupon. Partial aggregation reduces hot keys before the shuffle."""
    # Wrap the change id in a struct so that a null sorts lowest instead of being ignored.
    latest = max_by(struct(*versions.drop("identifier").columns), struct("change_id"))
    return (
        versions.groupBy("identifier")
        .agg(latest.alias("latest"))
        .select("identifier", "latest.*")
    )


def coupons_as_of(issued: DataFrame, changes: DataFrame, day: date) -> DataFrame:
    """Return the issued coupons as of the end of a business day after the snapshot."""
    latest = latest_versions(
        change_versions(changes.filter(on_or_before("changed_at", day)))
    )
    return issued.join(latest, "identifier", "left_anti").unionByName(
        latest.filter("present").select(issued.columns)
    )


class CouponMirror:
    """A replica of the issued coupons, kept in sync from the change log.

    A merge only appends the changed coupons. Deletes are stored as tombstones, so that a
    late-arriving older change can't restore a deleted coupon.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = FactTable(spark, path, "identifier", latest_versions)

    def start_from(self, issued: DataFrame) -> None:
        """Load the initial snapshot that the change log applies to. Later calls are no-ops."""
        self._versions.start_from(snapshot_versions(issued))

    def merge(self, changes: DataFrame) -> None:
        """Apply any subset of the change log atomically and idempotently."""
        self._versions.add(latest_versions(change_versions(changes)))

    def read(self) -> DataFrame:
        """Return the current coupons, excluding deleted ones."""
        return self._versions.read().filter("present").drop("change_id", "present")


def status_history(issued: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per coupon and status interval, from `valid_from` to `valid_to`.

    `valid_from` is null for the snapshot's interval, and `valid_to` is null for an open one. Only coupons
    in the change log are sorted; all others pass through with a single interval.
    """
    snapshot = issued.select("identifier", "status")
    changed_ids = changes.select("identifier").distinct()
    present = (col("change_kind") != "DELETE").alias("present")
    states = union_by_name(
        snapshot_versions(snapshot.join(changed_ids, "identifier", "left_semi")),
        changes.select(
            "identifier", "status", "change_id", present, "changed_at"
        ).distinct(),
    )
    state = struct("present", when(col("present"), col("status")).alias("status"))
    transitions = with_running_aggregates(
        materialize(states), "identifier", ["change_id"], previous=last_before(state)
    ).filter(~state.eqNullSafe(col("previous")))
    intervals = with_running_aggregates(
        materialize(transitions.drop("previous")),
        "identifier",
        ["change_id"],
        spells_before=sum_before(col("present").cast("int")),
        valid_to=first_after("changed_at"),
    )
    return union_by_name(
        intervals.filter("present").select(
            "identifier",
            (col("spells_before") + 1).cast("int").alias("version"),
            "status",
            col("changed_at").alias("valid_from"),
            "valid_to",
        ),
        snapshot.join(changed_ids, "identifier", "left_anti").withColumn(
            "version", lit(1)
        ),
    )


def usage_counts(issued: DataFrame) -> DataFrame:
    """Aggregate the `issued` and `used` counts and the redeemed `amount` per issue day and coupon."""
    return (
        get_issuances(issued)
        .groupBy(_GROUP_KEYS)
        .agg(
            count("*").alias("issued"),
            count_if(is_used()).alias("used"),
            total("benefit", is_used()).alias("amount"),
        )
    )


def restated_metrics(
    old_counts: DataFrame, issued: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return old and new metrics for the groups that `changes` alter. `old_counts` must come from `issued`.

    Only changed coupons are re-aggregated: their old values are subtracted and their new values added.
    """
    latest = materialize(latest_versions(change_versions(changes)))
    retractions = usage_counts(issued.join(latest, "identifier", "left_semi"))
    metrics = union_by_name(
        usage_counts(latest.filter("present")),
        retractions.withColumns({name: -col(name) for name in _METRICS}),
        old_counts.withColumnsRenamed({name: f"old_{name}" for name in _METRICS}),
    )
    return (
        metrics.groupBy(_GROUP_KEYS)
        .agg(*sum_columns(*_METRICS, *[f"old_{name}" for name in _METRICS]))
        .filter(" OR ".join(f"{name} != 0" for name in _METRICS))
        .withColumns(
            {f"new_{name}": col(f"old_{name}") + col(name) for name in _METRICS}
        )
        .select(
            *_GROUP_KEYS,
            *[f"{prefix}_{name}" for name in _METRICS for prefix in ("old", "new")],
        )
    )


class UsageLedger:
    """Persisted usage counts per issue day and coupon, with an audit log of restated metrics."""

    def __init__(self, spark: SparkSession, folder: str):
        self._counts = StoredTable(
            spark, f"{folder}/counts", partition_by="issue_month"
        )
        self._restated = StoredTable(spark, f"{folder}/restated")

    def restate(self, issued: DataFrame, changes: DataFrame, name: str) -> None:
        """Update the counts to reflect `changes` applied to `issued`. Idempotent per `name`.

        The first restatement also writes the baseline counts from `issued`.
        """
        self._counts.overwrite(
            _with_issue_month(usage_counts(issued)), Batch("snapshot")
        )
        batch = Batch(f"restatement {name}")
        if not self._restated.has_batch(batch):
            changed_metrics = restated_metrics(self.counts(), issued, changes)
            self._restated.append(
                changed_metrics.withColumn("restatement", lit(name)), batch
            )
        new_counts = self.restated(name).select(
            *_GROUP_KEYS, *[col(f"new_{metric}").alias(metric) for metric in _METRICS]
        )
        self._counts.upsert(
            _with_issue_month(new_counts),
            _GROUP_KEYS,
            lambda _, updates: updates.filter("issued > 0"),
            batch,
        )

    def counts(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read().drop("issue_month")

    def restated(self, name: str) -> DataFrame:
        """Return the metrics changed by the named restatement."""
        return (
            self._restated.read().filter(col("restatement") == name).drop("restatement")
        )


def _with_issue_month(counts: DataFrame) -> DataFrame:
    return counts.withColumn("issue_month", month_of("issued_day"))
