"""State keyed by user, coupon or grant, with an update cost proportional to the batch size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from growthledger.operators.pruning import prefilter_by_ids
from growthledger.storage.table import Batch, StoredTable

# Consecutive ids are co-located in key ranges. Range ids wrap around modulo RANGES.
IDS_PER_RANGE = 1 << 16
RANGES = 4_096

# A range's delta partition is compacted after this many appends.
WRITES_PER_COMPACTION = 32

# Deltas are merged into the base once they reach this fraction of its row count, which limits write amplification.
MAX_DELTA_TO_BASE_RATIO = 0.25


class FactTable:
    """A merge-on-read table of facts, keyed by the non-null integer column `key`.

    `fold` is the merge function: it reduces facts to a few rows per key with the same columns, and its result
    must not depend on how they were previously grouped. Each key range has a merged base partition and a
    delta partition of later appends. Deltas are merged on read and periodically compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        # Range N stores its base in partition N and its deltas in partition N + RANGES.
        self._table = StoredTable(spark, path, partition_by="shelf")
        if self._table.partition_by != "shelf":
            raise ValueError(f"{path} holds a table of another layout")
        self._key, self._fold = key, fold

    def create(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of a batch or streaming DataFrame, if it doesn't already exist."""
        self._table.create(
            template_df.withColumn("shelf", self._range()).schema.toNullable()
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Bootstrap the table from an initial, already merged snapshot. Subsequent calls are no-ops."""
        self._table.overwrite(self._shelved(snapshot_df, self._range()), Batch("start"))

    def has_batch(self, batch: Batch) -> bool:
        """Return whether `batch` has been committed."""
        return self._table.has_batch(batch)

    def add(self, facts: DataFrame, batch: Batch | None = None) -> None:
        """Append facts atomically, and idempotently per `batch`. Existing rows are read only during compaction."""
        self._table.append(
            self._shelved(self._typed(facts), self._range() + RANGES), batch
        )
        if fragmented_partitions := self._table.scattered(
            range(RANGES, 2 * RANGES), WRITES_PER_COMPACTION
        ):
            self._compact(fragmented_partitions)
        self._table.expire()

    def about(self, keys: DataFrame) -> DataFrame:
        """Look up the unmerged facts for `keys`. Only their ranges are scanned, and only matching rows are shuffled."""
        range_ids = self._table.partitions_of(keys.select(self._range().alias("shelf")))
        stored_df = self._table.read(
            [*range_ids, *(range_id + RANGES for range_id in range_ids)]
        ).drop("shelf")
        return prefilter_by_ids(stored_df, self._key, keys.select(self._key)).join(
            keys, self._key, "left_semi"
        )

    def read(self) -> DataFrame:
        """Return all facts, merged. Only keys with deltas need to be merged again."""
        base_df, delta_df = (
            self._table.read(range(offset, offset + RANGES)).drop("shelf")
            for offset in (0, RANGES)
        )
        changed_keys = delta_df.select(self._key).distinct()
        merged_df = self._typed(
            self._fold(
                base_df.join(changed_keys, self._key, "left_semi").unionByName(delta_df)
            )
        )
        return merged_df.unionByName(base_df.join(changed_keys, self._key, "left_anti"))

    def _compact(self, delta_partitions: list[int]) -> None:
        stored_df = self._table.read(
            [*delta_partitions, *(partition - RANGES for partition in delta_partitions)]
        )
        row_counts = dict(stored_df.groupBy("shelf").count().collect())
        base_partitions = [
            partition - RANGES
            for partition in delta_partitions
            if row_counts[partition]
            >= MAX_DELTA_TO_BASE_RATIO * row_counts.get(partition - RANGES, 0)
        ]
        merged_df = self._typed(
            self._fold(
                self._table.read(delta_partitions + base_partitions).drop("shelf")
            )
        )
        partition_expr = when(
            self._range().isin(base_partitions), self._range()
        ).otherwise(self._range() + RANGES)
        self._table.replace(
            delta_partitions + base_partitions, self._shelved(merged_df, partition_expr)
        )

    def _range(self) -> Column:
        return expr(f"int(pmod({self._key} DIV {IDS_PER_RANGE}, {RANGES}))")

    def _typed(self, facts: DataFrame) -> DataFrame:
        """Cast facts to the table schema, since summing would otherwise widen decimals on every merge."""
        return facts.select(
            [
                col(name).cast(dtype)
                for name, dtype in self._table.read([]).dtypes
                if name != "shelf"
            ]
        )

    def _shelved(self, facts: DataFrame, partition_expr: Column) -> DataFrame:
        # Rebalancing lets adaptive execution write one file per small partition and split large ones.
        return facts.withColumn("shelf", partition_expr).hint("rebalance", "shelf")
