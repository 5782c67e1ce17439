"""A Parquet table with atomic writes.

Overwriting Parquet in place loses rows if a job fails midway. Instead, Spark writes each change to a
new folder, and a small commit file then lists the folders that make up the table. The commit file also
records which batches have been applied, so rerunning a batch is idempotent.
A table supports one writer at a time, and a writer can delete only the folders it wrote.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from growthledger.operators.skew import fits_broadcast
from growthledger.operators.small import create_small_df
from growthledger.storage.folders import Folder, remove_scratch_folder, staged

# Salt buckets per partition. Adaptive query execution coalesces small buckets and splits large ones.
WRITERS_PER_PARTITION = 32

# The folder name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Values of a table's partition column; None selects the whole table.
Partitions = Collection[date | int | None] | None


class Batch(NamedTuple):
    """Identifies an input batch. For a given name, `number` increases monotonically, like a streaming batch ID."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned table at `path`, optionally partitioned by the date or integer column `partition_by`.

    An existing table keeps its original partitioning.
    Every write takes an optional `batch` and is a no-op if that batch is already committed.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._data = f"{self.path}/data"
        # Maps each folder written by this instance to the last version known to reference it.
        self._own_folders: dict[str, int] = {}
        commits = self._folder.names_in("commits")
        self._known = self._load(f"commits/{commits[-1]}") if commits else _Commit()
        self.partition_by = self._known.partition_by if commits else partition_by

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._latest().schema is not None

    def has_batch(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one with the same name, has been committed."""
        return (
            batch is not None
            and self._latest().batches.get(batch.name, -1) >= batch.number
        )

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes don't affect the DataFrame."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(commit.schema)
        folders = self._folders_of(commit, partitions)
        if not folders:
            return create_small_df(self.spark, [], schema.toNullable())
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*[f"{self._data}/{folder}" for folder in folders]).select(
            schema.names
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._publish(_Commit(1, schema.jsonValue(), self.partition_by))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to the table."""
        self.replace([], rows, batch)

    def overwrite(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table's data and schema."""
        self.replace(None, rows, batch)

    def replace(
        self, partitions: Partitions, rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Atomically truncate the given partitions and append `rows`."""
        if self.has_batch(batch):
            return
        base = self._latest()
        retained = sorted(set(base.folders) - set(self._folders_of(base, partitions)))
        schema = (
            rows.schema
            if partitions is None or base.schema is None
            else StructType.fromJson(base.schema)
        )
        if dict(rows.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"rows of {rows.schema.simpleString()} don't fit a table of {schema.simpleString()}"
            )
        name = f"write=v{base.version + 1}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self._data}/{name}", partitionBy=self.partition_by)
        added = (
            [f"{name}/{part}" for part in self._folder.names_in(f"data/{name}")]
            if self.partition_by
            else [name]
        )
        batches = base.batches | ({batch.name: batch.number} if batch else {})
        self._publish(
            _Commit(
                base.version + 1,
                schema.jsonValue(),
                self.partition_by,
                retained + added,
                batches,
            )
        )
        self._own_folders |= dict.fromkeys(
            [*added, *self._own_folders.keys() & retained], base.version + 1
        )

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Upsert `updates`, matching existing rows on `keys` with null-safe equality.

        Matched rows are replaced by `merge_fn(matched_rows, updates)`, or by the updates by default.
        Only partitions that contain an updated key are rewritten, and a row may move between partitions.
        Intended for summary tables; for one row per user or coupon, see `FactTable`.
        """
        if self.has_batch(batch):
            return
        join_cond = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
        with staged(updates) as source:
            source_keys = source.select([col(key).alias(f"_{key}") for key in keys])
            affected_partitions = self.partitions_of(
                self.read().join(source_keys, join_cond, "left_semi")
            )
            target = self.read(affected_partitions)
            replacement = (
                merge_fn(target.join(source_keys, join_cond, "left_semi"), source)
                if merge_fn
                else source
            )
            unchanged = target.join(source_keys, join_cond, "left_anti")
            # If the keys are broadcast, the unchanged rows are rewritten without a shuffle.
            unchanged = (
                unchanged if fits_broadcast(source_keys) else self.clustered(unchanged)
            )
            self.replace(
                affected_partitions,
                unchanged.unionByName(self.clustered(replacement)),
                batch,
            )

    def compact(
        self, partitions: Collection[date | None], max_writes: int = 32
    ) -> None:
        """Compact the small files of each given partition that spans more than `max_writes` writes."""
        if fragmented := self.scattered(partitions, max_writes):
            self.replace(fragmented, self.clustered(self.read(fragmented)))

    def scattered(
        self, partitions: Partitions, max_writes: int
    ) -> list[date | int | None]:
        """Return the given partitions that are fragmented across more than `max_writes` writes."""
        write_counts = Counter(
            folder.split("/")[-1] for folder in self._latest().folders
        )
        return [
            value
            for value in partitions
            if write_counts[self._name_of(value)] > max_writes
        ]

    def partitions_of(self, rows: DataFrame) -> Partitions:
        """Collect the distinct partition values in `rows`: at most one per day for a date-partitioned table."""
        if self.partition_by is None:
            return None
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to write few files per partition, salting to spread a skewed partition across tasks."""
        if self.partition_by is None:
            return rows
        salted = rows.withColumn(
            "_writer", pmod(xxhash64(*rows.columns), lit(WRITERS_PER_PARTITION))
        )
        return salted.hint("rebalance", self.partition_by, "_writer").drop("_writer")

    def superseded_folders(self) -> list[str]:
        """Return the paths of fully unreferenced old or failed writes, for the owner to delete between runs."""
        referenced = {folder.split("/")[0] for folder in self._latest().folders}
        return [
            f"{self._data}/{name}"
            for name in self._folder.names_in("data")
            if name not in referenced
        ]

    def expire(self, keep_versions: int = 8) -> None:
        """Delete folders written by this instance that none of the last `keep_versions` versions references.

        This invalidates DataFrames read from older versions.
        """
        latest = self._latest()
        for folder in self._own_folders.keys() - latest.folders:
            if self._own_folders[folder] <= latest.version - keep_versions:
                remove_scratch_folder(self.spark, f"{self._data}/{folder}")
                del self._own_folders[folder]

    def _publish(self, commit: _Commit) -> None:
        self._folder.publish_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._known = commit

    def _folders_of(self, commit: _Commit, partitions: Partitions) -> list[str]:
        if partitions is None:
            return commit.folders
        partition_dirs = set(map(self._name_of, partitions))
        return [
            folder
            for folder in commit.folders
            if folder.split("/")[-1] in partition_dirs
        ]

    def _name_of(self, partition: date | int | None) -> str:
        return (
            f"{self.partition_by}={_NULL_PARTITION if partition is None else partition}"
        )

    def _latest(self) -> _Commit:
        while self._folder.has(
            next_commit_file := _commit_file(self._known.version + 1)
        ):
            self._known = self._load(next_commit_file)
        return self._known

    def _load(self, name: str) -> _Commit:
        return _Commit(**json.loads(self._folder.read_text(name)))


def _commit_file(version: int) -> str:
    return f"commits/{version:012d}.json"
