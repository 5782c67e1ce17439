"""Replay a stored table as micro-batches for incremental and streaming jobs."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, rand, xxhash64

from growthledger.storage.folders import CURRENT, Folder, new_scratch_folder

NUM_MICRO_BATCHES = 3


class InputChanged(ValueError):
    """Raised when the input differs from the rows that the stored state was built from."""


def compute_checksum(rows: DataFrame) -> str:
    """Return a checksum of the rows that is independent of their order and partitioning."""
    row_count, hash_sum = rows.agg(
        count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(28, 0)"))
    ).first()
    return f"{row_count} rows, {hash_sum}"


class Replay:
    """A table split randomly into micro-batches (deliveries), with each row appearing unchanged and exactly once.

    If `folder` is given, the table is split only once and reopening the replay resumes
    where it stopped. Resuming requires the same input rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        deliveries: int = NUM_MICRO_BATCHES,
        folder: str | None = None,
    ):
        self.deliveries = deliveries
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = Folder(
            self._spark, folder or new_scratch_folder(self._spark, "replay")
        )
        input_fingerprint = json.dumps([deliveries, folder and compute_checksum(rows)])
        if not self._folder.has("input.json"):
            with self._folder.next_version() as staging_path:
                batched_df = rows.withColumn(
                    "delivery", floor(rand(seed=1) * deliveries)
                )
                batched_df.write.parquet(staging_path, partitionBy="delivery")
            self._folder.make("inbox")
            self._folder.publish_text("input.json", input_fingerprint)
        elif self._folder.read_text("input.json") != input_fingerprint:
            raise InputChanged(f"{folder} holds a replay of other rows")

    def batches(self) -> list[DataFrame]:
        """Return one static DataFrame per micro-batch."""
        reader = self._spark.read.schema(f"{self._schema.toDDL()}, delivery INT")
        pending_df = reader.parquet(f"{self._folder.path}/{CURRENT}")
        return [
            pending_df.filter(col("delivery") == batch_id).drop("delivery")
            for batch_id in range(self.deliveries)
        ]

    def stream(self) -> DataFrame:
        """Return a file stream over the delivered micro-batches."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._folder.path}/inbox")

    def deliver(self, batch_id: int) -> None:
        """Move one micro-batch into the stream's input folder."""
        if self._folder.has(f"{CURRENT}/delivery={batch_id}"):
            self._folder.move(f"{CURRENT}/delivery={batch_id}", f"inbox/{batch_id}")
