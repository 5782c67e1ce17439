"""Checkpointing for pipeline stages, so an interrupted run can resume after its last completed stage."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from growthledger.storage.folders import Folder, temporary_steps

log = logging.getLogger(__name__)


def version_of(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a metadata hash that changes when a file at or under `paths` is added, removed or rewritten.

    File contents are not read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(coalesce(digest, lit(0)))).first()[0]


def stored_stage(
    spark: SparkSession, path: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a stage's Parquet checkpoint under `path`, computing and writing it first if the stage is incomplete.

    Each attempt writes to a new subdirectory and then commits it in a marker file, so partial output is never read.
    """
    folder = Folder(spark, path)
    marker = f"{name}.finished"
    if folder.has(marker):
        log.info("Stage %s is taken from an earlier run", name)
    else:
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        with temporary_steps(spark):
            compute().write.parquet(f"{folder.path}/{attempt_dir}")
        folder.publish_text(marker, attempt_dir)
        log.info("Stage %s is finished", name)
    return spark.read.parquet(f"{folder.path}/{folder.read_text(marker)}")
