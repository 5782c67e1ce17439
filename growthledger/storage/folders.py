"""Folder and checkpoint utilities for the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The subfolder holding the latest version of an artifact that is replaced in full, such as an export or a model.
CURRENT = "current"

_owned_checkpoints: ContextVar[list[str]] = ContextVar("own_steps")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint folder, which every executor can access.

    The checkpoint folder may be unset only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="growthledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and read it back. The result survives executor loss."""
    checkpoint_path = new_scratch_folder(rows.sparkSession, "step")
    _owned_checkpoints.get([]).append(checkpoint_path)
    return _checkpoint_to_parquet(rows, checkpoint_path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that `materialize` created in the block. Write out any results before then."""
    checkpoint_paths = []
    token = _owned_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _owned_checkpoints.reset(token)
        for checkpoint_path in checkpoint_paths:
            remove_scratch_folder(spark, checkpoint_path)


def remove_scratch_folder(spark: SparkSession, scratch_path: str) -> None:
    """Recursively delete a uniquely named folder created by this run. Never pass a user-supplied or pre-existing path."""
    _file_system(spark, scratch_path).delete(_hadoop_path(spark, scratch_path), True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of the block and delete its staging folder on exit.

    Unlike a cached DataFrame, it has a known size, so Spark can decide at planning time whether to broadcast it.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_folder(spark, "staged")
    try:
        yield _checkpoint_to_parquet(rows, staging_path)
    finally:
        remove_scratch_folder(spark, staging_path)


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


class Folder:
    """Basic file operations for managing metadata on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._files = _file_system(spark, self.path)

    def _child(self, name: str):
        return _hadoop_path(self._spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        entries = [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a staging path that is promoted to the CURRENT subfolder if the block succeeds.

        The previous version is archived under `_earlier`.
        """
        version = uuid.uuid4().hex
        yield f"{self.path}/_draft-{version}"
        if self.has(CURRENT):
            self.move(
                CURRENT, f"_earlier/{len(self.names_in('_earlier')) + 1:06d}-{version}"
            )
        self.move(f"_draft-{version}", CURRENT)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, raising FileExistsError if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")
