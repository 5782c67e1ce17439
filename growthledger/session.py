"""SparkSession factory with settings tuned for this library."""

from pyspark.sql import SparkSession

# None of these settings affects results, so every job also runs in a caller-provided session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches reuse the same plans; the default of 100 evicts their generated code between runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Window group limit pushdown prunes a hot key's rows before the shuffle, but by default only for limits up to 1,000.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Task overhead is low in local mode, so even small files and shuffles are worth splitting across threads.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local session with `local_cores` threads or, if unset, use the master configured by `spark-submit`."""
    builder = SparkSession.builder.appName("growthledger").config(map=_SETTINGS)
    if local_cores:
        local_settings = {
            **_LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": local_cores,
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=settings or {}).getOrCreate()
