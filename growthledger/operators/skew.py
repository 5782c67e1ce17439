"""Hot key detection and skew-aware lookup joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
)

SAMPLE_FRACTION = 0.01

# Keys below this row count are never treated as hot, even if they dominate a small table.
MIN_HOT_ROWS = 2_000

# Cap the number of hot keys to bound the data that is collected and broadcast.
# Any key beyond the cap holds less than 1 / MAX_HOT_KEYS of the rows and is shuffled as usual.
MAX_HOT_KEYS = 2_000

STREAM_SALTS = 32


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of `key`, and the estimated rows per task under an even distribution."""

    key: str
    values: tuple
    rows_per_task: int

    def __bool__(self) -> bool:
        return bool(self.values)

    def matches(self) -> Column:
        """Return a predicate for rows with a hot key. It is never null, so its negation selects all other rows."""
        key = col(self.key)
        is_hot = key.isNotNull() & key.isin(
            [value for value in self.values if value is not None]
        )
        return is_hot | key.isNull() if None in self.values else is_hot


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate which keys, including null, have more rows than an average shuffle partition.

    Runs one small Spark job over a sample of the key column. The estimate only affects how work is
    distributed: false positives and false negatives do not change query results.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = (
        df.select(col(key).alias("value"))
        .sample(SAMPLE_FRACTION, seed=1)
        .rollup("value")
        .agg(count("*").alias("sampled"), (grouping("value") == 1).alias("is_total"))
        .filter(col("sampled") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
        .orderBy(desc("is_total"), desc("sampled"))
        .take(1 + min(num_partitions, MAX_HOT_KEYS))
    )
    samples_per_partition = counts[0].sampled / num_partitions if counts else 0
    hot_values = tuple(
        row.value for row in counts[1:] if row.sampled > samples_per_partition
    )
    return HotKeys(key, hot_values, int(samples_per_partition / SAMPLE_FRACTION))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is a batch DataFrame whose estimated size is within the session's broadcast threshold."""
    if df.isStreaming:
        return False
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed `facts` to a `lookup` that has at most one row per `key`.

    `how` is inner, left, left_semi or left_anti. If a side is small enough, Spark broadcasts it
    automatically. Otherwise, facts with a hot key are joined to a broadcast of the matching
    lookup rows (at most MAX_HOT_KEYS), and only the remaining facts are shuffled.
    Hot keys are detected automatically unless `hot` is provided.
    """
    if fits_broadcast(lookup) or (how == "inner" and fits_broadcast(facts)):
        return facts.join(lookup, key, how)
    if facts.isStreaming:
        return _salted_join(facts, lookup, key, how)
    hot = find_hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(lookup, key, how)
    is_hot = hot.matches()
    hot_joined = facts.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key, how)
    return facts.filter(~is_hot).join(lookup, key, how).unionByName(hot_joined)


def _salted_join(stream: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join with every key salted into STREAM_SALTS buckets, since a stream's hot keys aren't known in advance."""
    salted_stream = stream.withColumn(
        "_salt", pmod(F.hash(*stream.columns), lit(STREAM_SALTS))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
    )
    return salted_stream.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
