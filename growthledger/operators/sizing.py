"""Scale shuffle partition counts with input size to keep per-task memory bounded."""

from pyspark.sql import DataFrame

from growthledger.operators.skew import fits_broadcast, get_shuffle_partitions

# Target on-disk input size per task. The same rows take roughly 20x as much memory in a hash table or sort.
BYTES_PER_TASK_SETTING = "spark.growthledger.inputBytesPerTask"
DEFAULT_BYTES_PER_TASK = 8 * 2**20

# Above this cap, tracking shuffle blocks costs more than spilling. A higher session shuffle partition count raises it.
MAX_TASKS = 20_000


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count needed to bound the input size per task, with at least one partition per core.

    Uses source table sizes, because Spark estimates a join's size as the product of its inputs.
    If a source's size is unknown (e.g. a database), the session's shuffle partition count is the minimum instead.
    """
    spark = dfs[0].sparkSession
    plan_leaves = [
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    ]
    sizes = [
        leaves.apply(i).stats().sizeInBytes()
        for leaves in plan_leaves
        for i in range(leaves.size())
    ]
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK))
    )
    required_partitions = (
        sum(size for size in sizes if size != unknown_size) // bytes_per_task + 1
    )
    min_partitions = (
        get_shuffle_partitions(spark)
        if unknown_size in sizes
        else spark.sparkContext.defaultParallelism
    )
    return min(
        max(required_partitions, min_partitions),
        max(MAX_TASKS, get_shuffle_partitions(spark)),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, using the partition count from `estimate_num_partitions`.

    Subsequent aggregations and windows that group or partition by at least these keys need no further shuffle.
    Intended for high-cardinality keys, where map-side aggregation consumes memory but barely reduces the row count.
    """
    return df.repartition(estimate_num_partitions(df), *keys)


def repartition_and_join(
    left: DataFrame, right: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Co-partition both sides on a non-skewed `join_key` and join. Skip repartitioning if `right` can be broadcast."""
    if fits_broadcast(right):
        return left.join(right, join_key, how)
    num_partitions = estimate_num_partitions(left, right)
    return left.repartition(num_partitions, join_key).join(
        right.repartition(num_partitions, join_key), join_key, how
    )
