"""DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    min_by,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthledger.operators.reshape import union_by_name
from growthledger.operators.small import collect_at_most, create_small_df

# Maximum cardinality of a label column, since a classifier stores weights for every label.
MAX_LABELS = 1_000

_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 2 << 20
_REPEATS_PER_BATCH = 10_000

Item = TypeVar("Item")


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator in order, using Arrow batches to and from Python."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            transform(_batches_to_tuples(batches)), _estimate_row_size, _BYTES_PER_BATCH
        ):
            columns = map(pa.array, zip(*chunk, strict=True), arrow_schema.types)
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _estimate_row_size(row: tuple) -> int:
    return 1_000 + sum(len(value) for value in row if isinstance(value, str | bytes))


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, _ROWS_PER_BATCH)],
                strict=True,
            )


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items totalling at most `max_size`. An oversized item gets its own chunk."""
    chunk, chunk_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if chunk and chunk_size + item_size > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += item_size
    if chunk:
        yield chunk


def sample_per_label(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `limit` distinct rows per non-null label.

    Rows are downsampled before the shuffle, so a dominant label does not cause skew.
    """
    labelled_df = df.dropna(subset=label_col)
    counts = collect_at_most(
        labelled_df.groupBy(label_col).count(), MAX_LABELS, f"values of {label_col}"
    )
    fractions = [(value, 1.2 * limit / count) for value, count in counts]
    schema = df.select(label_col).schema.toNullable().add("_chance", "double")
    row_hash = xxhash64(*df.columns)
    return (
        labelled_df.join(
            broadcast(create_small_df(df.sparkSession, fractions, schema)), label_col
        )
        .where(row_hash / 2.0**64 + 0.5 <= col("_chance"))
        .distinct()
        .withColumn(
            "_place", row_number().over(Window.partitionBy(label_col).orderBy(row_hash))
        )
        .where(col("_place") <= limit)
        .select(df.columns)
    )


def select_documents_by_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """For each `key` in `keys_df`, return one matching row as a `document` struct and the sum of `copies`.

    Different texts must have different keys. Among rows that share a key, the choice is
    deterministic. Unlike a join, this aggregation deduplicates those rows before its single shuffle.
    """
    keyed_df = docs.select(key.alias("key"), struct("*").alias("document"))
    representative = min_by(
        "document", to_json(col("document").dropFields("text"))
    ).alias("document")
    by_key = union_by_name(keyed_df, keys_df.select("key", "copies")).groupBy("key")
    return (
        by_key.agg(representative, F.sum("copies").alias("copies"))
        .where("copies > 0")
        .drop("key")
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a zero-based `index_col`.

    Exploding in two steps keeps the arrays small even for a row that is repeated billions of times.
    """
    step = _REPEATS_PER_BATCH
    chunks_df = df.where(f"{count_col} > 0").withColumn(
        index_col, explode(expr(f"sequence(0L, {count_col} - 1, {step})"))
    )
    indices = expr(
        f"sequence({index_col}, least({index_col} + {step}, {count_col}) - 1)"
    )
    return chunks_df.withColumn(index_col, explode(indices)).drop(count_col)
