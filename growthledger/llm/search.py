"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates are read from per-dimension sorted lists, best first, and fully scored when first seen.
The values at the current depth give an upper bound on the score of every unseen candidate, and a query
terminates once that bound can't beat its k-th result. This happens early when a few dimensions
dominate; for vectors spread evenly over many dimensions, most candidates have to be scored.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from growthledger.storage.folders import materialize

# Number of scores a task holds in memory at once.
_SCORES_PER_BATCH = 2_000_000

_MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query_id", "query_hash", "vec_id", "score")}
)


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and floor it to a long. Null, non-finite or overflowing values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


class SortedLists:
    """Per-dimension sorted index over candidate `vectors`, which must be ordered by their `ids`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._rising = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._falling = self._rising[:, ::-1]
        self.scores_computed = 0

    def search(
        self, queries: np.ndarray, exclude_ids: np.ndarray | None, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query index, candidate id, score) for each query's top `k` candidates, in no particular order.

        All queries scan the lists in lockstep, so each step is a single matrix product. A query
        terminates as soon as its upper bound rules out a better match.
        """
        count, num_dims = self.vectors.shape
        dims = np.arange(num_dims)
        # A sort key is score * count plus a tiebreaker favouring smaller ids, so one comparison also breaks ties.
        top_keys = np.full((len(queries), k), -np.inf, self.vectors.dtype)
        active = np.arange(len(queries))
        seen = np.zeros(count, bool)
        depth = 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            next_depth = min(2 * depth + 1, count)
            positive = np.maximum(active_queries, 0)
            negative = np.minimum(active_queries, 0)
            next_seen = seen.copy()
            # Always scan the first list; otherwise an all-zero query would scan none.
            next_seen[
                self._falling[
                    (positive != 0).any(axis=0) | (dims == 0), depth:next_depth
                ]
            ] = True
            next_seen[self._rising[(negative != 0).any(axis=0), depth:next_depth]] = (
                True
            )
            new_indices = np.flatnonzero(next_seen & ~seen)
            seen = next_seen
            depth = next_depth

            sort_keys = (active_queries @ self.vectors[new_indices].T) * count + (
                count - 1 - new_indices
            )
            self.scores_computed += sort_keys.size
            if exclude_ids is not None:
                sort_keys[exclude_ids[active, None] == self.ids[new_indices]] = -np.inf
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], sort_keys]), -k, axis=1
            )[:, -k:]

            upper_bounds = positive @ self.vectors[self._falling[:, depth - 1], dims]
            upper_bounds += negative @ self.vectors[self._rising[:, depth - 1], dims]
            active = active[
                upper_bounds * count + (count - 1) > top_keys[active].min(axis=1)
            ]

        for query_index, slot in np.argwhere(top_keys > -np.inf).tolist():
            score, tiebreaker = divmod(int(top_keys[query_index, slot]), count)
            yield query_index, self.ids[count - 1 - tiebreaker], score


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    values_per_task: int = 2_000_000,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. They are split into candidate shards and query blocks of
    about `values_per_task` values; each task searches one shard for one block and returns only `k` rows per query.

    Ties are broken by the smaller id. With `skip_own`, candidates with the query's id are excluded. A row
    is dropped if its id, its vector or a component is null, or if its squared norm would overflow a
    long. Shorter vectors are zero-padded. Rows are deduplicated, but different vectors with the
    same id are separate queries and candidates. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    query_df = materialize(_filter_valid_vectors(queries))
    candidate_df = materialize(
        _limit_duplicate_vectors(
            _filter_valid_vectors(candidates), k + 1 if skip_own else k
        )
    )
    (num_queries, query_dims), (num_candidates, candidate_dims) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (query_df, candidate_df)
    )
    rows_per_task = values_per_task / max(query_dims, candidate_dims)
    num_blocks = max(math.ceil(num_queries / rows_per_task), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(num_candidates / rows_per_task), math.ceil(parallelism / num_blocks)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(block, shard, k, skip_own)

    cells = _group_by_grid_cell(
        query_df, "block", num_blocks, "shard", num_shards
    ).cogroup(
        _group_by_grid_cell(candidate_df, "shard", num_shards, "block", num_blocks)
    )
    matches_df = cells.applyInArrow(search, from_arrow_schema(_MATCH_SCHEMA))
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = matches_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.where(isnotnull("vec_id") & (squared_norm < 9.2e18)).distinct()


def _limit_duplicate_vectors(candidates: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per vector. Identical vectors always tie, so the rest can't reach the top k.

    Spark also applies the limit before the shuffle, so a very common vector shuffles only a few rows per task.
    """
    rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        candidates.withColumn("place", rank)
        .where(col("place") <= max_copies)
        .drop("place")
    )


def _group_by_grid_cell(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Group rows by grid cell, hashing each into one `bucket_col` value and replicating it across `replica_col`."""
    hashed_df = df.withColumn("hash", xxhash64("vec_id", "vector"))
    replicas = explode(sequence(lit(0).cast("long"), lit(num_replicas - 1))).alias(
        replica_col
    )
    return hashed_df.select(
        "*", pmod("hash", lit(num_buckets)).alias(bucket_col), replicas
    ).groupBy("shard", "block")


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    vectors = _to_padded_matrix(
        pa.concat_arrays([*queries["vector"].chunks, *candidates["vector"].chunks])
    )
    # Doubles multiply fastest and are exact up to 2**53. Beyond that, fall back to Python integers.
    max_sort_key = (
        float(np.abs(vectors).max()) ** 2 * vectors.shape[1] + 1
    ) * candidates.num_rows
    query_matrix, candidate_matrix = np.split(
        vectors.astype(np.float64 if max_sort_key < 2**53 else object),
        [queries.num_rows],
    )
    sorted_lists = SortedLists(candidates["vec_id"].to_numpy(), candidate_matrix)
    ids = queries["vec_id"].to_numpy()
    hashes = queries["hash"].to_numpy()

    matches = []
    num_batches = math.ceil(
        len(query_matrix) * len(candidate_matrix) / _SCORES_PER_BATCH
    )
    for batch in np.array_split(np.arange(len(query_matrix)), num_batches):
        results = sorted_lists.search(
            query_matrix[batch], ids[batch] if skip_own else None, k
        )
        query_index, vec_id, score = np.array(list(results), np.int64).reshape(-1, 3).T
        matches.append(
            pa.record_batch(
                [ids[batch][query_index], hashes[batch][query_index], vec_id, score],
                schema=_MATCH_SCHEMA,
            )
        )
    return pa.Table.from_batches(matches)


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
