"""Mix sources to target weights, using pivotal rounding to sample an integer copy count per document.

A source's target implies a fractional copy count for each of its documents. Pairs of fractional counts are
randomly adjusted until one is an integer (Deville and Tillé, 1998). This preserves each document's
expected copy count and their exact word total, so a source misses its target by less than one document.
With independent sampling, the error would grow with the square root of the number of documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from growthledger.llm.rows import select_documents_by_key, repeat_rows
from growthledger.operators.skew import join_lookup
from growthledger.operators.small import create_small_df
from growthledger.storage.folders import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing sources.

    A budget of `volume` times the corpus word count is allocated by `weights`, with each source capped at
    `max_copies` times its own size. `weights` is either a mapping by source (unlisted sources get 0) or a
    sequence assigned round-robin to the sources in code point order, nulls last. `fan_in` is the number
    of documents per node of the reduction tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 2_048

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= number < math.inf
            for number in (*weights, self.volume, self.max_copies)
        ):
            raise ValueError(
                "a recipe needs weights, and its numbers must be finite and not negative"
            )
        if self.fan_in < 2:
            raise ValueError("a node of the tree must join at least two others")


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, `target` and sampled `copies`.

    Only these columns are shuffled, and the result is independent of input partitioning.
    Null is treated as a regular source. A null, empty or blank `text` has size 0 and gets no copies.
    Duplicate rows and rows with a null id are sampled individually. Other columns are ignored, and
    empty input yields empty output.
    """
    return _sample_copy_counts(docs, recipe).select(
        "key.doc_id", "key.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Replicate documents according to `plan_mix`, keeping their columns and adding or replacing a zero-based `copy`.

    Rows with the same id, source and text share one `copy` sequence, and one of them supplies all the copies.
    """
    mixed = repeat_rows(
        select_documents_by_key(docs, _key(), _sample_copy_counts(docs, recipe)),
        "copies",
        "copy",
    )
    return mixed.select(
        col("document").withField("copy", col("copy")).alias("document")
    ).select("document.*")


def _key() -> Column:
    return struct(
        "doc_id",
        col("source").cast("string").alias("source"),
        xxhash64("text").alias("text_hash"),
    )


def _stratum(source_col: str) -> Column:
    """Encode the source as a non-null key that sorts by code point, nulls last."""
    return coalesce(concat(lit("="), source_col), lit("null")).alias("stratum")


def _sample_copy_counts(docs: DataFrame, recipe: Recipe) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.groupBy(
            _key().alias("key"), _stratum("source"), word_count.alias("size")
        ).count()
    )
    sources = doc_sizes.groupBy("stratum").agg(
        expr("sum(size * count) AS source_size"),
        ceil(F.sum("count") / recipe.fan_in).alias("nodes"),
    )
    targets = _with_targets(materialize(_with_weights(sources, recipe.weights)), recipe)
    rows = repeat_rows(
        join_lookup(doc_sizes, targets.drop("weight"), "stratum"), "count", "repeat"
    )
    row_hash = xxhash64("key", "repeat", lit(recipe.seed))
    expected_copies = expr("IF(size > 0, target / source_size, 0D)")
    units = rows.withColumns(
        {"copies": expected_copies, "lot": row_hash, "node": pmod(row_hash, "nodes")}
    ).drop("repeat")
    return _round_copy_counts(
        units, targets.agg(F.max("nodes")).first()[0] or 1, recipe.fan_in
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    spark = sources.sparkSession
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            spark, list(weights.items()), "source string, weight double"
        )
        return sources.join(
            weights_df.select(_stratum("source"), "weight"), "stratum", "left"
        ).fillna(0.0, "weight")
    # Number the sources within sorted partitions, so only each partition's first id and row count are collected.
    position_cols = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    ordered = materialize(sources.orderBy("stratum").withColumns(position_cols))
    partitions = sorted(
        ordered.groupBy("slice")
        .agg(F.min("place").alias("first"), count("*").alias("rows"))
        .collect()
    )
    start_indices = accumulate((row.rows for row in partitions), initial=0)
    offsets = [
        (row.slice, start - row.first)
        for row, start in zip(partitions, start_indices, strict=False)
    ]
    numbered = ordered.join(
        broadcast(create_small_df(spark, offsets, "slice int, shift long")), "slice"
    )
    weight_index = ((col("place") + col("shift")) % len(weights)).cast("int")
    return numbered.select(
        *sources.columns,
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _with_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each source's `target` word count by water-filling, redistributing the excess of capped sources by weight."""
    cap = col("source_size") * float(recipe.max_copies)
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        remaining_words = recipe.volume * total_words - recipe.max_copies * capped_words
        words_per_weight = max(
            words_per_weight, remaining_words / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def _round_copy_counts(units: DataFrame, max_nodes: int, fan_in: int) -> DataFrame:
    """Round `copies` to integers with a tree reduction per source.

    Each node passes at most one fractional count to its parent. The one left at the root is rounded to the nearest integer.
    """
    rounded_dfs = []
    is_integer = col("copies") == floor("copies")
    while max_nodes > 1:
        level = materialize(
            units.groupBy("stratum", "node").applyInArrow(
                _round_node, units.schema.toNullable()
            )
        )
        rounded_dfs.append(level.filter(is_integer))
        units = level.filter(~is_integer).withColumns(
            {"node": expr(f"node DIV {fan_in:d}"), "lot": xxhash64("lot")}
        )
        max_nodes = math.ceil(max_nodes / fan_in)
    roots = units.groupBy("stratum").applyInArrow(
        _round_node, units.schema.toNullable()
    )
    return reduce(DataFrame.union, rounded_dfs, roots).withColumn(
        "copies", F.round("copies").cast("int")
    )


def _round_node(units: pa.Table) -> pa.Table:
    units = units.sort_by([("size", "descending"), ("lot", "ascending")])
    shares, integer_parts = np.modf(units["copies"].to_numpy())
    is_fractional = shares > 0
    rng = np.random.default_rng(units["lot"].to_numpy().view(np.uint64).sum())
    shares[is_fractional] = round_shares(
        units["size"].to_numpy()[is_fractional].tolist(),
        shares[is_fractional].tolist(),
        rng,
    )
    return units.set_column(
        units.column_names.index("copies"), "copies", pa.array(integer_parts + shares)
    )


def round_shares(
    sizes: Sequence[int], shares: Sequence[float], rng: np.random.Generator
) -> list[float]:
    """Round all but one of `shares` to 0 or 1, preserving their expected values and their size-weighted sum.

    `sizes` must be in descending order. If a document is still fractional when the remaining ones are less
    than half its size and have equal shares, it pivots against all of them at once. Otherwise the final
    fractional document, which determines the rounding error, would be among the largest instead of the smallest.
    """
    shares, pivot = list(shares), 0
    for other in range(1, len(shares)):
        both_fractional = 0 < shares[pivot] < 1 and 0 < shares[other] < 1
        if (
            both_fractional
            and sizes[pivot] > 2 * sizes[other]
            and len(set(shares[other:])) == 1
        ):
            shares[pivot], pooled_share = _pivotal_step(
                sizes[pivot], shares[pivot], sum(sizes[other:]), shares[other], rng
            )
            shares[other:] = [pooled_share] * (len(shares) - other)
        shares[pivot], shares[other] = _pivotal_step(
            sizes[pivot], shares[pivot], sizes[other], shares[other], rng
        )
        if not 0 < shares[pivot] < 1:
            pivot = other
    return shares


def _pivotal_step(
    size: int,
    share: float,
    other_size: int,
    other_share: float,
    rng: np.random.Generator,
) -> tuple[float, float]:
    """Randomly transfer word budget between two shares until one reaches 0 or 1, with an expected transfer of 0."""
    max_gain = min(size * (1 - share), other_size * other_share)
    max_loss = min(size * share, other_size * (1 - other_share))
    transfer = (
        max_gain if rng.random() * (max_gain + max_loss) < max_loss else -max_loss
    )
    return _snap_to_bounds(share + transfer / size), _snap_to_bounds(
        other_share - transfer / other_size
    )


def _snap_to_bounds(share: float) -> float:
    return 0.0 if share < 1e-12 else 1.0 if share > 1 - 1e-12 else share
