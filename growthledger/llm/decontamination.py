"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 pieces, and exact piece matches are verified by edit
distance; see `pieces`. A benchmark that fits in one index is broadcast, which avoids shuffling the
documents. A larger one stays on the executors in blocks: a join finds the piece matches, and each text
is verified against only the blocks it matched. Both strategies return the same rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sha1,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from growthledger.llm.pieces import (
    PieceIndex,
    iter_overlapping_word_chunks,
    ngram_hashes,
    iter_searchable_items,
)
from growthledger.llm.rows import chunk_by_size, map_rows, repeat_rows, sanitize_text
from growthledger.llm.words import PASSAGE_CHARS, iter_strings
from growthledger.operators.reshape import union_by_name
from growthledger.operators.skew import join_lookup
from growthledger.storage.folders import materialize

# Maximum edit distance, as a fraction of an item's word count.
ERROR_RATE = 0.2

# Shorter items are common in clean text and would cause false positives.
MIN_ITEM_WORDS = 4

# Broadcast threshold for benchmark text, and the approximate block size for larger benchmarks.
CHARS_PER_INDEX = 16_000_000

# A block with more candidate texts than this is salted across several verification tasks.
TEXTS_PER_TASK = 100_000

# Caps the Bloom filter of a large benchmark's pieces at 2**22 cells of 64 bits (32 MB).
_MAX_CELL_BITS = 22

_LEAK_SCHEMA = "item_id long, distance int, start int, end int"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)

# (error_rate, min_item_words)
Tolerance = tuple[float, int]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    chars_per_index: int = CHARS_PER_INDEX,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `distance`, `start` and `end` for each benchmark item found anywhere in a `text`.

    An item of n words matches within floor(`error_rate` * n) edits. The closest match is reported,
    with ties broken by earliest position.

    Null and empty texts never match, and items shorter than `min_item_words` are skipped.
    Items are deduplicated, while duplicate documents and null ids are preserved. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    docs_with_leaks = _with_leaks(
        docs, col("doc_id"), benchmark, (error_rate, min_item_words), chars_per_index
    )
    return docs_with_leaks.select("doc_id", inline("leaks"))


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize `find_leaks` output for each row's `doc_id`: a `contaminated` flag, item count and closest match."""
    closest_match = F.min(struct("distance", "item_id", "start", "end")).alias(
        "closest"
    )
    per_item = leaks.groupBy("doc_id", "item_id").agg(closest_match)
    per_document = per_item.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min("closest").alias("closest")
    )
    # Use a string join key so that null ids can match and be detected as a hot key like any other value.
    join_key = sanitize_text("doc_id").alias("key")
    leak_summary = materialize(per_document.select(join_key, "n_items", "closest"))
    return join_lookup(
        docs.select("doc_id", join_key), leak_summary, "key", "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    chars_per_index: int = CHARS_PER_INDEX,
) -> DataFrame:
    """Return the rows that have no `find_leaks` match, preserving all columns."""
    document = struct("*").alias("document")
    docs_with_leaks = _with_leaks(
        docs, document, benchmark, (error_rate, min_item_words), chars_per_index
    )
    return docs_with_leaks.filter("leaks IS NULL OR size(leaks) = 0").select(
        "document.*"
    )


def _with_leaks(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    tolerance: Tolerance,
    chars_per_index: int,
) -> DataFrame:
    """Return each row's `passthrough_col` with a `leaks` array, which is null or empty for clean text."""
    if not 0 <= tolerance[0] < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    if total_chars <= chars_per_index:
        return docs.select(
            passthrough_col, _search_by_broadcast(items, tolerance).alias("leaks")
        )
    block = pmod(
        xxhash64("item_id", "text"), lit(math.ceil(total_chars / chars_per_index))
    )
    join_key = sha1(sanitize_text("text")).alias("key")
    texts = docs.select(join_key, sanitize_text("text").alias("text"))
    leaks = _search_by_join(
        texts, materialize(items.withColumn("block", block)), tolerance
    )
    return join_lookup(docs.select(passthrough_col, join_key), leaks, "key", "left")


def _search_by_broadcast(items: DataFrame, tolerance: Tolerance) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        PieceIndex(items.collect(), *tolerance)
    )

    @arrow_udf(f"array<struct<{_LEAK_SCHEMA}>>")
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        matches = broadcast_index.value.search(iter_strings(texts))
        return pa.array(
            [list(matches[row].values()) for row in range(len(texts))],
            pa.list_(_LEAK_ARROW_TYPE),
        )

    # Mark the UDF nondeterministic, or Spark would inline it into a downstream filter and evaluate it more than once.
    return find_leaks_udf.asNondeterministic()(sanitize_text("text"))


def _search_by_join(
    texts: DataFrame, items: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return the `leaks` for each `key` with at least one match. Texts are deduplicated before verification."""
    pieces = materialize(
        map_rows(
            items, partial(_pieces, tolerance), "piece long, length int, block long"
        ).distinct()
    )
    blocks_by_piece = materialize(
        pieces.groupBy("piece").agg(collect_set("block").alias("blocks"))
    )
    piece_matches = join_lookup(
        materialize(_candidate_pieces(texts, pieces)), blocks_by_piece, "piece"
    )
    candidate_pairs = materialize(
        piece_matches.select("key", explode("blocks").alias("block")).distinct()
    )
    task_counts = materialize(
        candidate_pairs.groupBy("block").agg(
            ceil(count("*") / TEXTS_PER_TASK).alias("tasks")
        )
    )

    salted_key = struct("block", pmod(xxhash64("key"), "tasks").alias("task"))
    assignments = materialize(
        join_lookup(candidate_pairs, task_counts, "block")
        .groupBy("key")
        .agg(collect_list(salted_key).alias("places"))
    )
    candidate_texts = (
        join_lookup(texts, assignments, "key")
        .distinct()
        .select("key", "text", inline("places"))
    )
    # Items have a null key and sort first, so the index is built before the texts are streamed against it.
    sorted_rows = (
        union_by_name(
            candidate_texts,
            repeat_rows(items.join(task_counts, "block"), "tasks", "task"),
        )
        .repartition("block", "task")
        .sortWithinPartitions("block", "task", "key")
        .select("block", "task", "key", "item_id", "text")
    )
    matches = map_rows(
        sorted_rows,
        partial(_verify_candidates, tolerance),
        f"key string, leak struct<{_LEAK_SCHEMA}>",
    )
    return materialize(matches.groupBy("key").agg(collect_list("leak").alias("leaks")))


def _pieces(tolerance: Tolerance, items: Iterator[tuple]) -> Iterator[tuple]:
    for item_id, text, block in items:
        for item in iter_searchable_items([(item_id, text)], *tolerance):
            yield from (
                (np.uint64(piece).view(np.int64), length, block)
                for piece, length in item.pieces()
            )


def _candidate_pieces(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return each text's `key` with every `piece` it contains, plus a few Bloom filter false positives.

    The high bits of an n-gram hash select a filter cell, and the low 12 bits select two bit positions in that cell.
    """
    n_pieces, lengths = pieces.agg(
        count("*"), sort_array(collect_set("length"))
    ).first()
    shift = 64 - min(n_pieces.bit_length() + 1, _MAX_CELL_BITS)
    by_cell = pieces.groupBy(shiftrightunsigned("piece", shift).alias("cell"))
    bitmasks = by_cell.agg(
        expr(
            "bit_or(shiftleft(1L, piece & 63) | shiftleft(1L, piece >> 6 & 63)) AS bits"
        )
    ).toArrow()
    cells = np.zeros(1 << (64 - shift), np.int64)
    cells[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    bloom_filter = texts.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def probe_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_hashes, (rows, _, _) in iter_overlapping_word_chunks(
                iter_strings(batch["text"]), max(lengths, default=1)
            ):
                for ngrams in ngram_hashes(word_hashes, lengths):
                    bits = bloom_filter.value[ngrams >> shift]
                    candidate_indices = np.flatnonzero(
                        bits >> (ngrams & 63) & bits >> (ngrams >> 6 & 63) & 1
                    )
                    keys = batch["key"].take(rows[candidate_indices])
                    yield pa.record_batch(
                        {"key": keys, "piece": ngrams[candidate_indices].view(np.int64)}
                    )

    return texts.mapInArrow(probe_bloom_filter, "key string, piece long").distinct()


def _verify_candidates(tolerance: Tolerance, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (_, _, is_item_group), group in groupby(
        rows, lambda row: (*row[:2], row[2] is None)
    ):
        if is_item_group:
            index = PieceIndex(map(itemgetter(3, 4), group), *tolerance)
            continue
        for chunk in chunk_by_size(
            map(itemgetter(2, 4), group),
            lambda keyed_text: len(keyed_text[1]) + 1,
            PASSAGE_CHARS,
        ):
            keys, texts = zip(*chunk, strict=True)
            for row, leaks in index.search(texts).items():
                yield from ((keys[row], leak) for leak in leaks.values())
