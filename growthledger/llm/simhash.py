"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within Hamming distance d are within d // 2 bits in one of their two halves. Each half
therefore keys a hash table, which every fingerprint probes with the small Hamming ball around its own
half. The resulting candidates are verified on all 64 bits. A table has 2**32 cells (hash buckets), so
even tens of billions of fingerprints average only a few per cell.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from growthledger.llm.components import (
    STAR_SCHEMA,
    contract_to_stars,
    connected_components,
)
from growthledger.llm.rows import select_documents_by_key
from growthledger.operators.skew import join_lookup
from growthledger.storage.folders import materialize

HASH_SEED = 42

# Cells with more fingerprints than this are re-indexed on the bits not yet used in their key.
MAX_CELL_SIZE = 4_096

# Matches a chunk of a long text, ending on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the unsigned 64-bit SimHash of UTF-8 text: the bitwise majority of its XXH64 shingle hashes, 0 on ties.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    is treated as one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(shingle_words)], strict=False),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
        words = words[len(hashes) :]
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Apply `compute_fingerprint` to a text column and reinterpret the bits as a long. Nulls are treated as empty."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = [
            compute_fingerprint(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(unsigned, pa.uint64()).view(pa.int64())

    return fingerprints(text.cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return edges between distinct `fingerprint`s with the same connectivity as all pairs within `max_distance` bits.

    Near-duplicates collide in the same cells. Cells larger than `max_cell_size` are recursively re-indexed
    on the halves of their remaining bits, which bounds the group a task compares without losing any edges.
    """
    pending_df = fingerprints.selectExpr(
        "fingerprint", "0L AS cell", "fingerprint AS open_bits", "true AS listed"
    )
    edge_dfs = []
    for width in (32, 16, 8, 4):
        probes = _generate_probes(pending_df, width, max_distance // 2)
        cell_sizes = (
            _generate_probes(pending_df.filter("listed"), width, 0)
            .groupBy("cell")
            .count()
        )
        # With four bits remaining a cell holds at most 16 fingerprints, so the last pass has no oversized cells.
        oversized_cells = materialize(
            cell_sizes.filter(col("count") > max(max_cell_size, 16)).select("cell")
        )
        if oversized_cells.isEmpty():
            edge_dfs.append(_verified_links(probes, max_distance))
            break
        edge_dfs.append(
            _verified_links(
                probes.join(oversized_cells, "cell", "left_anti"), max_distance
            )
        )
        pending_df = materialize(probes.join(oversized_cells, "cell", "left_semi"))
    return reduce(DataFrame.union, edge_dfs)


def _generate_probes(df: DataFrame, width: int, radius: int) -> DataFrame:
    """Emit a probe per cell within `radius` bits of either half of `open_bits`. Only exact matches stay `listed`."""
    low = f"open_bits & {(1 << width) - 1}L"
    high = f"shiftrightunsigned(open_bits, {width})"
    halves = (
        f"stack(2, 0L, {low}, {high}, 1L, {high}, {low}) AS (half, segment, open_bits)"
    )
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]
    return (
        df.selectExpr("fingerprint", "cell", "listed", halves)
        .withColumn("flips", explode(lit(np.array(masks, np.int64))))
        # For a pair of indexed (`listed`) fingerprints, only the one with the larger segment needs to probe.
        .filter("NOT listed OR (segment ^ flips) <= segment")
        .selectExpr(
            "fingerprint",
            f"shiftleft(shiftleft(cell, 1) | half, {width}) | (segment ^ flips) AS cell",
            "open_bits",
            "listed AND flips = 0 AS listed",
        )
    )


def _verified_links(probes: DataFrame, max_distance: int) -> DataFrame:
    partitioned_df = probes.select("cell", "fingerprint", "listed").repartition("cell")
    # Use a total ordering so that a retried task picks the same roots as its first attempt.
    sorted_df = partitioned_df.sortWithinPartitions(
        "cell", desc("listed"), "fingerprint"
    )
    return sorted_df.mapInArrow(
        lambda batches: contract_to_stars(
            _verify_candidate_pairs(batches, max_distance)
        ),
        STAR_SCHEMA,
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each probe with the rows indexed in its cell. Indexed rows sort first, so the rest can be streamed."""
    table_cells = table = np.empty(0, np.int64)
    for batch in batches:
        cells, fingerprints, is_indexed = map(np.asarray, batch.columns)
        carryover = np.isin(table_cells, cells[:1])
        table_cells = np.concatenate([table_cells[carryover], cells[is_indexed]])
        table = np.concatenate([table[carryover], fingerprints[is_indexed]])
        cursor = np.searchsorted(table_cells, cells, "left")
        end = np.searchsorted(table_cells, cells, "right")
        while (pending := cursor < end).any():
            fingerprints = fingerprints[pending]
            cursor = cursor[pending]
            end = end[pending]
            distances = np.bitwise_count((fingerprints ^ table[cursor]).view(np.uint64))
            is_match = (distances > 0) & (distances <= max_distance)
            yield np.stack([fingerprints[is_match], table[cursor[is_match]]])
            cursor += 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if the fingerprints of their full `text` differ in at most `max_distance` bits.
    Null, empty and blank texts all have fingerprint 0. Duplicate rows are preserved. Null ids sort
    last, so `component_id` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints, representatives = _find_representatives(
        docs, shingle_words, max_distance
    )
    joined_df = join_lookup(fingerprints, representatives, "fingerprint")
    return joined_df.select(
        "key.doc_id", "fingerprint", col("survivor.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Ties from duplicate or all-null ids are broken deterministically.
    """
    _, representatives = _find_representatives(docs, shingle_words, max_distance)
    keys_df = representatives.filter("first = survivor").selectExpr(
        "survivor AS key", "1 AS copies"
    )
    return select_documents_by_key(docs, _key(), keys_df).select("document.*")


def _key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and a lookup table of representatives.

    The lookup maps each fingerprint to its smallest key (`first`) and its component's smallest key (`survivor`).
    """
    fingerprints = materialize(
        docs.select(
            _key().alias("key"),
            simhash(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    membership_df = materialize(distinct_df.join(components, "fingerprint", "left"))
    connected_df = membership_df.filter("component IS NOT NULL")
    isolated_df = membership_df.filter("component IS NULL")
    min_keys = materialize(
        connected_df.groupBy("component").agg(F.min("first").alias("survivor"))
    )
    representatives = join_lookup(connected_df, min_keys, "component").unionByName(
        isolated_df.withColumn("survivor", col("first"))
    )
    return fingerprints, representatives.drop("component")
