import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from growthledger.llm.components import connected_components
from growthledger.llm.queries import read_table, simhash_groups
from growthledger.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from growthledger.operators.small import create_small_df
from tests.llm.support import (
    LARGE_INPUT_CONF,
    documents,
    collect_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_labels(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component, using an all-pairs comparison."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def get_duplicate_groups(members_and_labels):
    groups = {}
    for member, label in members_and_labels:
        groups.setdefault(label, set()).add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


@given(st.text("abAÉé \t\n\x0b\x0c\r\x1c\xa0😀", max_size=40))
def test_fingerprint_matches_reference_simhash(text):
    assert compute_fingerprint(text.encode(), 3) == reference_simhash(text)


def test_long_text_is_fingerprinted_without_truncation():
    text = generate_text(1, 50_000) + " " * 300_000 + generate_text(2, 10)
    assert compute_fingerprint(text.encode(), 3) == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "max_cell"), [(0, 4_096), (3, 4_096), (3, 16), (4, 4_096)]
)
def test_indexed_linking_matches_all_pairs_components(spark, max_distance, max_cell):
    rng = random.Random(max_distance)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(150):
        base = rng.getrandbits(64)
        values |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))),
        }
    # Add dense clusters that differ only in their low bits, plus neighbors one high bit away from those index cells.
    for num_bits in (8, 14, 20):
        base = rng.getrandbits(64)
        values |= {
            base ^ rng.getrandbits(num_bits) ^ rng.choice([0, 0, 1 << 40, 1 << 63])
            for _ in range(70)
        }
    signed_values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        actual = collect_sorted_rows(
            connected_components(
                link_fingerprints(fingerprints_df, max_distance, max_cell)
            )
        )
    assert get_duplicate_groups(actual) == get_duplicate_groups(
        zip(
            signed_values,
            reference_component_labels(sorted(values), max_distance),
            strict=True,
        )
    )


def test_finds_connected_components_with_small_edge_batches(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(5_000, node) for node in range(1_000, 1_300)]
    edges_df = create_small_df(
        spark, [*chain, *star, (-1, -2), (-2, -1), (-7, -7)], "a long, b long"
    ).repartition(8)
    actual = collect_sorted_rows(connected_components(edges_df, links_at_a_time=1))
    assert len(actual) == len(dict(actual)) == 605
    assert get_duplicate_groups(actual) == {
        frozenset(range(301)),
        frozenset([5_000, *range(1_000, 1_300)]),
        frozenset([-1, -2]),
    }


def test_simhash_groups_matches_all_pairs_components(spark, medium_dir):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, medium_dir, "documents").select("doc_id", "text")
        )
    )
    doc_ids = list(texts)
    fingerprints = [compute_fingerprint(text.encode(), 3) for text in texts.values()]
    component_labels = reference_component_labels(fingerprints, 3)
    with settings(spark, LARGE_INPUT_CONF):
        actual = collect_sorted_rows(simhash_groups(spark, medium_dir))
    assert actual == [
        (doc_id, f"{fingerprints[i]:016x}", doc_ids[component_labels[i]])
        for i, doc_id in enumerate(doc_ids)
    ]


def test_handles_null_blank_and_duplicate_documents(spark):
    long_text = generate_text(1, 50_000)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (4, long_text.upper() + " more"),
        (None, long_text),
        (3, None),
        (2, ""),
        (9, " \n"),
    ]
    rows += [
        (6, other_text, "b"),
        (6, other_text, "a"),
        (6, other_text, "a"),
        (4, other_text + generate_text(4, 200)),
        *[(None, null_id_text)] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    groups = collect_sorted_rows(
        near_duplicate_groups(docs_df).select("doc_id", "component_id")
    )
    assert groups == [
        (2, 2),
        (3, 2),
        (4, 4),
        (4, 4),
        (5, 4),
        *[(6, 6)] * 3,
        (9, 2),
        (None, 4),
        *[(None, None)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "lang")) == [
        (2, None),
        (4, None),
        (4, None),
        (6, "a"),
        (None, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_doc_ids(near_duplicate_groups(documents(spark, []))) == []
