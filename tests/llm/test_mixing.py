from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from growthledger.llm.mixing import Recipe, mix_sources, plan_mix, round_shares
from growthledger.llm.queries import read_table, source_mix
from tests.llm.support import LARGE_INPUT_CONF, documents, with_clashing_columns
from tests.support import collect_sorted_rows, settings


def reference_targets(sizes, weights, total, max_copies):
    """Allocate the total by weight, cap each source at max_copies times its size, and redistribute the excess."""
    shares = {
        source: total * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: max_copies * sizes[source]
        for source in shares
        if shares[source] > max_copies * sizes[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | reference_targets(
            sizes, remaining_weights, total - sum(capped.values()), max_copies
        )
        if capped
        else shares
    )


def collect_source_allocations(plan_df):
    totals_df = (
        plan_df.selectExpr("source", "target", "size * copies AS taken")
        .groupBy("source", "target")
        .sum("taken")
    )
    return {
        source: (target, sampled_size)
        for source, target, sampled_size in totals_df.collect()
    }


@given(
    st.lists(
        st.tuples(
            st.integers(1, 5_000),
            st.sampled_from([0.0, 0.3, 0.3, 0.3, 0.5, 0.999, 1.0]),
        ),
        max_size=30,
    )
)
def test_rounding_preserves_word_count_with_at_most_one_fractional_share(
    size_share_pairs,
):
    sizes, shares = np.array(sorted(size_share_pairs, reverse=True)).reshape(-1, 2).T
    rounded = round_shares(
        sizes.tolist(), shares.tolist(), np.random.default_rng(len(size_share_pairs))
    )
    assert sizes @ rounded == pytest.approx(sizes @ shares)
    assert (
        all(0 <= share <= 1 for share in rounded)
        and sum(0 < share < 1 for share in rounded) <= 1
    )


@pytest.mark.parametrize("shares", [[0.3] * 6, [0.9, 0.2, 0.5, 0.5, 0.1, 0.7]])
def test_rounding_is_unbiased(shares):
    rng = np.random.default_rng(1)
    samples = [
        round_shares([90, 40, 35, 30, 10, 1], shares, rng) for _ in range(10_000)
    ]
    assert np.mean(samples, axis=0) == pytest.approx(shares, abs=0.02)


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (
            doc_id,
            "word " * (1 + doc_id % 17),
            None,
            "hot" if doc_id % 4 else f"s{doc_id % 3}",
        )
        for doc_id in range(2_000)
    ]
    docs_df = documents(spark, rows)
    recipe = Recipe({"hot": 5, "s0": 1, "s1": 9, "gone": 4}, volume=0.8, fan_in=16)
    plan_df = plan_mix(docs_df, recipe)
    sizes = dict(plan_df.select("source", "source_size").distinct().collect())
    targets = reference_targets(
        sizes, {"hot": 5, "s0": 1, "s1": 9, "s2": 0}, 0.8 * sum(sizes.values()), 2
    )
    for source, (target, sampled_size) in collect_source_allocations(plan_df).items():
        assert (
            target == pytest.approx(targets[source])
            and abs(sampled_size - target) <= 17 / 2
        )
    with settings(spark, LARGE_INPUT_CONF):
        assert collect_sorted_rows(
            plan_mix(docs_df.repartition(5), recipe)
        ) == collect_sorted_rows(plan_df)


def test_handles_nulls_blanks_duplicates_and_long_texts(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \t", None, "a"),
        (3, "w\xa0w " * 100_000, None, "Z"),
        (4, "", None, "Z"),
    ]
    rows += [(5, "one two " * 500, None, None)] * 100 + [
        (None, "w " * 1_000, None, "é")
    ] * 100
    docs_df = with_clashing_columns(documents(spark, rows))
    recipe = Recipe([9, 1, 1, 3], volume=4 / 3)
    plan_df = plan_mix(docs_df, recipe)
    assert plan_df.count() == len(rows)
    assert collect_source_allocations(plan_df) == {
        "Z": (200_000, 200_000),
        "a": (0, 0),
        "é": (50_000, 50_000),
        None: (150_000, 150_000),
    }
    mixed_df = mix_sources(docs_df, recipe)
    assert mixed_df.columns == docs_df.columns
    copy_counts = {3: 2, 5: 150, None: 50}
    assert collect_sorted_rows(mixed_df.select("doc_id", "copy")) == [
        (doc_id, i) for doc_id in copy_counts for i in range(copy_counts[doc_id])
    ]


def test_caps_targets_when_volume_exceeds_upsampling_limit(spark):
    docs_df = documents(spark, [(1, "a b c", None, "x"), (2, "d", None, "y")])
    assert collect_source_allocations(plan_mix(docs_df, Recipe([1], volume=9))) == {
        "x": (6, 6),
        "y": (2, 2),
    }


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), Recipe([1])).count() == 0


@pytest.mark.parametrize(
    "fields", [{"weights": []}, {"weights": {"a": -1}}, {"weights": [1], "fan_in": 1}]
)
def test_rejects_invalid_recipes(fields):
    with pytest.raises(ValueError):
        Recipe(**fields)


def test_source_mix_meets_per_source_targets(spark, large_dir):
    word_counts = Counter()
    for source, text in (
        read_table(spark, large_dir, "documents").select("source", "text").collect()
    ):
        word_counts[source] += len(text.encode().split())
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(word_counts))}
    targets = reference_targets(word_counts, weights, 1.5 * word_counts.total(), 2)
    sampled_word_counts = Counter()
    for row in source_mix(spark, large_dir).collect():
        assert (
            row.source_size == word_counts[row.source]
            and abs(row.target - targets[row.source]) < 1e-6
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_word_counts[row.source] += row.taken
    assert sampled_word_counts == pytest.approx(targets, rel=1e-3)
