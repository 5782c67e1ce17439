"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from growthledger.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from growthledger.llm.pieces import PieceIndex, closest_match
from growthledger.llm.queries import benchmark_leaks, read_table
from growthledger.llm.words import PASSAGE_CHARS
from growthledger.operators.small import create_small_df
from tests.llm.support import (
    LARGE_INPUT_CONF,
    documents,
    collect_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs through the old capital of the kingdom?"


def reference_substring_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, computing every cell of the DP matrix."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        row = [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def word_lists(max_words):
    return st.lists(
        st.lists(st.sampled_from("abc"), max_size=max_words), min_size=1, max_size=4
    )


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distance, end = closest_match(pattern, text)
    assert (
        distance
        == reference_substring_distance(pattern, text)
        == reference_substring_distance(pattern, text[:end])
    )


@hypothesis_settings(deadline=None, max_examples=200)
@given(word_lists(14), word_lists(60), st.sampled_from([0.0, 0.2, 0.25, 0.5]))
def test_index_search_matches_brute_force(items, texts, max_edit_rate):
    index = PieceIndex(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        max_edit_rate,
        2,
    )
    leaks_by_row = index.search(map(" ".join, texts))
    assert {
        (row, leak.item_id): leak.distance
        for row, leaks in leaks_by_row.items()
        for leak in leaks.values()
    } == {
        (row, item_id): reference_substring_distance(item, text)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if len(item) >= 2
        and reference_substring_distance(item, text) <= max_edit_rate * len(item)
    }


@given(
    st.integers(4, 40),
    st.lists(
        st.tuples(st.integers(0, 39), st.integers(0, 1), st.booleans()), max_size=8
    ),
)
def test_matches_item_of_distinct_words_within_edit_threshold(num_words, edits):
    item = [f"word{position}" for position in range(num_words)]
    text = list(item)
    for position, num_deleted, should_insert in edits[: num_words // 5]:
        text[position : position + num_deleted] = ["other"] * should_insert
    (leak,) = (
        PieceIndex([(1, QUESTION), (2, " ".join(item))], 0.2, 4)
        .search([" ".join(text)])[0]
        .values()
    )
    assert (leak.item_id, leak.distance) == (
        2,
        reference_substring_distance(item, text),
    )


def test_shared_prefix_does_not_trigger_verification_of_all_items(monkeypatch):
    items = [
        (item_id, f"which of the following is {generate_text(item_id, 29)}")
        for item_id in range(500)
    ]
    monkeypatch.setattr(
        "growthledger.llm.pieces.closest_match",
        closest_match_spy := Mock(wraps=closest_match),
    )
    leaks_by_row = PieceIndex(items, 0.2, 4).search(
        [f"which of the following is {generate_text(900, 100)}", items[7][1]]
    )
    assert [(row, list(leaks)) for row, leaks in leaks_by_row.items()] == [(1, [7])]
    assert closest_match_spy.call_count < 10


def test_finds_match_across_passage_boundary():
    padding = "ba " * ((PASSAGE_CHARS - 25) // 3)
    (leak,) = (
        PieceIndex([(1, QUESTION)], 0.2, 4)
        .search([f"{padding}{QUESTION} {padding}"])[0]
        .values()
    )
    assert leak == (1, 0, len(padding), len(padding) + len(QUESTION) - 1)


def test_reports_distance_and_offsets_for_match_within_edit_threshold(spark):
    edited_question = "WHICH stream runs\nthrough the old, old capital of the kingdom"
    rows = [
        (1, f"😀 So: {edited_question}, then?"),
        (2, "Which stream flows through the new capital of the kingdom?"),
    ]
    leaks_df = find_leaks(
        documents(spark, rows), create_small_df(spark, [(9, QUESTION)], ITEM_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert collect_sorted_rows(leaks_df) == [(1, 9, 2, 6, 6 + len(edited_question))]


@pytest.mark.parametrize("chars_per_index", [100, 1_000_000])
def test_handles_nulls_blanks_duplicates_and_long_texts(spark, chars_per_index):
    item_text = generate_text(1, 300)
    long_text = generate_text(2, 100_000)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (None, item_text),
        (3, None),
        (4, ""),
        (5, "ba de"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {item_text}"),
        *[(5, f"{QUESTION} {QUESTION}")] * 2,
        (None, item_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    benchmark_df = with_clashing_columns(create_small_df(spark, items, ITEM_SCHEMA))
    report_df = contamination_report(
        docs_df, find_leaks(docs_df, benchmark_df, chars_per_index=chars_per_index)
    )
    assert collect_sorted_rows(
        report_df.select("doc_id", "contaminated", "n_items", "item_id", "start")
    ) == [
        *[(doc_id, False, 0, None, None) for doc_id in (1, 2, 3)],
        (4, True, 1, None, len(long_text) + 1),
        *[(5, True, 2, 1, 0)] * 2,
        (None, True, 1, None, 0),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df, chars_per_index=chars_per_index)
    assert clean_df.columns == docs_df.columns and collect_doc_ids(clean_df) == [
        1,
        2,
        3,
    ]


def test_large_benchmark_fallback_matches_broadcast_results(spark, monkeypatch):
    items = [
        (item_id, f"which of the following is {generate_text(item_id, 20)}")
        for item_id in range(30)
    ]
    edited_items = [
        " ".join(word for i, word in enumerate(text.split()) if i % 9 != 7)
        for _, text in items
    ]
    texts = [
        f"{generate_text(100 + i, 50)} {text} {generate_text(200 + i, 5)}"
        for i, text in enumerate(edited_items[:20])
    ]
    texts += [
        f"which of the following is {generate_text(seed, 40)}"
        for seed in range(300, 330)
    ]
    texts += [texts[0]] * 20 + ["ba " * ((PASSAGE_CHARS - 40) // 3) + edited_items[25]]
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = create_small_df(spark, items, ITEM_SCHEMA)
    expected = collect_sorted_rows(find_leaks(docs_df, benchmark_df))
    monkeypatch.setattr("growthledger.llm.decontamination.TEXTS_PER_TASK", 10)
    with settings(spark, LARGE_INPUT_CONF):
        assert (
            collect_sorted_rows(find_leaks(docs_df, benchmark_df, chars_per_index=800))
            == expected
        )
    assert [doc_id for doc_id, *_ in expected] == [*range(20), *range(50, 71)]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, QUESTION)])
    benchmark_df = create_small_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
    assert collect_doc_ids(drop_contaminated(docs_df, benchmark_df.limit(0))) == [1]
    assert (
        collect_doc_ids(
            contamination_report(
                docs_df.limit(0), find_leaks(docs_df.limit(0), benchmark_df)
            )
        )
        == []
    )
    assert (
        collect_doc_ids(find_leaks(docs_df.limit(0), benchmark_df, chars_per_index=10))
        == []
    )
    assert collect_doc_ids(
        drop_contaminated(docs_df, benchmark_df, min_item_words=99, chars_per_index=10)
    ) == [1]


def test_benchmark_leaks_flags_documents_containing_an_item(spark, medium_dir):
    def load_normalized_texts(table_name, id_col):
        rows = collect_sorted_rows(
            read_table(spark, medium_dir, table_name).select(id_col, "text")
        )
        return {row_id: " ".join(text.lower().split()) for row_id, text in rows}

    items = load_normalized_texts("benchmark", "item_id").values()
    texts = load_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated")
        )
        == expected
    )
