import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from growthledger.llm.fitting import fit_logistic, sigmoid
from growthledger.llm.rows import (
    chunk_by_size,
    repeat_rows,
    sample_per_label,
    sanitize_text,
)
from growthledger.llm.words import PASSAGE_CHARS, split_passages, tokenize
from growthledger.operators.small import create_small_df
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows


def get_word_spans(texts):
    return [
        span
        for words in tokenize(texts)
        for span in zip(words.row, words.start, words.end, strict=True)
    ]


@hypothesis_settings(deadline=None)
@given(st.lists(st.text("abÉé1 _-\n\x00😀", max_size=30), max_size=5))
def test_word_spans_match_regex_reference(texts):
    expected = [
        (row, *match.span())
        for row, text in enumerate(texts)
        for match in regex.finditer(r"[\pL\pN]+", text)
    ]
    assert get_word_spans(texts) == expected


def test_word_hash_depends_only_on_normalized_text():
    (words,) = tokenize(["Étang, tang", "", "... éTANG 漢字"])
    assert words.spellings(np.arange(len(words))) == [
        "étang",
        "tang",
        "étang",
        "漢",
        "字",
    ]
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]
    assert words.suffixes(4)[0] == words.prefixes(9)[1]


@pytest.mark.parametrize("gap", [" ", ","])
def test_splits_long_text_at_word_boundaries(gap):
    text = generate_text(1, 60_000).replace(" ", gap)
    assert [text[start:end] for _, start, end in get_word_spans([text])] == text.split(
        gap
    )


def test_splits_text_without_delimiters_at_max_length():
    assert [
        len(passage.text) for passage in split_passages(["x" * (PASSAGE_CHARS + 5)])
    ] == [PASSAGE_CHARS, 5]


def test_chunk_by_size_preserves_all_items():
    assert list(chunk_by_size([2, 2, 9, 1, 3, 1], int, 4)) == [[2, 2], [9], [1, 3], [1]]


def test_logistic_regression_recovers_true_coefficients():
    features = np.column_stack([np.ones(9), np.linspace(-2, 2, 9)])
    probabilities = sigmoid(features @ [-1.0, 2.0])
    assert fit_logistic(
        features, 1e4 * probabilities, 1e4 * (1 - probabilities)
    ) == pytest.approx([-1, 2], abs=0.01)


def test_sample_per_label_is_capped_and_deterministic(spark):
    df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'hot' END AS label"
    )
    sample = collect_sorted_rows(sample_per_label(df, "label", 200))
    assert [label for _, label in sample] == ["rare"] * 5 + ["hot"] * 200
    assert (
        collect_sorted_rows(sample_per_label(df.repartition(3), "label", 200)) == sample
    )


def test_repeat_rows_handles_zero_null_and_large_counts(spark):
    df = create_small_df(
        spark,
        [("a", 0), ("b", 1), ("c", 25_001), ("d", None)],
        "name string, times long",
    )
    repeated_df = repeat_rows(df, "times", "number")
    assert collect_sorted_rows(repeated_df) == [
        ("b", 0),
        *[("c", i) for i in range(25_001)],
    ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_rows(invalid_utf8_df.select(sanitize_text("text"))) == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]
