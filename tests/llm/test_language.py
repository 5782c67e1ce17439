"""Tests for language identification. The languages are synthetic."""

import numpy as np
import pytest

from growthledger.llm.language import (
    SparseVector,
    fit_language_model,
    identify_languages,
    keep_languages,
    solve_svm,
)
from growthledger.llm.queries import document_languages, read_table
from tests.llm.support import (
    documents,
    collect_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Three closely related languages that differ by one syllable, plus one unrelated language.
SYLLABLES = {
    "north": "ba de ki lo mu na pe ri sko",
    "south": "ba de ki lo mu na pe ri scho",
    "west": "ba de ki lo mu na pe ri xo",
    "far": "жу ща ды ля фо",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 40)
    ]
    edge_case_rows = [
        (None, None, "north"),
        (900, "12 34", "digits"),
        (901, "no label"),
        rows[0],
        rows[0],
    ]
    train_df = with_clashing_columns(documents(spark, rows + edge_case_rows))
    return fit_language_model(
        train_df, {"coastal": ["north", "south", "west"]}, examples_per_language=30
    )


def test_trains_pairwise_svms_only_within_language_family(model):
    assert model.languages == ["far", "north", "south", "west"]
    assert sorted(model.machines) == [(1, 2), (1, 3), (2, 3)]


@pytest.mark.parametrize("lang", SYLLABLES)
def test_distinguishes_related_languages_on_unseen_text(model, lang):
    predictions = [
        model.identify(generate_text(seed, 80, SYLLABLES[lang]))
        for seed in range(1_000, 1_030)
    ]
    assert {(language, family) for language, family, _ in predictions} == {
        (lang, "far" if lang == "far" else "coastal")
    }
    assert all(0.5 < score <= 1 for *_, score in predictions)


def test_rejects_text_in_unknown_script(spark, model):
    rows = [
        (1, "καλημέρα κόσμε " * 20 + "ba"),
        (2, "今日は晴れ"),
        (3, generate_text(3, 80, SYLLABLES["west"]) + " π 2024"),
    ]
    assert collect_doc_ids(keep_languages(documents(spark, rows), model)) == [3]


def test_svm_maximizes_margin():
    vectors = [
        SparseVector(np.array([0, 1]), np.array(values))
        for values in ([0.8, 0.6], [1.0, 0.0], [0.6, 0.8])
    ]
    weights = solve_svm(vectors, np.array([1, 1, -1]), cost=1e4, tolerance=1e-6)
    assert weights[:2] == pytest.approx([5, -5], abs=0.02)


def test_handles_nulls_blanks_duplicates_and_long_texts(spark, model):
    mostly_far_text = (
        generate_text(1, 30_000, SYLLABLES["north"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["far"])
    )
    west_text = generate_text(3, 80, SYLLABLES["west"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, mostly_far_text),
        (5, west_text, "north"),
        (5, west_text, "north"),
        (None, west_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    predictions_df = identify_languages(docs_df, model)
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert collect_sorted_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == [
        *[(doc_id, "und", False) for doc_id in (1, 2, 3)],
        (4, "far", True),
        *[(doc_id, "west", True) for doc_id in (5, 5, None)],
    ]
    assert keep_languages(docs_df, model).columns == docs_df.columns
    assert collect_doc_ids(keep_languages(docs_df, model)) == [4, 5, 5, None]
    assert collect_doc_ids(keep_languages(docs_df, model, wanted=["far"])) == [4]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "some words"), (2, "?")])
    assert collect_sorted_rows(identify_languages(docs_df, empty_model)) == [
        (1, "und", None, 0.0),
        (2, "und", None, 0.0),
    ]
    assert collect_doc_ids(keep_languages(docs_df, empty_model)) == [1]
    assert collect_doc_ids(identify_languages(documents(spark, []), empty_model)) == []


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "same words", "yy"), (2, "same words", "xx")])
    )
    assert tied_model.identify("same words") == ("xx", "xx", 0.5)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    num_rows, num_held_out, num_correct = predictions_df.selectExpr(
        "count(*)",
        "count_if(held_out)",
        "count_if(held_out AND lang = lang_pred AND score BETWEEN 0 AND 1)",
    ).first()
    assert 0.2 < num_held_out / num_rows < 0.3 and num_correct / num_held_out > 0.99
