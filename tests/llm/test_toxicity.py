"""Tests for toxicity scoring. Insults such as `grobnik` are made-up words."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from growthledger.llm.crf import TokenSequences, Posterior, fit_crf
from growthledger.llm.queries import read_table, toxicity_scores
from growthledger.llm.span_labels import find_cues, labelled_sample, with_cue_spans
from growthledger.llm.toxicity import (
    SPANS,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from growthledger.operators.small import create_small_df
from tests.llm.support import (
    documents,
    collect_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan

INSULTS = ["grobnik", "grobnikov", "grobnish", "xwarf"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_toxic_text(seed) if seed < 40 else generate_text(seed, 60))
        for seed in range(120)
    ]
    # Many toxic documents share a passage containing a rare but non-toxic word.
    rows += [
        (seed, f"{generate_toxic_text(seed)} ba quorum de {seed}")
        for seed in range(-30, 0)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id, _ in rows] + [
        (0, 0),
        (None, 1),
        (200, None),
        (201, 0),
        (999, 1),
    ]
    docs_df = documents(
        spark, [*rows, rows[0], (None, "grobnik"), (200, "xwarf"), (201, None)]
    )
    return labelled_sample(
        with_clashing_columns(docs_df),
        with_clashing_columns(create_small_df(spark, labels, LABEL_SCHEMA)),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(with_cue_spans(labelled), chars_per_task=25_000)


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 5], [1, 1, 8]])
def test_forward_backward_matches_brute_force_enumeration(lengths):
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    emissions = np.random.default_rng(len(is_start)).normal(0, 3, len(is_start))
    transition = 1.7
    tag_sequences = np.array(list(product([0, 1], repeat=len(is_start))))
    in_span_transitions = (
        tag_sequences[:, :-1] * tag_sequences[:, 1:] * ~is_start[1:]
    ).sum(axis=1)
    weights = np.exp(tag_sequences @ emissions + transition * in_span_transitions)
    posterior = Posterior(emissions, is_start, transition)
    assert posterior.marginals() == pytest.approx(
        weights @ tag_sequences / weights.sum()
    )
    assert posterior.expected_stays() == pytest.approx(
        weights @ in_span_transitions / weights.sum()
    )
    assert posterior.log_partition() == pytest.approx(np.log(weights.sum()))


@pytest.mark.parametrize("transition", [-20.0, 0.0, 20.0])
def test_long_sequences_do_not_overflow_or_underflow(transition):
    emissions = np.repeat([60.0, -60.0], 50_000)
    marginals = Posterior(
        emissions, np.arange(len(emissions)) == 0, transition
    ).marginals()
    assert np.allclose(marginals, emissions > 0)


def test_crf_learns_tags_that_depend_on_adjacent_tokens():
    neutral, insult, filler = 0, 1, 2
    tokens = np.array(
        [neutral, insult, filler, neutral, filler, neutral, insult, neutral] * 30
    )
    tags = np.array([0, 1, 1, 0, 0, 0, 1, 0] * 30, bool)
    sequences = TokenSequences(tokens[None], np.arange(len(tokens)) % 8 == 0)
    assert np.array_equal(
        fit_crf([(sequences, tags)], features=5).marginals(sequences) > 0.5, tags
    )


def test_cues_include_insults_and_exclude_shared_passage_words(labelled):
    cues = {row.cue for row in find_cues(labelled).collect()}
    assert cues > {*INSULTS, "grobn*"}
    assert all(cue.startswith(("grob", "xwar")) for cue in cues)


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs_df = documents(
        spark, [(seed % 2 * seed, generate_text(seed, 5)) for seed in range(200)]
    )
    labels_df = create_small_df(
        spark, [(seed, int(seed == 0)) for seed in range(200)], LABEL_SCHEMA
    )
    assert all(
        count <= 10
        for _, count in labelled_sample(docs_df, labels_df, 10)
        .groupBy("toxic")
        .count()
        .collect()
    )


@pytest.mark.parametrize("examples_per_class", [100, 1_000])
def test_score_matches_class_prior_regardless_of_sample_size(spark, examples_per_class):
    # All texts have the same tokens, so the score depends only on the fraction of toxic labels.
    docs_df = documents(spark, [(n, "ba de" + " " * n) for n in range(1_000)])
    labels_df = create_small_df(
        spark, [(n, int(n < 100)) for n in range(1_000)] + [(0, 1)] * 500, LABEL_SCHEMA
    )
    fitted_model = fit_toxicity_model(
        with_cue_spans(labelled_sample(docs_df, labels_df, examples_per_class))
    )
    assert score_toxicity(docs_df, fitted_model).first().score == pytest.approx(
        0.1, abs=0.01
    )


def test_spans_cover_insults_including_unseen_variants(spark, model):
    text = "😀 bade kilo GROBNIK, xwarf! muna peri grobnikas sotu"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "GROBNIK, xwarf",
        "grobnikas",
    ]
    assert row.score > 0.5


def test_model_trains_on_manually_labelled_spans(spark):
    texts = [
        f"{generate_text(seed, 9)} foul snerp {generate_text(-seed, 9)}"
        for seed in range(20)
    ]
    rows = [
        (text, True, [(text.index("foul"), text.index("snerp") + 5)]) for text in texts
    ]
    rows += [(generate_text(seed, 20), False, None) for seed in range(20, 40)] + [
        (None, None, None)
    ]
    fitted_model = fit_toxicity_model(
        create_small_df(spark, rows, f"text string, toxic boolean, spans {SPANS}")
    )
    scored_df = score_toxicity(
        documents(spark, [(1, "ba foul snerp de"), (2, "ba de")]), fitted_model
    ).orderBy("doc_id")
    assert [
        (row.score > 0.5, [tuple(span) for span in row.spans])
        for row in scored_df.collect()
    ] == [
        (True, [(3, 13)]),
        (False, []),
    ]


def test_handles_null_empty_duplicate_and_long_texts(spark, model):
    long_text = generate_text(500, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {generate_toxic_text(501)}"),
        *[(5, generate_toxic_text(502))] * 2,
        (None, "ba de"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    scored_df = score_toxicity(docs_df, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    scored_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert {doc_id for doc_id, row in scored_by_id.items() if row.score >= 0.5} == {
        4,
        5,
    }
    assert (
        0 < scored_by_id[1].score == scored_by_id[2].score
        and scored_by_id[1].spans == scored_by_id[3].spans == []
    )
    assert {
        word
        for span in scored_by_id[4].spans
        for word in rows[3][1][span.start : span.end].split()
    } < set(INSULTS)
    assert all(
        earlier.end < later.start for earlier, later in pairwise(scored_by_id[4].spans)
    )
    assert drop_toxic(docs_df, model).columns == docs_df.columns
    assert collect_doc_ids(drop_toxic(docs_df, model)) == [1, 2, 3, None]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, generate_toxic_text(2)),
            (3, generate_text(3, 500_000)),
        ],
    )
    fitted_model = fit_toxicity_model(
        with_cue_spans(
            labelled_sample(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
        )
    )
    assert collect_doc_ids(drop_toxic(docs_df, fitted_model)) == [1, 2, 3]
    assert collect_doc_ids(score_toxicity(documents(spark, []), fitted_model)) == []


def test_held_out_recall_and_precision_meet_thresholds(spark, large_dir):
    held_out_df = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    true_positives, actual_positives, predicted_positives = held_out_df.selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert (
        true_positives / actual_positives > 0.9
        and true_positives / predicted_positives > 0.95
    )
