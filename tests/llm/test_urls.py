"""Tests for URL classification. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from growthledger.llm.character_models import CharacterModels
from growthledger.llm.queries import URL_RULES, url_verdicts
from growthledger.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from growthledger.operators.small import create_small_df
from tests.llm.support import LARGE_INPUT_CONF, generate_text, with_clashing_columns
from tests.support import collect_sorted_rows, settings

PAGE_SCHEMA = "page_id long, url string"


def iter_ngram_contexts(text, order):
    padded = "\x02" * order + text + "\x03"
    for position in range(order, len(padded)):
        yield [
            padded[position - length : position] for length in range(order + 1)
        ], padded[position]


def reference_log_ratio(examples, text, order):
    ngram_counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for example, accepted in examples:
        for contexts, symbol in iter_ngram_contexts(example, order):
            for context in contexts:
                ngram_counts[accepted][context][symbol] += 1

    def log_probability(accepted, contexts, symbol):
        probability = 1 / 256
        for context in contexts:
            counts = ngram_counts[accepted][context]
            if (
                counts
                and counts.total() + ngram_counts[not accepted][context].total() >= 2
            ):
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(0.9 * probability + 0.1 / 256)

    ratios = [
        log_probability(False, *ngram) - log_probability(True, *ngram)
        for ngram in iter_ngram_contexts(text, order)
    ]
    return sum(ratios) / len(ratios)


def address(seed, is_spam):
    words = generate_text(
        seed, 3, "win bet xxx 777 pill" if is_spam else "news art book sci edu"
    ).split()
    return f"https://{words[0]}.test/{words[1]}/{words[2]}?id={seed}"


def test_log_ratios_match_reference_witten_bell_smoothing(spark):
    examples = [(address(seed, seed % 3 == 0), seed % 3 > 0) for seed in range(30)] + [
        ("😀\n😀\n", True)
    ]
    texts = [address(100, True), address(101, False), examples[0][0], "", "ü", "😀\n"]
    with settings(spark, LARGE_INPUT_CONF):
        models = CharacterModels.count(
            create_small_df(spark, examples, "text string, accepted boolean"),
            order=3,
            min_count=2,
        )
        ratios = collect_sorted_rows(
            models.log_ratios(
                create_small_df(spark, list(enumerate(texts)), "key int, text string")
            )
        )
    assert [ratio for _, ratio in ratios] == pytest.approx(
        [reference_log_ratio(examples, t, 3) for t in texts], abs=1e-5
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/a?x=/en/1#y": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://É.com/de/http://x.org/": (
            "É.com",
            "/de/http://x.org/",
            "com/de/",
            BLOCK,
        ),
        "://org/": ("org", "/", "org/", ALLOW),
        "http://a.org?/": ("a.org", "", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        "a.org/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        create_small_df(spark, list(enumerate(expected)), PAGE_SCHEMA), URL_RULES
    )
    assert {url: tuple(rest) for _, url, *rest in result_df.collect()} == expected


def test_block_rule_takes_precedence_on_tie(spark):
    result_df = apply_rules(
        create_small_df(spark, [(1, "http://a/")], PAGE_SCHEMA),
        [Rule(ALLOW, "a"), Rule(BLOCK, "a")],
    )
    assert result_df.first().verdict == BLOCK


def test_classifies_unseen_urls_with_calibrated_probabilities(spark):
    # With 10% label noise, no predicted probability should be close to 0 or 1.
    rng = random.Random(1)
    examples = [
        (address(seed, seed % 2 == 0), (seed % 2 == 1) != (rng.random() < 0.1))
        for seed in range(3_000)
    ]
    model = fit_url_model(
        create_small_df(
            spark, [*examples, (None, None)], "url string, accepted boolean"
        )
    )
    pages_df = create_small_df(
        spark,
        [(seed, address(seed, seed % 2 == 0)) for seed in range(5_000, 5_200)],
        PAGE_SCHEMA,
    )
    predictions = classify_urls(pages_df, [], model).collect()
    assert (
        sum(row.verdict == (BLOCK, ALLOW)[row.page_id % 2] for row in predictions)
        >= 196
    )
    assert sum(
        row.block_chance for row in predictions if row.page_id % 2 == 0
    ) / 100 == pytest.approx(0.9, abs=0.06)


def test_handles_null_empty_duplicate_and_long_urls(spark):
    rules = [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]
    matched_rows = [
        (0, address(seed, seed % 2).replace(".test", (".good", ".bad")[seed % 2]))
        for seed in range(100)
    ]
    long_url = "https://news.test/" + "book" * 50 + "winbet" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_url),
        *[(4, address(500, False))] * 2,
        (5, "http://winbet.good/777"),
    ]
    pages_df = create_small_df(
        spark, [*matched_rows, *rows, (None, address(501, True))], PAGE_SCHEMA
    )
    classified_df = classify_urls(with_clashing_columns(pages_df), rules)
    (_, null_url_verdict), (_, empty_url_verdict), *other_rows = collect_sorted_rows(
        classified_df.select("page_id", "verdict")
    )[len(matched_rows) :]
    assert null_url_verdict == empty_url_verdict and null_url_verdict in (ALLOW, BLOCK)
    assert other_rows == [(3, BLOCK), (4, ALLOW), (4, ALLOW), (5, ALLOW), (None, BLOCK)]


def test_allows_unmatched_urls_when_a_training_class_is_missing(spark):
    pages_df = create_small_df(
        spark, [(1, "http://a.bad/"), (2, "http://a.bat/")], PAGE_SCHEMA
    )
    assert collect_sorted_rows(
        classify_urls(pages_df, [Rule(BLOCK, "bad")]).select("page_id", "verdict")
    ) == [(1, BLOCK), (2, ALLOW)]
    assert classify_urls(pages_df.limit(0), URL_RULES).count() == 0


def test_url_verdicts_generalizes_rules_to_unmatched_hosts(spark, large_dir):
    unmatched_df = url_verdicts(spark, large_dir).filter("rule IS NULL")
    by_section = unmatched_df.selectExpr(
        "left(path, 4) AS section", "int(verdict = 'block') AS blocked"
    ).groupBy("section")
    block_rates = dict(by_section.avg("blocked").collect())
    assert block_rates["/es/"] > 0.9 and block_rates["/fr/"] < 0.1
