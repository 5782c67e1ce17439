"""Toxic span detection and toxicity scoring using a word-level conditional random field (CRF).

Forward-backward gives each word's marginal probability of being in a toxic span. Runs of high-probability
words form the spans. The squared marginals sum to a soft count of toxic words, so the many small
probabilities in a long clean text contribute little. The score is this count, calibrated on labelled texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    expr,
    length,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
)

from growthledger.llm.crf import TokenSequences, LinearChainCRF, fit_crf
from growthledger.llm.fitting import fit_logistic
from growthledger.llm.rows import sanitize_text
from growthledger.llm.words import HASH_BASE, WordBatch, iter_strings, tokenize
from growthledger.storage.folders import staged

# Code point offsets; the end is exclusive.
SPANS = "array<struct<start: int, end: int>>"
SPANS_IN_ARROW = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# Word prefixes are also features, so that other forms of a toxic word are recognized.
STEM_LENGTHS = (4, 5, 6, 7)

# Feature hashing fixes the model size at 8 MB.
FEATURE_BITS = 20

_FEATURES = 1 << FEATURE_BITS


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic calibration that maps log1p of a text's toxic word count to log-odds."""

    tagger: LinearChainCRF
    intercept: float
    slope: float

    def score(self, toxic_word_count: Column) -> Column:
        """Return the probability that a text is toxic, given its toxic word count."""
        return 1 / (1 + exp(-(self.intercept + self.slope * log1p(toxic_word_count))))


def fit_toxicity_model(
    examples: DataFrame, chars_per_task: int = 4_000_000
) -> ToxicityModel:
    """Fit a model on rows with `text`, a `toxic` label and toxic `spans`.

    Rows are split into shards of about `chars_per_task` characters. One CRF is fitted per shard, and the
    weights are averaged (Mann et al., 2009). Toxic texts without spans are used only for calibration.
    Calibration uses the optional `weight` column, so that a sample can represent the full labelled set.
    Rows with a null label are ignored. With no examples, the model classifies nothing as toxic.
    """
    spans = expr(f"coalesce(CAST(spans AS {SPANS}), array()) AS spans")
    weight = expr(
        "coalesce(double(weight), 1D)" if "weight" in examples.columns else "1D"
    ).alias("weight")
    valid_df = examples.select(
        sanitize_text("text").alias("text"), col("toxic").cast("boolean"), spans, weight
    ).dropna()
    with staged(valid_df) as labelled_df:
        tagger = _fit_crf_tagger(
            labelled_df.filter("NOT toxic OR size(spans) > 0"), chars_per_task
        )
        log_count = F.round(log1p(_tag_text(labelled_df, tagger).toxic_words), 2).alias(
            "evidence"
        )
        bins = labelled_df.select(
            log_count, "toxic", col("weight").cast("decimal(28, 12)")
        ).groupBy("evidence")
        weight_sums = [
            expr(f"double(sum(IF({condition}, weight, 0)))")
            for condition in ("toxic", "NOT toxic")
        ]
        histogram = bins.agg(*weight_sums).collect()
    # Two pseudo-observations act as a prior: a clean text with a toxic word count of 1 and a toxic text with 3.
    log_count, toxic, clean = np.array(
        [(math.log1p(1), 0, 1), (math.log1p(3), 1, 0), *sorted(histogram)]
    ).T
    intercept, slope = fit_logistic(
        np.column_stack([np.ones_like(log_count), log_count]), toxic, clean
    ).tolist()
    return ToxicityModel(tagger, intercept, slope)


def _fit_crf_tagger(examples: DataFrame, chars_per_task: int) -> LinearChainCRF:
    total_chars = examples.agg(F.sum(length("text"))).first()[0]
    if not total_chars:
        return LinearChainCRF(np.zeros(_FEATURES))
    sharded_df = examples.withColumn(
        "shard", pmod(xxhash64("text"), lit(math.ceil(total_chars / chars_per_task)))
    )
    shard_parameters = sharded_df.groupBy("shard").applyInArrow(
        _fit_shard, "parameter long, weighted double"
    )
    # Decimal sums are order-independent, which keeps the model deterministic.
    mean = (
        F.sum((col("weighted") / total_chars).cast("decimal(18, 9)"))
        .cast("double")
        .alias("mean")
    )
    averaged = shard_parameters.groupBy("parameter").agg(mean).toArrow()
    parameters = np.zeros(_FEATURES + 2)
    parameters[averaged["parameter"].to_numpy()] = averaged["mean"].to_numpy()
    return LinearChainCRF(parameters[:-2], *parameters[-2:].tolist())


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Fit a CRF on one shard and return its parameters, weighted by the shard's character count."""
    sorted_examples = sorted(
        examples.select(["text", "spans"]).to_pylist(),
        key=lambda example: example["text"],
    )
    texts = [example["text"] for example in sorted_examples]
    offsets = np.cumsum([0, *map(len, texts)])
    toxic_mask = np.zeros(offsets[-1], bool)
    for example, text_mask in zip(
        sorted_examples, np.split(toxic_mask, offsets[1:-1]), strict=True
    ):
        for span in filter(None, example["spans"]):
            text_mask[span["start"] : span["end"]] = True
    training_batches = [
        (_build_feature_sequences(words), toxic_mask[offsets[words.row] + words.start])
        for words in tokenize(texts)
    ]
    parameters = np.hstack(fit_crf(training_batches, _FEATURES))
    active_indices = np.flatnonzero(np.abs(parameters) >= 1e-3)
    return pa.table(
        {
            "parameter": active_indices,
            "weighted": parameters[active_indices] * len(toxic_mask),
        }
    )


def _build_feature_sequences(words: WordBatch) -> TokenSequences:
    templates = [words.hashes, *map(words.prefixes, STEM_LENGTHS), words.suffixes(5)]
    features = [
        (hashes + index) * HASH_BASE >> (64 - FEATURE_BITS)
        for index, hashes in enumerate(templates)
    ]
    return TokenSequences(np.array(features, np.int32), words.first)


def add_spans(
    spans: list[list[tuple[int, int]]], words: WordBatch, in_span: np.ndarray
) -> None:
    """Append the offsets of each run of consecutive `in_span` words to its text's list in `spans`."""
    is_continuation = in_span & np.roll(in_span, 1) & ~words.first
    is_start = in_span & ~is_continuation
    is_end = in_span & ~np.roll(is_continuation, -1)
    for row, start, end in zip(
        words.row[is_start], words.start[is_start], words.end[is_end], strict=True
    ):
        spans[row].append((start, end))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` with the `score` (0 to 1), `toxic_words` count and toxic `spans` of its full `text`.

    No shuffle is needed. Very long texts are tagged as one sequence per passage. Null and empty texts
    have no spans and are scored as having no toxic words. Duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    tagged_df = docs.select("doc_id", _tag_text(docs, model.tagger).alias("found"))
    return tagged_df.select(
        "doc_id", model.score(col("found.toxic_words")).alias("score"), "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    tagged_df = docs.select(
        struct("*").alias("document"), _tag_text(docs, model.tagger).alias("found")
    )
    return tagged_df.filter(model.score(col("found.toxic_words")) < threshold).select(
        "document.*"
    )


def _tag_text(docs: DataFrame, tagger: LinearChainCRF) -> Column:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    @arrow_udf(f"toxic_words double, spans {SPANS}")
    def tag(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts))
        spans = [[] for _ in range(len(texts))]
        for words in tokenize(iter_strings(texts)):
            marginals = broadcast_tagger.value.marginals(
                _build_feature_sequences(words)
            )
            np.add.at(counts, words.row, marginals**2)
            add_spans(spans, words, marginals >= 0.5)
        # Round off batch-dependent floating-point error so that identical texts get identical scores.
        columns = [pa.array(counts.round(12)), pa.array(spans, SPANS_IN_ARROW)]
        return pa.StructArray.from_arrays(columns, ["toxic_words", "spans"])

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream filter and evaluate it more than once.
    return tag.asNondeterministic()(sanitize_text("text"))
