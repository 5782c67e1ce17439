"""Weakly supervised token labels for the toxicity tagger, derived from document-level labels.

A cue is a word or prefix that is significantly more frequent in toxic documents than in clean ones.
In toxic documents, words matching a cue are labelled toxic. In clean documents, no words are.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    when,
)

from growthledger.llm.rows import sample_per_label, sanitize_text
from growthledger.llm.toxicity import SPANS, SPANS_IN_ARROW, STEM_LENGTHS, add_spans
from growthledger.llm.words import splitmix64, iter_strings, tokenize
from growthledger.storage.folders import materialize, staged

# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
MIN_LIFT = 10


def labelled_sample(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 2_000
) -> DataFrame:
    """Return a stratified sample of at most `examples_per_class` distinct `text`s for each value of `toxic`.

    Ids are sampled from `labels` first to avoid shuffling the documents. Null labels and ids are
    skipped, and a document with conflicting labels is toxic. A text's `weight` is its class's proportion
    of all labelled ids divided by its proportion of the sample, which corrects the sampling bias.
    """
    by_id = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = by_id.agg(expr("max(boolean(toxic)) AS toxic"))
    sampled_labels = sample_per_label(doc_labels, "toxic", examples_per_class)
    joined_df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts_df = materialize(
        joined_df.select(sanitize_text("text").alias("text"), "toxic").distinct()
    )
    # An id may match multiple rows, so reapply the limit.
    sample_df = materialize(
        sample_per_label(texts_df, "toxic", examples_per_class).repartition("text")
    )
    class_priors = _class_proportions(doc_labels)
    weights = {
        toxic: class_priors[toxic] / proportion
        for toxic, proportion in _class_proportions(sample_df).items()
    }
    return sample_df.withColumn(
        "weight",
        when(col("toxic"), weights.get(True)).otherwise(weights.get(False, 1.0)),
    )


def _class_proportions(df: DataFrame) -> dict[bool, float]:
    counts = dict(df.groupBy("toxic").count().collect())
    return {toxic: count / sum(counts.values()) for toxic, count in counts.items()}


def find_cues(labelled_df: DataFrame) -> DataFrame:
    """Return each `cue` in a `labelled_sample` with its `toxic` and `clean` counts. Prefix cues end in `*`.

    A word is counted once per document and once per context (its two neighbours), so duplicate
    documents and shared passages can't make their rare words look toxic.
    """
    occurrences = (
        labelled_df.select("text", "toxic")
        .mapInArrow(_word_occurrences, "word string, setting int, toxic boolean")
        .distinct()
    )
    count_exprs = [
        count_if("toxic").alias("toxic"),
        count_if(~col("toxic")).alias("clean"),
    ]
    with staged(occurrences.groupBy("word").agg(*count_exprs)) as word_counts:
        toxic_total, clean_total, num_tests = word_counts.selectExpr(
            "sum(toxic)", "sum(clean)", "count_if(toxic > 1)"
        ).first()
        base_rate = ((toxic_total or 0) + 1) / (
            (toxic_total or 0) + (clean_total or 0) + 2
        )
        stems = [
            f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)"
            for length in STEM_LENGTHS
        ]
        candidates = word_counts.withColumn(
            "cue", explode(array_compact(array("word", *map(expr, stems))))
        )
        cue_counts = candidates.groupBy("cue").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )

        toxic, clean = col("toxic"), col("clean")
        lift = toxic / base_rate / ((clean + 0.5) / (1 - base_rate))
        # The log-likelihood ratio threshold grows with the number of words tested, to correct for multiple comparisons.
        llr = toxic * log(toxic / (toxic + clean) / base_rate)
        llr += clean * log(greatest(clean, lit(1)) / (toxic + clean) / (1 - base_rate))
        return materialize(
            cue_counts.filter((lift >= MIN_LIFT) & (llr >= math.log(num_tests + 2)))
        )


def _word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in tokenize(iter_strings(batch["text"])):
            _, first_indices = np.unique(
                words.hashes + words.row.astype(np.uint64), return_index=True
            )
            context_hashes = splitmix64(
                np.roll(words.hashes, 1) * ~words.first
            ) + np.roll(words.hashes * ~words.first, -1)
            yield pa.record_batch(
                {
                    "word": words.spellings(first_indices),
                    "setting": context_hashes[first_indices].astype(np.int32),
                    "toxic": batch["toxic"].take(words.row[first_indices]),
                }
            )


def with_cue_spans(labelled_df: DataFrame) -> DataFrame:
    """Add a `spans` column to a `labelled_sample`, marking cue matches in toxic texts.

    The cues are collected to the driver; they are a small subset of the bounded sample's vocabulary.
    """
    cues = labelled_df.sparkSession.sparkContext.broadcast(
        {row.cue for row in find_cues(labelled_df).collect()}
    )

    def has_cue(word: str) -> bool:
        stems = [f"{word[:length]}*" for length in STEM_LENGTHS if len(word) >= length]
        return not cues.value.isdisjoint([word, *stems])

    @arrow_udf(SPANS)
    def find_cue_spans(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for words in tokenize(iter_strings(texts)):
            _, first_indices, inverse = np.unique(
                words.hashes, return_index=True, return_inverse=True
            )
            add_spans(
                spans,
                words,
                np.array([has_cue(word) for word in words.spellings(first_indices)])[
                    inverse
                ],
            )
        return pa.array(spans, SPANS_IN_ARROW)

    return labelled_df.withColumn("spans", find_cue_spans(expr("IF(toxic, text, '')")))
