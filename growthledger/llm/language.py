"""Two-stage language identification: predict the family, then the language within it.

Naive Bayes over character n-grams separates families well. Closely related languages share most of
their n-grams, so a linear support vector machine (SVM) is trained on each pair to learn what distinguishes
them, and the language is chosen by one-vs-one voting (Goutte, Léger and Carpuat, 2014).
"""

import string
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, isnotnull, struct

from growthledger.llm.fitting import fit_logistic, sigmoid
from growthledger.llm.rows import sample_per_label, sanitize_text
from growthledger.llm.words import (
    CODE_POINTS,
    HASH_BASE,
    casefold_code_points,
    split_passages,
    iter_strings,
)
from growthledger.operators.small import create_small_df
from growthledger.storage.folders import staged

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. An unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16

# The model is collected and broadcast. This limit fits 2,048 language profiles and pairwise SVMs in total.
MAX_MODEL_BYTES = 512 << 20

_NUM_BUCKETS = 1 << BUCKET_BITS
_HASH_MULTIPLIER = HASH_BASE >> 32
_LETTER_PATTERN = r"\p{L}"


class SparseVector(NamedTuple):
    """A sparse vector stored as its non-zero `values` and their indices, `buckets`."""

    buckets: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product with a dense vector, or with each column of a matrix."""
        return self.values @ weights.take(self.buckets, axis=0)


def ngram_vector(text: str) -> tuple[SparseVector, int]:
    """Return the square roots of the full text's hashed n-gram frequencies (a unit vector) and its n-gram count."""
    buckets, counts = reduce(
        _add_vectors,
        (_ngram_counts(passage.text) for passage in split_passages([text])),
    )
    num_ngrams = int(counts.sum())
    return (
        SparseVector(buckets, np.sqrt(counts.astype(np.float32) / num_ngrams)),
        num_ngrams,
    )


def _ngram_counts(passage: str) -> SparseVector:
    """Count hashed character n-grams after padding the passage and collapsing each non-word run to one separator."""
    codes = casefold_code_points(f" {passage} ")
    keep_mask = codes != 0
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    symbols = codes[keep_mask].view(np.uint32) + 1
    hashes = [symbols * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ symbols[offset:]) * _HASH_MULTIPLIER)
    buckets = np.sort(np.concatenate(hashes) >> (32 - BUCKET_BITS))
    boundaries = np.concatenate(
        [[True], buckets[1:] != buckets[:-1], [True]]
    ).nonzero()[0]
    return SparseVector(buckets[boundaries[:-1]], boundaries[1:] - boundaries[:-1])


def _add_vectors(first: SparseVector, second: SparseVector) -> SparseVector:
    sums = np.bincount(
        np.append(first.buckets, second.buckets), np.append(first.values, second.values)
    )
    return SparseVector(np.flatnonzero(sums), sums[sums > 0])


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over the sorted `languages` and their corresponding `families`.

    `profiles` has one column of n-gram log-probabilities per language. `machines` maps each index pair of
    related languages to SVM weights that give the log-odds of the first against the second.
    `alphabet` is a code point mask of the known lowercase letters and digits.
    """

    languages: list[str]
    families: list[str]
    profiles: np.ndarray
    machines: dict[tuple[int, int], np.ndarray]
    alphabet: np.ndarray

    def identify(self, text: str) -> tuple[str, str | None, float]:
        """Return the language, family and score: the probability that both are correct, reduced for unknown letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, None, 0.0
        vector, num_ngrams = ngram_vector(text)
        family, family_prob = self._family(vector, num_ngrams)
        candidates = [
            index for index, name in enumerate(self.families) if name == family
        ]
        winner, language_prob = self._vote(vector, candidates)
        return (
            self.languages[winner],
            family,
            family_prob * language_prob * self._known_share(text),
        )

    def _known_share(self, text: str) -> float:
        """Return the fraction of the text's letters and digits that are in the model's alphabet.

        Both stages choose among known languages, so this is the only signal that a text uses an unknown script.
        """
        known_count = total_count = 0
        for passage in split_passages([text]):
            codes = np.abs(casefold_code_points(passage.text))
            known_count += np.count_nonzero(self.alphabet.take(codes))
            total_count += np.count_nonzero(codes)
        return known_count / total_count

    def _family(self, vector: SparseVector, num_ngrams: int) -> tuple[str, float]:
        # Overlapping n-grams are correlated, so scale down their log-likelihoods.
        scores = vector.dot(self.profiles) * num_ngrams**0.5 / MAX_NGRAM_LENGTH
        likelihoods = dict.fromkeys(self.families, 0.0)
        for family, likelihood in zip(
            self.families, np.exp(scores - scores.max()).tolist(), strict=True
        ):
            likelihoods[family] += likelihood
        best = max(likelihoods, key=likelihoods.get)
        return best, likelihoods[best] / sum(likelihoods.values())

    def _vote(
        self, vector: SparseVector, candidates: Sequence[int]
    ) -> tuple[int, float]:
        """Return the language index with the most votes and its lowest pairwise probability, which also breaks ties."""
        margins = {language: [np.inf] for language in candidates}
        for first, second in combinations(candidates, 2):
            log_odds = float(vector.dot(self.machines[first, second]))
            margins[first].append(log_odds)
            margins[second].append(-log_odds)
        winner = max(
            candidates,
            key=lambda index: (
                sum(margin > 0 for margin in margins[index]),
                min(margins[index]),
            ),
        )
        return winner, float(sigmoid(min(margins[winner])))


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Collection[str]] = FAMILIES,
    examples_per_language: int = 1_000,
) -> LanguageModel:
    """Train on the `text` and `lang` of up to `examples_per_language` rows per language; `doc_id` only affects sampling.

    Each profile and each SVM is fitted in its own task. Rows with no language or no letters are
    ignored, and texts are deduplicated. With no examples, the model has no languages.
    """
    sampled = sample_per_label(
        docs.select("doc_id", "text", col("lang").cast("string")),
        "lang",
        examples_per_language,
    )
    with staged(
        sampled.select("lang", sanitize_text("text").alias("text")).filter(
            col("text").rlike(_LETTER_PATTERN)
        )
    ) as train:
        profiles_df = train.groupBy("lang").applyInArrow(
            _fit_profile, "lang string, weights binary, letters string"
        )
        profile_rows = sorted(profiles_df.collect())
        languages = [row.lang for row in profile_rows]
        family_by_language = {
            language: family
            for family, members in families.items()
            for language in members
        }
        family_names = [
            family_by_language.get(language, language) for language in languages
        ]
        pairs = [
            (i, j)
            for i, j in combinations(range(len(family_names)), 2)
            if family_names[i] == family_names[j]
        ]
        if 4 * _NUM_BUCKETS * (len(languages) + len(pairs)) > MAX_MODEL_BYTES:
            raise ValueError(
                f"{len(pairs):,} pairs of related languages are too many; divide the largest families"
            )
        pair_labels = [
            (*pair, languages[index], sign)
            for pair in pairs
            for index, sign in zip(pair, (1, -1), strict=True)
        ]
        pair_labels_df = create_small_df(
            docs.sparkSession,
            pair_labels,
            "first int, second int, lang string, sign int",
        )
        examples = train.join(broadcast(pair_labels_df), "lang").groupBy(
            "first", "second"
        )
        svm_rows = examples.applyInArrow(
            _fit_machine, "first int, second int, weights binary"
        ).collect()
    profiles = np.array(
        [np.frombuffer(row.weights, np.float32) for row in profile_rows]
    ).T.copy()
    weights_by_pair = {
        (row.first, row.second): np.frombuffer(row.weights, np.float32)
        for row in svm_rows
    }
    codes = np.abs(
        casefold_code_points(
            string.digits + "".join(row.letters for row in profile_rows)
        )
    )
    return LanguageModel(
        languages,
        family_names,
        profiles,
        weights_by_pair,
        np.isin(np.arange(CODE_POINTS), codes[codes > 0]),
    )


def _fit_profile(examples: pa.Table) -> pa.Table:
    frequencies = np.zeros(_NUM_BUCKETS)
    letters = set()
    for text in iter_strings(examples["text"].unique().sort()):
        vector, _ = ngram_vector(text)
        frequencies[vector.buckets] += vector.values**2
        letters.update(text)
    # Smooth unseen n-grams with the same uniform mass for every language, regardless of its sample size.
    smoothed = 0.95 * frequencies / frequencies.sum() + 0.05 / _NUM_BUCKETS
    weights = np.log(smoothed, dtype=np.float32).tobytes()
    return pa.table(
        {
            "lang": examples["lang"][:1],
            "weights": [weights],
            "letters": ["".join(sorted(letters))],
        }
    )


def _fit_machine(examples: pa.Table) -> pa.Table:
    """Fit the SVM for one language pair and calibrate it to log-odds using out-of-fold margins (Platt, 1999)."""
    distinct = (
        examples.group_by(["sign", "text"])
        .aggregate([])
        .sort_by([("sign", "ascending"), ("text", "ascending")])
    )
    vectors = [ngram_vector(text)[0] for text in iter_strings(distinct["text"])]
    labels = distinct["sign"].to_numpy()
    margins = np.zeros((len(vectors), 1))
    for train_fold, test_fold in ((0, 1), (1, 0)):
        weights = solve_svm(vectors[train_fold::2], labels[train_fold::2])
        margins[test_fold::2, 0] = [
            vector.dot(weights) for vector in vectors[test_fold::2]
        ]
    (slope,) = fit_logistic(margins, 1.0 * (labels > 0), 1.0 * (labels < 0))
    weights = max(slope, 1.0) * solve_svm(vectors, labels)
    return examples.select(["first", "second"])[:1].append_column(
        "weights", [[weights.astype(np.float32).tobytes()]]
    )


def solve_svm(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    cost: float = 1.0,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_NUM_BUCKETS)
    duals = np.zeros(len(vectors))
    diagonal = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    largest_step = np.inf
    while largest_step > tolerance * duals.max(initial=0):
        largest_step = 0.0
        for index in rng.permutation(len(vectors)):
            vector, label = vectors[index], labels[index]
            gradient = label * vector.dot(weights) - 1 + diagonal * duals[index]
            if step := max(-gradient / (1 + diagonal), -duals[index]):
                duals[index] += step
                weights[vector.buckets] += step * label * vector.values
                largest_step = max(largest_step, abs(step))
    return weights


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id` with the `lang_pred`, `family` and `score` (0 to 1) predicted from its full `text`.

    Text that is null or has no letters is labelled `und` with a score of 0, as is all text if the model
    has no languages. Ties are broken alphabetically. Duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input yields empty output. No shuffle is required.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows in a `wanted` language (any by default) that score at least `min_score`, keeping all columns.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(_LETTER_PATTERN))
    predictions = docs.select(
        struct("*").alias("document"), _predict_language(docs, model).alias("found")
    )
    is_wanted = col("found.lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    is_accepted = (
        is_wanted & isnotnull("found.family") & (col("found.score") >= min_score)
    )
    return predictions.filter(is_accepted).select("document.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = pa.struct(
        {"lang_pred": pa.string(), "family": pa.string(), "score": pa.float64()}
    )

    @arrow_udf("lang_pred string, family string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.identify(text) for text in iter_strings(texts)],
            result_type,
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream filter and evaluate it more than once.
    return identify.asNondeterministic()(sanitize_text("text"))
