"""A pair of character-level variable-order Markov models, trained by counting and applied with joins.

Each character is predicted from the longest context that meets the minimum count, interpolated with
all shorter ones by Witten-Bell smoothing. The models are stored as a table, so they scale with the data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
)

from growthledger.operators.skew import join_lookup
from growthledger.storage.folders import materialize

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"

# Uniform base probability for unseen characters.
_UNSEEN_PROBABILITY = 1 / 256

# Weight of the uniform distribution mixed into both models. Without it, the model with fewer training examples
# reserves more probability mass for unseen characters, and would score higher on any out-of-distribution text.
_NOISE = 0.1


@dataclass(frozen=True)
class CharacterModels:
    """Next-character counts per class for each `context` of up to `order` characters."""

    contexts: DataFrame
    order: int

    @classmethod
    def count(
        cls, examples: DataFrame, order: int = 4, min_count: int = 25
    ) -> "CharacterModels":
        """Train on each full `text`, labelled by `accepted`. Contexts below `min_count` back off to shorter ones."""
        ngrams = examples.select(_explode_ngrams(order), "accepted").groupBy("gram")
        ngram_counts = ngrams.agg(
            count_if("accepted").alias("accepted"),
            count_if(~col("accepted")).alias("rejected"),
        )
        transitions = (
            _explode_contexts(ngram_counts, order)
            .groupBy("context", "symbol")
            .agg(*[F.sum(c).alias(c) for c in _CLASSES])
        )
        contexts = transitions.groupBy("context").agg(
            # The map for each context is bounded by the alphabet size.
            map_from_entries(collect_list(struct("symbol", struct(*_CLASSES)))).alias(
                "followers"
            ),
            *[F.sum(label).alias(f"{label}_total") for label in _CLASSES],
            *[
                greatest(count_if(col(label) > 0), lit(1)).alias(f"{label}_kinds")
                for label in _CLASSES
            ],
        )
        return cls(
            materialize(
                contexts.filter(expr("accepted_total + rejected_total") >= min_count)
            ),
            order,
        )

    def log_ratios(self, texts: DataFrame) -> DataFrame:
        """Return the per-character log-likelihood ratio (rejected vs. accepted) of `text` by `key`, as `log_ratio`.

        The end-of-text marker counts as a character. Each distinct n-gram is smoothed only once.
        """
        ngrams = texts.select("key", _explode_ngrams(self.order))
        # The shortest contexts are hot keys; AQE splits the skewed partitions if the models can't be broadcast.
        context_stats = _explode_contexts(
            ngrams.select("gram").distinct(), self.order
        ).join(self.contexts, "context", "left")
        log_ratio = _log_probability("rejected") - _log_probability("accepted")
        # Use fixed-point integers so that sums are order-independent and predictions don't depend on partitioning.
        scores = materialize(
            context_stats.groupBy("gram").agg(
                F.round(log_ratio * 1e6).cast("long").alias("millionths")
            )
        )
        return (
            join_lookup(ngrams, scores, "gram")
            .groupBy("key")
            .agg((avg("millionths") / 1e6).alias("log_ratio"))
        )


def _explode_ngrams(order: int) -> Column:
    padded = concat(lit(_START * order), "text", lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each `gram` into one row per context `length`, with its last `symbol` and the preceding `context`."""
    contexts = array(
        *[substring("gram", order + 1 - length, length) for length in range(order + 1)]
    )
    symbol = substring("gram", order + 1, 1).alias("symbol")
    return ngrams.select("*", symbol, posexplode(contexts).alias("length", "context"))


def _log_probability(label: str) -> Column:
    """Aggregate an n-gram's contexts, shortest first, into its Witten-Bell smoothed log probability for `label`."""
    denominator = col(f"{label}_total") + col(f"{label}_kinds")
    discounted_prob = coalesce(
        col("followers")[col("symbol")][label] / denominator, lit(0.0)
    )
    escape_prob = coalesce(col(f"{label}_kinds") / denominator, lit(1.0))
    terms = sort_array(
        collect_list(
            struct("length", discounted_prob.alias("seen"), escape_prob.alias("escape"))
        )
    )
    smoothed_prob = aggregate(
        terms, lit(_UNSEEN_PROBABILITY), lambda acc, term: term.seen + term.escape * acc
    )
    return log((1 - _NOISE) * smoothed_prob + _NOISE * _UNSEEN_PROBABILITY)
