"""Rule-based URL classification, falling back to a model trained on rule-labelled URLs when no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    md5,
    pmod,
    regexp_extract,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from growthledger.llm.character_models import CharacterModels
from growthledger.llm.fitting import fit_logistic
from growthledger.llm.rows import sanitize_text
from growthledger.operators.skew import join_lookup
from growthledger.storage.folders import materialize

ALLOW, BLOCK = "allow", "block"

# Examples are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """A `verdict` for URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The host and path, as in `example.org/news/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`. Empty if there is no `://`."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class UrlModel:
    """Character models of accepted and rejected URLs, and the calibration that maps their log ratio to log-odds."""

    characters: CharacterModels
    intercept: float
    slope: float

    def block_chances(self, urls: DataFrame) -> DataFrame:
        """Add the `log_ratio` and calibrated block probability (`block_chance`) of each row's `url`."""
        keyed_df = urls.drop("log_ratio").withColumn(
            "_url_key", md5(sanitize_text("url"))
        )
        texts_df = keyed_df.select(
            unhex("_url_key").alias("key"), sanitize_text("url").alias("text")
        )
        ratios_df = materialize(
            self.characters.log_ratios(texts_df).selectExpr(
                "lower(hex(key)) AS _url_key", "log_ratio"
            )
        )
        probability = 1 / (1 + exp(-(self.intercept + self.slope * col("log_ratio"))))
        return (
            join_lookup(keyed_df, ratios_df, "_url_key")
            .drop("_url_key")
            .withColumn("block_chance", probability)
        )


def fit_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Fit a model on distinct pairs of `url` and `accepted` label, ignoring rows with a null label.

    Log ratios are calibrated on a 20% holdout, scored by models trained on the remaining URLs. The final
    models are trained on all URLs. If either class is missing, the model predicts 0.5 for every URL.
    """
    labelled_df = materialize(
        examples.select(sanitize_text("url").alias("text"), "accepted")
        .dropna()
        .distinct()
    )
    char_models = CharacterModels.count(labelled_df, order)
    if labelled_df.select("accepted").distinct().count() < 2:
        return UrlModel(char_models, 0.0, 0.0)
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    holdout_df = labelled_df.filter(is_holdout).select(
        struct(unhex(md5("text")), "accepted").alias("key"), "text"
    )
    ratios_df = CharacterModels.count(
        labelled_df.filter(~is_holdout), order
    ).log_ratios(holdout_df)
    # Per-character log ratios are at most in the tens, so rounding leaves no more than a few thousand rows to collect.
    bins = ratios_df.groupBy(F.round("log_ratio", 2)).agg(
        count_if(~col("key.accepted")), count_if("key.accepted")
    )
    # Two pseudo-observations, one per class, act as a prior.
    ratio, rejected, accepted = np.array(
        [(1.0, 1, 0), (-1.0, 0, 1), *sorted(bins.collect())]
    ).T
    intercept, slope = fit_logistic(
        np.column_stack([np.ones_like(ratio), ratio]), rejected, accepted
    ).tolist()
    return UrlModel(char_models, intercept, slope)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `page_id`, `url`, `host` and `path` with the longest matching `rule` and its `verdict`.

    Both are null if no rule matches. Among rules of equal length, block rules take precedence.
    """
    url = sanitize_text("url")
    host = col("host")
    path = col("path")
    parsed_df = pages.select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    best_match = coalesce(*match_exprs, lit(None).cast("array<string>"))
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the `apply_rules` columns with a non-null `verdict`, plus each full URL's `log_ratio` and `block_chance`.

    If no rule matches, a URL is blocked when its probability is strictly above `threshold` and allowed otherwise.
    If no `model` is given, one is fitted on the URLs that match a rule.

    Null URLs are treated as empty, with an empty host and path. Duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    labelled_df = apply_rules(pages, rules)
    model = model or fit_url_model(
        labelled_df.select("url", (col("verdict") == ALLOW).alias("accepted"))
    )
    model_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return model.block_chances(labelled_df).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )
