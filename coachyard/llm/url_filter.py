"""Classify URLs with rules, falling back to logistic regression on character n-grams.

Rules, features and scores are Spark SQL expressions, so classification is one scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    encode,
    exp,
    flatten,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    sequence,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from coachyard.llm.arrays import lengths_to_offsets, offsets_to_run_ids
from coachyard.llm.fitting import minimize
from coachyard.llm.urls import url_host, url_path

GRAM_SIZES = (3, 4, 5)
# Regularize the bias as weakly as a highly discriminative n-gram.
_BIAS_SCALE = 3.0


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per n-gram hash bucket, plus a bias."""

    weights: np.ndarray
    bias: float

    def block_probability(self, url: Column) -> Column:
        weight_array = split(lit(" ".join(f"{w:.6g}" for w in self.weights)), " ").cast(
            "array<double>"
        )
        margin = aggregate(
            hash_url_ngrams(url, len(self.weights)),
            lit(self.bias),
            lambda acc, bucket: acc + weight_array[bucket],
        )
        return 1 / (1 + exp(-margin))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is
    null and the verdict is ``block`` if the probability exceeds ``threshold``, otherwise ``allow``.
    Null or malformed URLs get an empty host and path and are scored as usual. URLs are not
    truncated and rows are classified independently, so duplicates get the same verdict and empty
    input produces empty output.
    """
    url = col("url")
    rule_name = rule_verdict = lit(None).cast("string")
    if sorted_rules := sorted(rules, key=lambda rule: -len(rule.name)):
        rule_conditions = [
            (rule.fits(col("host"), col("path")), rule) for rule in sorted_rules
        ]
        rule_name = coalesce(
            *[when(condition, rule.name) for condition, rule in rule_conditions]
        )
        rule_verdict = coalesce(
            *[when(condition, rule.verdict) for condition, rule in rule_conditions]
        )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumns(
            {"rule": rule_name, "block_probability": model.block_probability(url)}
        )
        .withColumn("verdict", coalesce(rule_verdict, model_verdict))
    )


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    num_buckets: int = 1 << 14,
    l2_penalty: float = 1.0,
) -> UrlModel:
    """Fit an L2-regularized logistic regression on ``url`` with the boolean label ``blocked``.

    Rows with nulls are dropped, the rest are deduplicated, and up to ``max_examples`` are sampled
    by lowest URL hash. With no examples, every probability is 0.5 and nothing is blocked.

    A small training set has many spurious n-grams, so each feature is scaled by its absolute
    log-count ratio between the two classes (Wang and Manning, 2012). This regularizes
    uninformative features more heavily.
    """
    examples = (
        labelled_df.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select(hash_url_ngrams(col("url"), num_buckets), "blocked")
        .collect()
    )
    labels = np.array([label for _, label in examples], float)
    feature_ids = np.array(
        [bucket for ngrams, _ in examples for bucket in (*ngrams, num_buckets)], int
    )
    example_ids = offsets_to_run_ids(
        lengths_to_offsets(np.array([len(ngrams) + 1 for ngrams, _ in examples], int))
    )
    blocked_freq, allowed_freq = (
        (np.bincount(feature_ids, class_mask[example_ids], num_buckets + 1) + 1)
        / (class_mask.sum() + 2)
        for class_mask in (labels, 1 - labels)
    )
    scales = np.append(np.abs(np.log(blocked_freq / allowed_freq))[:-1], _BIAS_SCALE)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = np.bincount(
            example_ids, (scales * weights)[feature_ids], len(examples)
        )
        log_normalizer = np.logaddexp(0, margin)
        residuals = np.exp(margin - log_normalizer) - labels
        return (
            (log_normalizer - labels * margin).sum()
            + l2_penalty * (weights @ weights) / 2,
            scales * np.bincount(feature_ids, residuals[example_ids], num_buckets + 1)
            + l2_penalty * weights,
        )

    coefficients = scales * minimize(loss_and_gradient, num_buckets + 1)
    return UrlModel(coefficients[:-1], float(coefficients[-1]))


def hash_url_ngrams(url: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams, hashing host and path separately."""

    def hash_field(utf32: Column, field_index: Column) -> Column:
        def hash_ngrams(size: int) -> Column:
            starts = sequence(
                lit(1), greatest(length(utf32) - 4 * size + 1, lit(1)), lit(4)
            )
            return transform(
                starts,
                lambda start: pmod(
                    F.hash(field_index, substring(utf32, start, 4 * size)), num_buckets
                ),
            )

        return concat(*map(hash_ngrams, GRAM_SIZES))

    # UTF-32 is fixed-width, so extracting an n-gram does not rescan the preceding text.
    fields = [
        encode(concat(lit("^"), make_valid_utf8(part), lit("$")), "UTF-32")
        for part in (url_host(url), lower(url_path(url)))
    ]
    return array_distinct(flatten(transform(array(*fields), hash_field)))
