"""Rule-based URL filtering with a fallback to logistic regression on hashed n-grams.

Features, gradients and scores are all column expressions. The model has a fixed number of
weights, so classifying a table of any size takes one scan and no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.binding import array_literal, let
from taplake.workspace import materialize

NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 8192
MAX_EXAMPLES = 20_000
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 2), F.lit(""))


def _extract_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Hash host and path character n-grams separately and return the distinct bucket indices."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        padded = F.concat(F.lit("^"), F.lower(text), F.lit("$"))
        ngrams = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_LENGTHS
        )
        return F.transform(
            F.concat(*ngrams),
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), num_buckets),
        )

    return F.array_distinct(
        F.concat(hash_ngrams("host", host), hash_ngrams("path", path))
    )


def _feature_value(features: Column) -> Column:
    """Return the per-feature value that gives a URL's feature vector unit L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram bucket, followed by the intercept."""

    weights: Sequence[float]

    def _probability(self, features: Column) -> Column:
        weights = array_literal(
            [round(weight, 4) for weight in self.weights[:-1]], "array<double>"
        )
        total = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-(total * _feature_value(features) + self.weights[-1])))

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        return let(
            _extract_features(host, path, len(self.weights) - 1), self._probability
        )


def train(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_buckets: int = NUM_BUCKETS,
    steps: int = 20,
    learning_rate: float = 1.0,
    l2_penalty: float = 1e-4,
) -> UrlModel:
    """Fit a model with AdaGrad on a small table of ``url`` and boolean ``blocked`` columns.

    Trains on at most ``max_examples`` distinct rows, sampled by hash, with balanced class weights.
    Rows with a null label are dropped; if no rows remain, the model blocks nothing.
    """
    distinct_df = labelled.select("url", "blocked").dropna(subset="blocked").distinct()
    sample = distinct_df.orderBy(F.xxhash64("url", "blocked")).limit(max_examples)
    features = _extract_features(extract_host("url"), extract_path("url"), num_buckets)
    examples = materialize(sample.select("blocked", features.alias("features")))
    num_blocked, num_allowed = examples.agg(
        F.count_if("blocked"), F.count_if(~F.col("blocked"))
    ).first()
    class_weight = F.when(F.col("blocked"), 0.5 / max(num_blocked, 1)).otherwise(
        0.5 / max(num_allowed, 1)
    )

    weights = [0.0] * (num_buckets + 1)
    squared_grad_sums = [1e-12] * (num_buckets + 1)
    for _ in range(steps):
        error = UrlModel(weights)._probability(F.col("features")) - F.col(
            "blocked"
        ).cast("double")
        errors = examples.select("features", (error * class_weight).alias("error"))
        terms = errors.select(
            F.explode(F.array_append("features", num_buckets)).alias("bucket"),
            _feature_value(F.col("features")).alias("value"),
            "error",
        )
        value = F.when(F.col("bucket") < num_buckets, F.col("value")).otherwise(1.0)
        for bucket, grad in (
            terms.groupBy("bucket").agg(F.sum(F.col("error") * value)).collect()
        ):
            grad += l2_penalty * weights[bucket] * (bucket < num_buckets)
            squared_grad_sums[bucket] += grad**2
            weights[bucket] -= (
                learning_rate * grad / math.sqrt(squared_grad_sums[bucket])
            )
    return UrlModel(tuple(weights))


def _find_longest_matching_rule(
    host: Column, path: Column, rules: Sequence[Rule]
) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def matches_url(rule: Column) -> Column:
        is_subdomain = host.endswith(F.concat(F.lit("."), rule["host"]))
        return ((host == rule["host"]) | is_subdomain) & path.startswith(rule["path"])

    sorted_rules = [
        rule._asdict() for rule in sorted(rules, key=precedence, reverse=True)
    ]
    rule_array = array_literal(
        sorted_rules, "array<struct<verdict: string, host: string, path: string>>"
    )
    return F.get(F.filter(rule_array, matches_url), 0)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` columns derived from ``url``.

    The longest matching rule applies; ties prefer the longer host, then a block rule. If no rule
    matches, a URL is blocked when its score exceeds the threshold or its host is empty. Null URLs
    and URLs without ``://`` have an empty host and path. Long URLs are not truncated. All rows are
    preserved, including duplicates, and existing columns with those five names are replaced.
    """
    host, path = F.col("host"), F.col("path")
    predicted = F.when((host == "") | (F.col("score") > threshold), "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumns(
            {
                "rule": _find_longest_matching_rule(host, path, rules),
                "score": model.score(host, path),
            }
        )
        .withColumn("verdict", F.coalesce("rule.verdict", predicted))
        .withColumn("rule", F.concat("rule.host", "rule.path"))
    )
