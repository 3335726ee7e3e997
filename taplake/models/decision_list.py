"""A decision list classifier that applies each row's most confident rule (after Yarowsky, 1994).

A feature has a type (``kind``) and a value (``clue``), such as a city or the last word of a name.
Each feature seen in training becomes a rule predicting its most frequent label. Rules are stored
in a DataFrame rather than a matrix, so neither feature nor label cardinality is limited by one
machine's memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.hashing import fingerprint
from taplake.models.examples import is_train
from taplake.operators.skew import most_frequent_value, skew_safe_left_join
from taplake.workspace import materialize

# Smoothing pseudo-count: the examples a rule needs to outweigh the prior of its feature type.
_PRIOR_WEIGHT = 8.0


def clue(*columns: Column | str, when: Column | None = None) -> Column:
    """Hash columns into a feature value, or null if the optional ``when`` condition is not met."""
    return (
        fingerprint(*columns) if when is None else F.when(when, fingerprint(*columns))
    )


def _explode_features(examples: DataFrame, features: Sequence[Column]) -> DataFrame:
    fallback_feature = F.lit(0).cast("long")
    return (
        examples.withColumn("clues", F.array(*features, fallback_feature))
        .select(
            "id", "split", "label", F.posexplode_outer("clues").alias("kind", "clue")
        )
        .filter(F.col("clue").isNotNull())
    )


def _fit_rules(features_df: DataFrame) -> DataFrame:
    """Fit each feature's ``prediction`` and ``confidence`` (estimated accuracy on unseen rows).

    A rule always fits at least one of its examples, so one is excluded from its accuracy. The
    accuracy is then smoothed toward a prior from all rules of the same feature type, which
    distinguishes predictive feature types from spurious ones.
    """
    counts = features_df.filter(is_train()).groupBy("kind", "clue", "label").count()
    rules = materialize(
        counts.groupBy("clue", "kind").agg(
            most_frequent_value("label", "count").alias("prediction"),
            (F.max("count") - 1).alias("hits"),
            (F.sum("count") - 1).alias("trials"),
        )
    )
    hits, trials = F.col("hits"), F.col("trials")
    weight = F.least(trials, F.lit(_PRIOR_WEIGHT))
    prior_accuracy = F.sum(weight * F.try_divide(hits, trials)) / (
        F.sum(weight) + _PRIOR_WEIGHT
    )
    priors = rules.groupBy("kind").agg(
        F.coalesce(prior_accuracy, F.lit(0.0)).alias("record")
    )
    confidence = (hits + _PRIOR_WEIGHT * F.col("record")) / (trials + _PRIOR_WEIGHT)
    # Safe to broadcast: there is one row per feature type, and the caller enumerates those.
    return rules.join(F.broadcast(priors), "kind").select(
        "kind", "clue", "prediction", confidence.alias("confidence")
    )


def predict(examples: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Fit on the training split and return a ``prediction`` of ``label`` for every ``id``.

    Confidence ties go to the feature listed first. Rows with no known feature fall back to the
    most frequent label, so the prediction is null only if there is no training data.
    """
    features_df = materialize(_explode_features(examples, list(features.values())))
    best_rule = F.max(
        F.struct("confidence", (-F.col("kind")).alias("order"), "prediction")
    )
    return (
        skew_safe_left_join(features_df, _fit_rules(features_df), ["kind", "clue"])
        .groupBy("id", "split", "label")
        .agg(best_rule["prediction"].alias("prediction"))
    )
