"""Predict the probability that a listing is delisted, using logistic regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.contact import phone_key, site_key
from taplake.functions.geo import is_valid_point
from taplake.functions.text import (
    parse_double,
    trim_and_lower,
    is_non_empty,
    null_to_empty,
)
from taplake.models.examples import is_train, split
from taplake.operators.versions import deduplicate_snapshots
from taplake.workspace import materialize

_FEATURE_COLUMNS = (
    "brewery_type",
    "address_1",
    "phone",
    "website_url",
    "latitude",
    "longitude",
)
# Brewery types are free text. Feature hashing gives each a weight in a fixed-size model.
_NUM_FEATURES = 1 << 18
# Divided by the training set size, so it stabilizes small samples and weakens as data grows.
_REGULARIZATION_STRENGTH = 10.0


def _extract_features() -> Column:
    has_coordinates = is_valid_point(
        *(parse_double(F.col(c)) for c in ("latitude", "longitude"))
    )
    missing_flags = {
        "no address": ~is_non_empty(F.col("address_1")),
        "no phone": phone_key(F.col("phone")).isNull(),
        "no website": site_key(F.col("website_url")).isNull(),
        "no point": ~has_coordinates,
    }
    brewery_type = F.concat(
        F.lit("type "), trim_and_lower(null_to_empty(F.col("brewery_type")))
    )
    missing_tokens = (
        F.when(is_missing, name) for name, is_missing in missing_flags.items()
    )
    return F.array_compact(F.array(brewery_type, *missing_tokens))


def _build_labeled_examples(snapshots: DataFrame) -> DataFrame:
    date_col = F.col("snapshot_date")
    first_date, last_date = snapshots.agg(F.min(date_col), F.max(date_col)).first()
    active_ids = (
        snapshots.filter(date_col == last_date)
        .select("id", F.lit(True).alias("remains"))
        .distinct()
    )
    return (
        deduplicate_snapshots(
            snapshots.filter(date_col == first_date), _FEATURE_COLUMNS
        )
        .select("id", "content.*")
        .join(active_ids, "id", "left")
        .select(
            "id",
            split(F.lit(True)),
            F.col("remains").isNull().alias("delisted"),
            _extract_features().alias("traits"),
        )
    )


def _fit(train_df: DataFrame, train_count: int) -> PipelineModel:
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION_STRENGTH / train_count, tol=1e-4
    )
    return Pipeline(stages=[encoder, regression]).fit(train_df)


def predict_delisting_risk(snapshots: DataFrame) -> DataFrame:
    """Return the ``delisted`` label and predicted ``risk`` for each id in the first snapshot.

    An id is delisted if it is absent from the last snapshot. Features come only from the first
    snapshot: the brewery type and missing-value indicators. Identical examples are aggregated
    first, so the regression iterates over a small number of weighted rows.
    """
    examples = materialize(_build_labeled_examples(snapshots))
    label = F.col("delisted").cast("double").alias("label")
    train_df = materialize(examples.filter(is_train()).groupBy("traits", label).count())
    delisted_count = F.sum(F.col("label") * F.col("count"))
    train_count, base_rate = train_df.agg(
        F.sum("count"), delisted_count / F.sum("count")
    ).first()
    if base_rate in (None, 0.0, 1.0):
        risk = F.lit(0.5 if base_rate is None else base_rate)
    else:
        examples = _fit(train_df, train_count).transform(examples)
        risk = vector_to_array("probability")[1]
    return examples.select("id", "split", "delisted", risk.alias("risk"))
