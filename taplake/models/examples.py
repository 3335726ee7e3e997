"""Helpers for preparing model training and evaluation data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.hashing import fingerprint
from taplake.functions.text import is_non_empty

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def split(has_label: Column) -> Column:
    """Assign a split that is stable across runs, holding out labeled ids ending in 0, 1 or 2."""
    is_holdout = F.substring("id", -1, 1).isin("0", "1", "2")
    return (
        F.when(~has_label, UNLABELLED)
        .when(is_holdout, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def is_train() -> Column:
    """Return whether a row belongs to the training split."""
    return F.col("split") == TRAIN


def deduplicate_and_drop_conflicts(listings: DataFrame) -> DataFrame:
    """Return one row per non-empty id, dropping ids with conflicting rows."""
    value_columns = [name for name in listings.columns if name != "id"]
    # Hash before the sort by id, so the sort carries only the columns used downstream.
    return (
        listings.filter(is_non_empty(F.col("id")))
        .withColumn("row_hash", fingerprint(*value_columns))
        .groupBy("id")
        .agg(
            (F.min("row_hash") == F.max("row_hash")).alias("rows_agree"),
            *(F.first(name).alias(name) for name in value_columns),
        )
        .filter("rows_agree")
        .drop("rows_agree")
    )
