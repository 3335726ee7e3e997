"""Queries that train models on the directory. Tests evaluate them on held-out ids."""

from pyspark.sql import DataFrame, SparkSession

from taplake.models import delisting, imputation
from taplake.models.territories import assign_territories
from taplake.reports.geography import select_point_per_id
from taplake.sources.tables import listing_snapshots, silver_listings


def brewery_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's brewery type to impute those counted as unknown in gold."""
    return imputation.predict_types(silver_listings(spark, data_dir))


def state_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's state so that rows in the null partition can be reassigned."""
    return imputation.predict_states(silver_listings(spark, data_dir))


def coordinate_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's coordinates from its address to impute missing or invalid values."""
    return imputation.predict_points(silver_listings(spark, data_dir))


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delisting risk so that high-risk listings can be verified first."""
    return delisting.predict_delisting_risk(listing_snapshots(spark, data_dir))


def map_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geolocated breweries into 20 compact territories, ignoring borders."""
    return assign_territories(select_point_per_id(silver_listings(spark, data_dir)))
