"""Geospatial reports on breweries: density, nearest neighbours, clusters and outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.geo import distance_km, is_valid_point
from taplake.functions.text import is_non_empty
from taplake.operators.nearest import nearest_neighbours
from taplake.operators.proximity import cluster_within_radius, count_within_radius
from taplake.operators.skew import (
    null_safe_join,
    most_frequent_value,
    exact_medians,
    with_group_aggregates,
)
from taplake.workspace import materialize

_CITY_KEYS = ["country", "state", "city"]
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def _has_valid_point() -> Column:
    return is_valid_point(*map(F.col, _COORDINATE_COLUMNS))


def select_point_per_id(listings: DataFrame) -> DataFrame:
    """Deduplicate to one valid point per non-empty id, by lowest latitude, then longitude."""
    return (
        listings.filter(is_non_empty(F.col("id")) & _has_valid_point())
        .groupBy("id")
        .agg(F.min(F.struct(*_COORDINATE_COLUMNS)).alias("point"))
        .select("id", "point.*")
    )


def compute_grid_density(
    listings: DataFrame, zoom_levels: tuple[int, ...] = (1, 4, 16)
) -> DataFrame:
    """Return the listing count and most frequent brewery type per grid cell.

    Each of the ``zoom_levels`` is a grid resolution in cells per degree.
    """
    cells_per_degree = F.col("cells_per_degree")
    cell_columns = {
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
    }
    return (
        listings.filter(_has_valid_point())
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .withColumns(cell_columns)
        .groupBy(cells_per_degree, *cell_columns, "brewery_type")
        .count()
        .groupBy(cells_per_degree, *cell_columns)
        .agg(
            F.sum("count").alias("brewery_count"),
            most_frequent_value("brewery_type", "count").alias("top_type"),
        )
    )


def _with_city_centre(listings: DataFrame, min_points: int) -> DataFrame:
    """Join distinct points to their city's median point, for cities with at least ``min_points``."""
    points = materialize(
        listings.filter(
            is_non_empty(F.col("id")) & is_non_empty(F.col("city")) & _has_valid_point()
        )
        .select("id", *_CITY_KEYS, *_COORDINATE_COLUMNS)
        .distinct()
    )
    unpivoted = points.unpivot(_CITY_KEYS, _COORDINATE_COLUMNS, "axis", "degrees")
    city_centres = (
        exact_medians(unpivoted, [*_CITY_KEYS, "axis"], "degrees")
        .filter(F.col("n") >= min_points)
        .groupBy(*_CITY_KEYS)
        .agg(
            *(
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                    f"centre_{axis}"
                )
                for axis in _COORDINATE_COLUMNS
            )
        )
    )
    return null_safe_join(points, city_centres, _CITY_KEYS)


def _distance_from_centre(latitude: Column, longitude: Column) -> Column:
    return distance_km(
        latitude, longitude, F.col("centre_latitude"), F.col("centre_longitude")
    )


def find_outliers(
    listings: DataFrame, max_km: float = 100.0, min_points: int = 5
) -> DataFrame:
    """Return listings more than ``max_km`` from their city's median point."""
    distance = _distance_from_centre(*map(F.col, _COORDINATE_COLUMNS)).alias(
        "distance_km"
    )
    points = _with_city_centre(listings, min_points).select(
        "id", *_CITY_KEYS, *_COORDINATE_COLUMNS, distance
    )
    return points.filter(F.col("distance_km") > max_km)


def suggest_outlier_repairs(
    listings: DataFrame, max_km: float = 100.0, min_points: int = 5
) -> DataFrame:
    """Suggest coordinate swaps or sign flips that put outliers within ``max_km`` of their city."""
    latitude, longitude = map(F.col, _COORDINATE_COLUMNS)
    repairs = {
        "swap": (longitude, latitude),
        "negate_latitude": (-latitude, longitude),
        "negate_longitude": (latitude, -longitude),
        "negate_both": (-latitude, -longitude),
    }
    candidates = [
        F.when(
            is_valid_point(repaired_latitude, repaired_longitude),
            F.struct(
                _distance_from_centre(repaired_latitude, repaired_longitude).alias(
                    "distance_km"
                ),
                F.lit(repair_name).alias("repair"),
                repaired_latitude.alias("repaired_latitude"),
                repaired_longitude.alias("repaired_longitude"),
            ),
        )
        for repair_name, (repaired_latitude, repaired_longitude) in repairs.items()
    ]
    return (
        _with_city_centre(listings, min_points)
        .filter(_distance_from_centre(latitude, longitude) > max_km)
        .select(
            "id",
            *_CITY_KEYS,
            *_COORDINATE_COLUMNS,
            F.inline(F.array(F.least(*candidates))),
        )
        .filter(F.col("distance_km") <= max_km)
    )


def nearest(listings: DataFrame, k: int = 3, max_km: float = 50.0) -> DataFrame:
    """Return each id's ``k`` nearest neighbours within ``max_km``, one row per pair."""
    ranked = nearest_neighbours(select_point_per_id(listings), k, max_km).select(
        "id", F.posexplode("neighbours").alias("index", "neighbour")
    )
    rank = (F.col("index") + 1).alias("neighbour_rank")
    return ranked.select("id", rank, "neighbour.neighbour_id", "neighbour.distance_km")


def count_nearby_listings(listings: DataFrame) -> DataFrame:
    """Count the other ids within 500 m and within 2 km of each id."""
    return count_within_radius(
        select_point_per_id(listings), {"within_500m": 0.5, "within_2km": 2.0}
    )


def cluster_districts(
    listings: DataFrame, radius_km: float = 0.5, min_neighbours: int = 3
) -> DataFrame:
    """Cluster listings into districts with DBSCAN, labelling each id as core, border or noise.

    Only the nearest ``min_neighbours`` are needed to classify a point: with that many it is a
    core point, and with fewer its neighbour list is already complete.
    """
    points = materialize(
        nearest_neighbours(select_point_per_id(listings), min_neighbours, radius_km)
    )
    is_core = F.size("neighbours") >= min_neighbours
    core_components = cluster_within_radius(points.filter(is_core), radius_km)
    core_points = with_group_aggregates(
        core_components, ["component"], district_id=F.min("id")
    ).drop("component")

    non_core_points = (
        points.filter(~is_core)
        .select("id", F.explode_outer("neighbours.neighbour_id").alias("neighbour_id"))
        .withColumn("neighbour_id", F.coalesce("neighbour_id", "id"))
        .join(
            core_points.withColumnRenamed("id", "neighbour_id"), "neighbour_id", "left"
        )
        .groupBy("id")
        .agg(F.min("district_id").alias("district_id"))
        .withColumn(
            "role", F.when(F.col("district_id").isNull(), "noise").otherwise("border")
        )
    )
    labelled_points = core_points.withColumn("role", F.lit("core")).unionByName(
        non_core_points
    )
    district_size = F.nullif(F.count("district_id"), F.lit(0))
    with_sizes = with_group_aggregates(
        labelled_points, ["district_id"], district_size=district_size
    )
    return with_sizes.select("id", "role", "district_id", "district_size")
