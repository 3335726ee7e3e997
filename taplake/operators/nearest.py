"""Exact geospatial k-nearest-neighbour search, using a few dozen candidates per point.

Each site (distinct coordinate pair) first gets an upper bound on its search radius from adjacent
points on a Z-order curve. It then searches the grid level whose cell size matches that radius:
metres in dense areas, kilometres in sparse ones. A dense cell is searched at a coarse level only
by the few isolated sites around it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    unit_vector,
    z_order,
)
from taplake.operators.skew import null_safe_join, top_k
from taplake.workspace import materialize

_SITE_COLUMNS = ("latitude", "longitude")
_LEVEL_FACTOR = 2.0
# Covers the floating-point error between a distance and the positions it was computed from.
_EPSILON_KM = 1e-8


def _canonicalize_coordinates(points: DataFrame) -> DataFrame:
    """Normalize longitude to 0 at the poles and to 180 on the antimeridian."""
    latitude, longitude = map(F.col, _SITE_COLUMNS)
    canonical_lon = (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    return points.select("id", latitude, canonical_lon.alias("longitude"))


def _with_cartesian_coordinates(sites: DataFrame) -> DataFrame:
    vector = unit_vector(*map(F.col, _SITE_COLUMNS))
    return sites.withColumns({axis: vector[axis] * EARTH_RADIUS_KM for axis in AXES})


def _grid_cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(F.lit(_LEVEL_FACTOR), "level"))


def _with_search_radius(points: DataFrame, k: int, max_km: float) -> DataFrame:
    """Add the search radius ``reach`` and its grid ``level``.

    The radius covers at least ``k`` other points unless it is capped at ``max_km``.
    """
    # Partitions only need to fit in a task: any k points give a valid upper bound.
    partitioned = (
        points.withColumn("z_order", z_order(*map(F.col, _SITE_COLUMNS)))
        .repartitionByRange("z_order", *_SITE_COLUMNS)
        .withColumn("stretch", F.spark_partition_id())
    )
    window = Window.partitionBy("stretch").orderBy("z_order", *_SITE_COLUMNS)
    distances = [
        distance_km(
            *map(F.col, _SITE_COLUMNS),
            *(F.lag(name, offset).over(window) for name in _SITE_COLUMNS),
        )
        for offset in range(-k, k + 1)
        if offset
    ]
    radius = F.sort_array(F.array(*(F.least(d, F.lit(max_km)) for d in distances)))[
        k - 1
    ]
    level = F.ceil(F.log(_LEVEL_FACTOR, 2 * (F.col("reach") + _EPSILON_KM))).cast("int")
    return partitioned.select("id", *_SITE_COLUMNS, radius.alias("reach")).withColumn(
        "level", level
    )


def _search_cells(candidates: DataFrame) -> DataFrame:
    """Explode each site into the one to eight grid cells that cover its search radius."""
    sites = candidates.groupBy(*_SITE_COLUMNS).agg(
        *(F.min(c).alias(c) for c in ("reach", "level"))
    )
    sites = _with_cartesian_coordinates(sites)
    margin = F.col("reach") + _EPSILON_KM
    for axis in AXES:
        cell_range = F.sequence(
            _grid_cell_index(F.col(axis) - margin),
            _grid_cell_index(F.col(axis) + margin),
        )
        sites = sites.withColumn(axis, F.explode(cell_range))
    return sites.select(
        *_SITE_COLUMNS, "reach", F.xxhash64("level", *AXES).alias("cell")
    )


def _occupied_cells(candidates: DataFrame) -> DataFrame:
    """Return each point's cell at every grid level in use (fewer than 25 levels)."""
    levels = candidates.agg(F.collect_set("level")).first()[0]
    points_by_level = _with_cartesian_coordinates(candidates).withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    )
    return points_by_level.select(
        F.col("id").alias("neighbour_id"),
        *(F.col(name).alias(f"neighbour_{name}") for name in _SITE_COLUMNS),
        F.xxhash64("level", *(_grid_cell_index(F.col(axis)) for axis in AXES)).alias(
            "cell"
        ),
    )


def nearest_neighbours(points: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return each id's ``k`` nearest ``neighbours`` within ``max_km``, excluding the id itself.

    ``points`` has one row per ``id`` with a valid ``latitude`` and ``longitude``. Neighbours are
    structs of ``distance_km`` and ``neighbour_id``, sorted by distance; ties go to the lowest id.
    """
    points = materialize(_canonicalize_coordinates(points))
    # Of the ids that share a site, only the lowest k + 1 can be a nearest neighbour of any point.
    candidates = materialize(
        _with_search_radius(top_k(points, _SITE_COLUMNS, ["id"], k + 1), k, max_km)
    )

    distance = distance_km(
        *map(F.col, (*_SITE_COLUMNS, "neighbour_latitude", "neighbour_longitude"))
    )
    pairs_in_radius = (
        _occupied_cells(candidates)
        .join(_search_cells(candidates), "cell")
        .withColumn("distance_km", distance)
        .filter(F.col("distance_km") <= F.col("reach"))
    )
    sort_columns = ["distance_km", "neighbour_id"]
    site_neighbours = (
        top_k(pairs_in_radius, _SITE_COLUMNS, sort_columns, k + 1)
        .groupBy(*_SITE_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("neighbours"))
    )
    without_self = F.filter(
        "neighbours", lambda neighbour: neighbour["neighbour_id"] != F.col("id")
    )
    return null_safe_join(points, site_neighbours, _SITE_COLUMNS).withColumn(
        "neighbours", F.slice(without_self, 1, k)
    )
