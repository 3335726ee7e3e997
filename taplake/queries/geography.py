"""Geospatial queries on brewery locations."""

from pyspark.sql import DataFrame, SparkSession

from taplake.queries import sql_parts as sql
from taplake.reports import geography
from taplake.sources.tables import silver_listings


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per grid cell at three resolutions, with each cell's most common type."""
    return geography.compute_grid_density(silver_listings(spark, data_dir))


GEO_GRID_DENSITY_SQL = f"""
SELECT cells_per_degree, cell_x, cell_y, sum(n)::BIGINT AS brewery_count,
       first(brewery_type ORDER BY n DESC, brewery_type) AS top_type
FROM (SELECT cells_per_degree, floor(longitude * cells_per_degree)::INTEGER AS cell_x,
             floor(latitude * cells_per_degree)::INTEGER AS cell_y, brewery_type, count(*) AS n
      FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree
            FROM silver_listings WHERE {sql.VALID_POINT})
      GROUP BY ALL)
GROUP BY ALL
"""

_WITH_CITY_CENTRES = f"""
WITH points AS (
    SELECT DISTINCT id, country, state, city, latitude, longitude
    FROM silver_listings WHERE id <> '' AND city <> '' AND {sql.VALID_POINT}
), centres AS (
    SELECT [country, state, city] AS place,
           list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS latitude,
           list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS longitude
    FROM points GROUP BY place HAVING count(*) >= 5
)"""
_IN_CITY = "[p.country, p.state, p.city] IS NOT DISTINCT FROM c.place"


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings more than 100 km from their city's median coordinates."""
    return geography.find_outliers(silver_listings(spark, data_dir))


COORDINATE_OUTLIERS_SQL = f"""{_WITH_CITY_CENTRES}
SELECT p.*, {sql.distance("p", "c")} AS distance_km
FROM points p JOIN centres c ON {_IN_CITY} WHERE distance_km > 100
"""


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a latitude/longitude swap or sign flip that places an outlier near its city."""
    return geography.suggest_outlier_repairs(silver_listings(spark, data_dir))


COORDINATE_REPAIRS_SQL = f"""{_WITH_CITY_CENTRES}
SELECT p.* EXCLUDE (fix), {sql.distance("fix", "c")} AS distance_km, fix.repair,
       fix.latitude AS repaired_latitude, fix.longitude AS repaired_longitude
FROM (SELECT *, unnest([
          {{repair: 'swap', latitude: longitude, longitude: latitude}},
          {{repair: 'negate_latitude', latitude: -latitude, longitude: longitude}},
          {{repair: 'negate_longitude', latitude: latitude, longitude: -longitude}},
          {{repair: 'negate_both', latitude: -latitude, longitude: -longitude}}]) AS fix
      FROM points) p
JOIN centres c ON {_IN_CITY}
WHERE {sql.distance("p", "c")} > 100 AND abs(fix.latitude) <= 90 AND distance_km <= 100
QUALIFY row_number() OVER (
    PARTITION BY id, place, p.latitude, p.longitude ORDER BY distance_km, fix.repair) = 1
"""


def nearest_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's three nearest neighbours within 50 km."""
    return geography.nearest(silver_listings(spark, data_dir))


NEAREST_BREWERIES_SQL = f"""
WITH points AS {sql.POINTS}
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbour_id))::INTEGER
           AS neighbour_rank, neighbour_id, distance_km
FROM {sql.neighbours(50)} QUALIFY neighbour_rank <= 3
"""


def breweries_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other breweries within 500 m and 2 km of each listing."""
    return geography.count_nearby_listings(silver_listings(spark, data_dir))


BREWERIES_WITHIN_RADIUS_SQL = f"""
WITH points AS {sql.POINTS}
SELECT id, count(*) FILTER (distance_km <= 0.5) AS within_500m, count(distance_km) AS within_2km
FROM points LEFT JOIN {sql.neighbours(2)} USING (id) GROUP BY id
"""


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into walkable districts with DBSCAN, ignoring city boundaries."""
    return geography.cluster_districts(silver_listings(spark, data_dir))


BREWERY_DISTRICTS_SQL = f"""
WITH RECURSIVE points AS {sql.POINTS}, pairs AS MATERIALIZED {sql.neighbours(0.5)},
cores AS (
    SELECT id FROM pairs GROUP BY id HAVING count(*) >= 3
), steps AS (
    FROM pairs WHERE id IN (FROM cores) AND neighbour_id IN (FROM cores)
), reached (id, origin) AS (
    SELECT id, id FROM cores
    UNION
    SELECT neighbour_id, origin FROM reached JOIN steps USING (id) WHERE origin < neighbour_id
), districts AS (
    SELECT id, min(origin) AS district_id FROM reached GROUP BY id
), roles AS (
    SELECT id, 'core' AS role, district_id FROM districts
    UNION ALL
    SELECT neighbour_id, 'border', min(district_id) FROM pairs JOIN districts USING (id)
    WHERE neighbour_id NOT IN (FROM cores) GROUP BY neighbour_id
)
SELECT id, coalesce(role, 'noise') AS role, district_id,
       nullif(count(district_id) OVER (PARTITION BY district_id), 0) AS district_size
FROM points LEFT JOIN roles USING (id)
"""
