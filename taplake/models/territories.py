"""Cluster points into compact territories using spherical k-means.

Most iterations run on a one-degree grid, which has about 65,000 cells regardless of the number
of points. The centroids are then refined on the full dataset, usually in one or two passes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.geo import AXES, unit_vector
from taplake.workspace import materialize

_SEED_CELL_DEGREES = 10
# Stop once updating the centroids would reduce the cost by less than this fraction.
_TOLERANCE = 0.002
_NEGLIGIBLE_COST = 1e-24
_MAP_PASSES = 200


def _to_unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


def _update_centroids(centroids: np.ndarray, vector_sums: np.ndarray) -> np.ndarray:
    """Normalize each cluster's vector sum into a centroid; a zero sum keeps the current one."""
    norms = np.linalg.norm(vector_sums, axis=1, keepdims=True)
    return np.divide(vector_sums, norms, out=centroids.copy(), where=norms > 0)


def _cluster_cells(centroids: np.ndarray, cell_sums: np.ndarray, k: int) -> np.ndarray:
    """Run k-means on grid cells, each represented by the sum of its points' vectors."""
    weights = np.linalg.norm(cell_sums, axis=1)
    while len(centroids) < min(k, len(cell_sums)):
        max_cost_cell = np.argmax(weights - np.max(cell_sums @ centroids.T, axis=1))
        centroids = np.vstack(
            [centroids, cell_sums[max_cost_cell] / weights[max_cost_cell]]
        )
    for _ in range(_MAP_PASSES):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, np.argmax(cell_sums @ centroids.T, axis=1), cell_sums)
        centroids, previous = _update_centroids(centroids, cluster_sums), centroids
        if np.array_equal(centroids, previous):
            break
    return centroids


def _init_centroids(points: DataFrame, k: int) -> list[np.ndarray]:
    """Return the centers of the ``k`` densest ten-degree cells, before and after grid k-means."""
    cells = np.array(
        points.groupBy(F.floor("latitude"), F.floor("longitude"))
        .agg(F.count("*"), *map(F.sum, AXES))
        .collect()
    )
    corners = cells[:, :2]
    counts = cells[:, 2]
    cell_sums = cells[:, 3:]
    regions, region_indices = np.unique(
        corners // _SEED_CELL_DEGREES, axis=0, return_inverse=True
    )
    top_regions = np.argsort(-np.bincount(region_indices, counts), kind="stable")[:k]
    seeds = _to_unit_vectors(*((regions[top_regions] + 0.5) * _SEED_CELL_DEGREES).T)
    return [seeds, _cluster_cells(seeds, cell_sums, k)]


def _find_nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the ``cost`` (squared chord distance) and index of a point's nearest centroid."""

    def build_candidate_sql(index: int, centroid: list[float]) -> str:
        squares = (
            f"({axis} - {value!r}D) * ({axis} - {value!r}D)"
            for axis, value in zip(AXES, centroid)
        )
        return f"named_struct('cost', {' + '.join(squares)}, 'territory', {index})"

    candidates = ", ".join(
        build_candidate_sql(*item) for item in enumerate(centroids.tolist())
    )
    return F.expr(f"array_min(array({candidates}))")


def _run_kmeans_step(
    points: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray | None:
    """Run one k-means iteration and return the updated centroids, or None on convergence."""
    cost = F.col("nearest.cost")
    assigned = points.withColumn("nearest", _find_nearest_centroid(centroids))
    cluster_stats = np.array(
        assigned.groupBy("nearest.territory")
        .agg(F.sum(cost), *map(F.sum, AXES))
        .collect()
    )
    active = centroids[cluster_stats[:, 0].astype(int)]
    total_cost = cluster_stats[:, 1].sum()
    vector_sums = cluster_stats[:, 2:]
    if len(active) < k:
        # Reseed from the farthest points. Each new cluster is guaranteed to contain its seed.
        candidates = assigned.filter(cost > 0).select(cost, *AXES).distinct()
        seeds = [
            row[1:]
            for row in candidates.orderBy(F.desc("cost"), *AXES).take(k - len(active))
        ]
        if seeds or len(active) < len(centroids):
            return np.vstack([active, *seeds])
        return None
    updated = _update_centroids(active, vector_sums)
    cost_reduction = np.sum(
        np.linalg.norm(vector_sums, axis=1) * np.sum((updated - active) ** 2, axis=1)
    )
    return (
        updated
        if cost_reduction > max(_TOLERANCE * total_cost, _NEGLIGIBLE_COST)
        else None
    )


def assign_territories(points: DataFrame, k: int = 20) -> DataFrame:
    """Assign each ``id`` to the nearest of ``k`` centroids, at most one per distinct point."""
    vector = unit_vector(F.col("latitude"), F.col("longitude"))
    points = materialize(points.withColumns(vector))
    centroids = _to_unit_vectors(np.zeros(1), np.zeros(1))
    if not points.isEmpty():
        seed_sets = _init_centroids(points, k)
        costs = points.agg(
            *(F.sum(_find_nearest_centroid(seeds)["cost"]) for seeds in seed_sets)
        ).first()
        centroids = seed_sets[int(np.argmin(costs))]
        while (updated := _run_kmeans_step(points, centroids, k)) is not None:
            centroids = updated

    x, y, z = centroids.T
    coordinates = {
        "centre_latitude": np.degrees(np.arctan2(z, np.hypot(x, y))),
        "centre_longitude": np.degrees(np.arctan2(y, x)),
    }
    assigned = points.select(
        "id", _find_nearest_centroid(centroids)["territory"].alias("territory")
    )
    return assigned.withColumns(
        {
            name: F.lit(values.tolist())[F.col("territory")]
            for name, values in coordinates.items()
        }
    )
