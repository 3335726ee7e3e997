"""Tests for nearest neighbours, radius counts and clustering against a full distance matrix."""

import numpy as np
import pandas as pd
import pytest

from taplake.operators.nearest import nearest_neighbours
from taplake.operators.proximity import cluster_within_radius, count_within_radius


def distance_matrix(points: pd.DataFrame) -> np.ndarray:
    lat, lon = (
        np.radians(points[axis].to_numpy()) for axis in ("latitude", "longitude")
    )
    unit_vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )
    chord_lengths = np.linalg.norm(unit_vectors[:, None] - unit_vectors[None], axis=2)
    return 2 * 6371 * np.arcsin(np.minimum(chord_lengths / 2, 1))


@pytest.fixture(scope="module")
def points():
    """Generate clusters of varied density, including polar, antimeridian and co-located points."""
    rng = np.random.default_rng(5)
    clusters = [
        (48, 11, 0.004, 400),
        (48.01, 11.02, 1e-5, 60),
        (48, 11, 0.05, 300),
        (-20, 60, 2, 100),
    ]
    clusters += [(-17, 180, 0.01, 150), (0, 0, 0.01, 50)]
    coords = [
        rng.normal((lat, lon), stddev, (count, 2))
        for lat, lon, stddev, count in clusters
    ]
    coords.append(
        np.column_stack([rng.uniform(89.98, 90, 60), rng.uniform(-180, 180, 60)])
    )
    coords.append(np.column_stack([np.full(6, 90.0), np.arange(6) * 50.0]))
    coords.append(np.column_stack([30 + np.arange(80) * 0.00449, np.full(80, 30.0)]))
    coords.append(np.repeat([[48.002, 11.001], [-17.0, 180.0]], 20, axis=0))
    latitude, longitude = np.vstack(coords).T
    longitude = np.where(longitude > 180, longitude - 360, longitude)
    longitude[-5:] = -180.0
    ids = [f"{index:04}" for index in rng.permutation(len(latitude))]
    points_pdf = pd.DataFrame({"id": ids, "latitude": latitude, "longitude": longitude})
    return points_pdf.sort_values("id", ignore_index=True)


def test_nearest_neighbours_are_exact(spark, points):
    distances = distance_matrix(points)
    np.fill_diagonal(distances, np.inf)
    actual = nearest_neighbours(spark.createDataFrame(points), k=3, max_km=50).collect()
    assert len(actual) == len(points)
    for row in actual:
        row_distances = distances[int(row.id)]
        expected = np.sort(row_distances[row_distances <= 50])[:3]
        assert [n.distance_km for n in row.neighbours] == pytest.approx(
            expected, abs=1e-8
        )
        neighbour_ids = [int(n.neighbour_id) for n in row.neighbours]
        assert row_distances[neighbour_ids] == pytest.approx(expected, abs=1e-8)
        colocated_ids = np.flatnonzero(row_distances < 1e-9)[:3]
        assert neighbour_ids[: len(colocated_ids)] == list(colocated_ids)


def test_radius_counts_are_exact_with_deep_cell_subdivision(spark, points):
    distances = distance_matrix(points)
    actual = count_within_radius(
        spark.createDataFrame(points), {"near": 0.5, "far": 2}, leaf_sites=24
    )
    actual = actual.toPandas().sort_values("id")
    assert list(actual["near"]) == list((distances <= 0.5).sum(axis=1) - 1)
    assert list(actual["far"]) == list((distances <= 2).sum(axis=1) - 1)


def test_clusters_match_connected_components(spark, points):
    adjacency = distance_matrix(points) <= 0.5
    labels = np.arange(len(points))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(points)).min(axis=1))
    ).any():
        labels = next_labels
    actual = cluster_within_radius(
        spark.createDataFrame(points), 0.5, leaf_sites=24
    ).toPandas()
    actual = actual.sort_values("id").groupby("component")["id"].transform("min")
    assert list(actual.astype(int)) == list(labels)
