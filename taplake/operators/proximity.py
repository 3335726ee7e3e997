"""Exact fixed-radius neighbour counts and clustering without enumerating all nearby pairs.

Distinct sites are indexed in a grid of cubic cells, which are subdivided until none exceeds a
fixed number of sites. Cell pairs entirely inside or outside the radius are resolved from their
bounding boxes. Individual sites are compared only for leaf pairs that straddle the radius
boundary, so a dense area of n sites costs about n^1.5 comparisons instead of n^2.
"""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.geo import AXES, EARTH_RADIUS_KM, unit_vector
from taplake.operators.components import with_component
from taplake.operators.skew import null_safe_join
from taplake.workspace import materialize

MAX_LEAF_SITES = 256
_SPLIT_FACTOR = 4
# Positions are quantized to a nanometre, roughly the precision of a double at the Earth's radius.
# This guarantees that distinct sites are separated after a bounded number of splits.
_STEPS_PER_KM = 2.0**40


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def _with_cartesian_position(points: DataFrame) -> DataFrame:
    vector = unit_vector(F.col("latitude"), F.col("longitude"))
    steps = {
        axis: F.rint(vector[axis] * (EARTH_RADIUS_KM * _STEPS_PER_KM)) for axis in AXES
    }
    return points.select(
        "id", *((steps[axis] / _STEPS_PER_KM).alias(axis) for axis in AXES)
    )


def _grid_cell(position: Column, root_km: float, depth: int) -> Column:
    """Return the grid cell containing a position. Cells are ``root_km`` wide at depth 0."""
    indexes = (
        F.floor(position[a] / root_km * float(_SPLIT_FACTOR**depth)).alias(a)
        for a in AXES
    )
    return F.struct(F.lit(depth).alias("depth"), *indexes)


def _box(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def _bounding_box() -> Column:
    return _box(
        *(F.struct(*(agg(axis).alias(axis) for axis in AXES)) for agg in (F.min, F.max))
    )


def _in_radius(offsets: Iterable[Column]) -> Column:
    squared_length = reduce(operator.add, (offset * offset for offset in offsets))
    return squared_length <= F.col("radius") * F.col("radius")


def _sites_within_radius(a: Column, b: Column) -> Column:
    """Check whether the distance between two sites is within the radius."""
    return _in_radius(a[axis] - b[axis] for axis in AXES)


def _boxes_partly_within_radius(a: Column, b: Column) -> Column:
    """Check whether the minimum distance between two bounding boxes is within the radius."""
    return _in_radius(
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )


def _boxes_fully_within_radius(a: Column, b: Column) -> Column:
    """Check whether the maximum distance between two bounding boxes is within the radius."""
    return _in_radius(
        F.greatest(a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis])
        for axis in AXES
    )


@dataclass(frozen=True)
class _Grid:
    """A hierarchical grid index with cell summaries per depth (from 1) and each leaf's sites."""

    root_km: float
    depths: list[DataFrame]
    leaves: DataFrame

    @classmethod
    def build(cls, positions: DataFrame, root_km: float, leaf_sites: int) -> "_Grid":
        """Subdivide cells until none contains more than ``leaf_sites`` distinct positions."""
        sites = positions.groupBy(*AXES).agg(F.count("*").alias("weight"))
        sites = materialize(
            sites.withColumn("site_no", F.monotonically_increasing_id())
        )
        depths, leaf_assignments = [], []
        while True:
            cell_sites = sites.withColumn(
                "cube", _grid_cell(F.struct(*AXES), root_km, len(depths) + 1)
            )
            cells = cell_sites.groupBy("cube").agg(
                (F.count("*") > leaf_sites).alias("crowded"),
                F.sum("weight").alias("weight"),
                _bounding_box().alias("box"),
            )
            depths.append(materialize(cells))
            cells_to_split = depths[-1].filter("crowded").select("cube")
            if not cells_to_split.count():
                leaf_assignments.append(cell_sites)
                break
            leaf_assignments.append(
                null_safe_join(cell_sites, cells_to_split, ["cube"], "anti")
            )
            sites = materialize(
                null_safe_join(cell_sites, cells_to_split, ["cube"], "semi")
            )
        leaves = (
            reduce(DataFrame.unionByName, leaf_assignments)
            .groupBy("cube")
            .agg(
                _bounding_box().alias("box"),
                F.collect_list(F.struct("site_no", *AXES, "weight")).alias("sites"),
            )
        )
        return cls(root_km, depths, materialize(leaves))

    def near_cubes(self, radii: Sequence[float]) -> DataFrame:
        """For each ``leaf`` and ``radius``, return disjoint cells covering all sites in range.

        Each cell is either entirely within the radius of every point in the leaf (``whole``), or
        is itself a leaf.
        """
        leaf_box = F.col("leaf_box")
        box = F.col("box")
        radius = F.col("radius")
        frontier = self.leaves.select(
            F.col("cube").alias("leaf"),
            box.alias("leaf_box"),
            F.explode(F.lit(list(radii))).alias("radius"),
        )
        for axis in AXES:
            low = leaf_box["low"][axis] - radius
            high = leaf_box["high"][axis] + radius
            cell_range = F.sequence(
                F.floor(low / self.root_km), F.floor(high / self.root_km)
            )
            frontier = frontier.withColumn(axis, F.explode(cell_range))
        frontier = frontier.withColumn(
            "parent", F.struct(F.lit(0).alias("depth"), *AXES)
        )

        in_range = _boxes_partly_within_radius(leaf_box, box)
        fully_in_range = _boxes_fully_within_radius(leaf_box, box)
        needs_refinement = F.col("crowded") & ~F.col("whole")
        resolved_pairs = []
        for parent_depth, cells in enumerate(self.depths):
            children = cells.withColumn(
                "parent", _grid_cell(box["low"], self.root_km, parent_depth)
            )
            pairs = materialize(
                frontier.select("leaf", "leaf_box", "radius", "parent")
                .join(children, "parent")
                .filter(in_range)
                .withColumn("whole", fully_in_range)
                .drop("parent")
            )
            resolved_pairs.append(pairs.filter(~needs_refinement))
            frontier = pairs.filter(needs_refinement).withColumnRenamed(
                "cube", "parent"
            )
        return reduce(DataFrame.unionByName, resolved_pairs)

    def with_sites(self, pairs: DataFrame) -> DataFrame:
        """Join each leaf pair to the sites of both leaves, as ``leaf_sites`` and ``sites``."""
        sites = self.leaves.select("cube", "sites")
        # Pairs are small but compute-heavy, so size-based partitioning would create too few tasks.
        num_partitions = int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            pairs.repartition(num_partitions, "leaf")
            .join(sites.toDF("leaf", "leaf_sites"), "leaf")
            .join(sites, "cube")
        )


def _count_leaf_neighbours(pairs: DataFrame) -> DataFrame:
    """Per site and radius, sum the weights of in-range sites in the paired leaves as ``found``."""
    site_box = _box(F.col("site"), F.col("site"))
    box = F.col("box")
    # A leaf entirely within a site's radius is not exploded; a single row carries its total weight.
    sites_to_compare = F.when(
        ~_boxes_fully_within_radius(site_box, box), F.col("sites")
    )
    in_range = _in_radius(F.col(f"own_{axis}") - F.col(axis) for axis in AXES)
    return (
        pairs.withColumn("site", F.explode("leaf_sites"))
        .filter(_boxes_partly_within_radius(site_box, box))
        .select(
            "radius",
            *(F.col("site")[name].alias(f"own_{name}") for name in ("site_no", *AXES)),
            F.col("weight").alias("leaf_weight"),
            sites_to_compare.alias("opened"),
        )
        .select("*", F.inline_outer("opened"))
        .filter(F.coalesce(in_range, F.lit(True)))
        .groupBy(F.col("own_site_no").alias("site_no"), "radius")
        .agg(F.sum(F.coalesce("weight", "leaf_weight")).alias("found"))
    )


def count_within_radius(
    points: DataFrame, radii_km: Mapping[str, float], leaf_sites: int = MAX_LEAF_SITES
) -> DataFrame:
    """For each ``id``, count the other ids within each radius, one column per ``radii_km`` key.

    ``points`` has one row per ``id`` with a valid ``latitude`` and ``longitude``.
    """
    radii = {name: chord_km(km) for name, km in radii_km.items()}
    positions = materialize(_with_cartesian_position(points))
    grid = _Grid.build(positions, 2 * max(radii.values()), leaf_sites)
    cell_pairs = grid.near_cubes(sorted(set(radii.values())))
    sites = grid.leaves.select(F.col("cube").alias("leaf"), F.inline("sites"))

    site_counts = _count_leaf_neighbours(
        grid.with_sites(cell_pairs.filter(~F.col("whole")))
    )
    box_counts = (
        cell_pairs.filter("whole")
        .groupBy("leaf", "radius")
        .agg(F.sum("weight").alias("found"))
    )
    count_exprs = [
        (F.sum(F.when(F.col("radius") == radius, F.col("found"))) - 1).alias(name)
        for name, radius in radii.items()
    ]
    site_totals = (
        site_counts.unionByName(
            box_counts.join(sites, "leaf").select(site_counts.columns)
        )
        .groupBy("site_no")
        .agg(*count_exprs)
        .join(sites, "site_no")
    )
    return null_safe_join(positions, site_totals.select(*AXES, *radii), AXES).select(
        "id", *radii
    )


def cluster_within_radius(
    points: DataFrame, radius_km: float, leaf_sites: int = MAX_LEAF_SITES
) -> DataFrame:
    """Assign the same ``component`` to all ids connected by hops of at most ``radius_km``.

    The grid is sized so that the diagonal of its largest cells equals the radius, so all points in
    a cell are connected. Those cells, not the points, are the nodes of the graph, and one pair of
    sites within the radius is enough to add an edge between two cells.
    """
    radius = chord_km(radius_km)
    positions = materialize(_with_cartesian_position(points))
    grid = _Grid.build(positions, _SPLIT_FACTOR * radius / math.sqrt(3), leaf_sites)

    def get_node_id(position: Column) -> Column:
        return F.concat_ws(
            ",", *(_grid_cell(position, grid.root_km, 1)[axis] for axis in AXES)
        )

    def has_site_in_range(site: Column) -> Column:
        box_in_range = _boxes_partly_within_radius(_box(site, site), F.col("box"))
        return box_in_range & F.exists(
            "sites", lambda other: _sites_within_radius(site, other)
        )

    cell_pairs = (
        grid.near_cubes([radius])
        .withColumns(
            {
                "source": get_node_id(F.col("leaf_box.low")),
                "target": get_node_id(F.col("box.low")),
            }
        )
        .filter(F.col("source") < F.col("target"))
    )
    box_edges = cell_pairs.filter("whole").select("source", "target").distinct()
    unresolved_pairs = cell_pairs.filter(~F.col("whole")).join(
        box_edges, ["source", "target"], "anti"
    )
    site_edges = grid.with_sites(unresolved_pairs).filter(
        F.exists("leaf_sites", has_site_in_range)
    )
    edges = box_edges.unionByName(site_edges.select("source", "target").distinct())
    nodes = positions.select("id", get_node_id(F.struct(*AXES)).alias("cube"))
    return with_component(nodes, "cube", edges).drop("cube")
