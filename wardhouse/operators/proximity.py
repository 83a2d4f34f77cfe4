"""Spatiotemporal clustering: points are linked if they are within both a distance and a time threshold.

Comparing all nearby points would be quadratic in dense areas. Instead, as in grid-based DBSCAN (Gan and
Tao, 2015), space and time are divided into cells small enough that all points in a cell are linked. Whether two
neighbouring cells are linked is then determined exactly, running the cheapest check first:

1. If their bounding boxes or time ranges are too far apart, they are not linked.
2. If the last point of the earlier cell is within range of the first point of the other, they are linked.
3. If they contain few spots (distinct positions per kind and time slot), the spots are compared pairwise.
4. Otherwise both cells are subdivided and the checks are repeated on the subcells.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.geo import EARTH_RADIUS_METRES, unit_vector
from wardhouse.functions.times import floor_div
from wardhouse.operators.components import connected_components
from wardhouse.operators.joins import join_group_values, hint_shuffle_join
from wardhouse.sources.scratch import checkpoint

# Maximum number of pairwise spot comparisons between two cells. Larger pairs are subdivided instead.
MOST_COMPARISONS = 1024

_AXES = ("x", "y", "z")

# Positions are integers, scaled so that a cell's side is 2 ** 36 and the link distance slightly exceeds its
# diagonal. At 100 metres one unit is under a nanometre, the precision of the coordinates themselves.
_CELL_BITS = 36
_REACH = 7 << (_CELL_BITS - 2)

# Neighbour lookups use blocks of 16 cells per axis. A dense cell is split into 4 subcells per axis.
_BLOCK_BITS = _CELL_BITS + 4
_SPLIT_BITS = 2


def cluster_points(points: DataFrame, max_metres: float, max_micros: int) -> DataFrame:
    """Cluster points of the same `kind` that are transitively linked within `max_metres` and `max_micros`.

    `points` has a unique `key`, plus `kind`, `latitude`, `longitude` and `time` in microseconds. Returns each
    `key` with its `cluster` id (the smallest key in the cluster) and the cluster's `size` and `start` time.
    """
    radius = _REACH / (2 * math.sin(max_metres / EARTH_RADIUS_METRES / 2))
    position = [
        F.floor(value * radius).alias(axis) for axis, value in unit_vector().items()
    ]
    grid_points = points.select(
        "key",
        "kind",
        "time",
        floor_div(F.col("time"), max_micros).alias("slot"),
        *position,
    )
    spots = checkpoint(
        grid_points.groupBy("kind", "slot", *_AXES).agg(
            F.min("key").alias("key"),
            F.count("*").alias("points"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )
    cells = checkpoint(_aggregate_cells(spots, _CELL_BITS))
    components = connected_components(_build_cell_edges(cells, spots, max_micros))

    cell_clusters = checkpoint(
        cells.join(
            hint_shuffle_join(components), F.col("key") == F.col("node"), "left"
        ).select(
            "cell",
            "points",
            F.col("first.time").alias("start"),
            F.coalesce("component", "key").alias("cluster"),
        )
    )
    cluster_stats = cell_clusters.groupBy("cluster").agg(
        F.sum("points").alias("size"), F.min("start").alias("start")
    )
    cells_with_stats = join_group_values(
        cell_clusters.drop("start"), checkpoint(cluster_stats), "cluster", "size"
    )
    point_cells = grid_points.select("key", _cell_key(_CELL_BITS).alias("cell"))
    clustered = join_group_values(
        point_cells, checkpoint(cells_with_stats), "cell", "points"
    )
    return clustered.select("key", "cluster", "size", "start")


def _cell_key(bits: int) -> Column:
    return F.struct(
        "kind", "slot", *(F.shiftright(axis, bits).alias(axis) for axis in _AXES)
    )


def _aggregate_cells(spots: DataFrame, bits: int) -> DataFrame:
    """Aggregate spots into cells, each with its counts, bounding box, and earliest and latest point."""
    return spots.groupBy(_cell_key(bits).alias("cell")).agg(
        F.min("key").alias("key"),
        F.sum("points").alias("points"),
        F.count("*").alias("spots"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(F.struct(F.col("first").alias("time"), *_AXES)).alias("first"),
        F.max(F.struct(F.col("last").alias("time"), *_AXES)).alias("last"),
    )


def _within_link_distance(
    low: str, high: str, other_low: str, other_high: str
) -> Column:
    """Check whether two bounding boxes are within the link distance. For a point, pass it as both corners."""

    def axis_distance(axis: str) -> Column:
        gap_above = F.col(f"{low}.{axis}") - F.col(f"{other_high}.{axis}")
        gap_below = F.col(f"{other_low}.{axis}") - F.col(f"{high}.{axis}")
        return F.greatest(gap_above, gap_below, F.lit(0)).cast("double")

    return sum(F.pow(axis_distance(axis), 2) for axis in _AXES) <= float(_REACH) ** 2


def _pair_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell `a` with its neighbouring cells `b` in the same and the next time slot.

    The join key is a block with a bounded number of cells, so the join cannot become skewed or quadratic.
    """
    cell_struct = F.struct(*cells.columns)
    query_cells = cells.select(
        cell_struct.alias("a"),
        "cell.kind",
        F.explode(F.array("cell.slot", F.col("cell.slot") + 1)).alias("slot"),
    )
    for axis in _AXES:
        min_block = F.shiftright(F.col(f"a.low.{axis}") - _REACH, _BLOCK_BITS)
        max_block = F.shiftright(F.col(f"a.high.{axis}") + _REACH, _BLOCK_BITS)
        query_cells = query_cells.withColumn(
            axis, F.explode(F.sequence(min_block, max_block))
        )
    block_position = [
        F.shiftright(f"low.{axis}", _BLOCK_BITS).alias(axis) for axis in _AXES
    ]
    cells_by_block = cells.select(
        cell_struct.alias("b"), "cell.kind", "cell.slot", *block_position
    )
    is_canonical_pair = (F.col("a.cell.slot") < F.col("b.cell.slot")) | (
        F.col("a.key") < F.col("b.key")
    )
    return (
        query_cells.join(hint_shuffle_join(cells_by_block), ["kind", "slot", *_AXES])
        .filter(is_canonical_pair)
        .select(
            F.col("a.key").alias("src"),
            F.col("b.key").alias("dst"),
            F.col("a.cell").alias("place"),
            "a",
            "b",
        )
    )


def _build_cell_edges(cells: DataFrame, spots: DataFrame, max_micros: int) -> DataFrame:
    """Return an edge for every pair of linked cells."""
    edge_columns = ["src", "dst", "place"]
    within_time_limit = F.col("b.first.time") - F.col("a.last.time") <= max_micros
    is_candidate = within_time_limit & _within_link_distance(
        "a.low", "a.high", "b.low", "b.high"
    )
    pair_status = (
        F.when(
            _within_link_distance("a.last", "a.last", "b.first", "b.first"), "linked"
        )
        .when(
            F.col("a.spots").cast("double") * F.col("b.spots") <= MOST_COMPARISONS,
            "sparse",
        )
        .otherwise("crowded")
    )
    edges = []
    pairs = _pair_neighbour_cells(cells)
    # At zero bits each cell is a single spot, so no dense pairs can remain after the last iteration.
    for bits in range(_CELL_BITS, -1, -_SPLIT_BITS):
        pairs = checkpoint(
            pairs.filter(is_candidate).withColumn("verdict", pair_status)
        )
        linked = pairs.filter(F.col("verdict") == "linked").select(*edge_columns)
        edges.append(linked)
        unresolved = pairs.filter(F.col("verdict") != "linked")
        if bits < _CELL_BITS:
            unresolved = checkpoint(
                unresolved.join(linked.distinct(), ["src", "dst"], "left_anti")
            )
        remaining_statuses = {
            row.verdict for row in unresolved.select("verdict").distinct().collect()
        }
        if "sparse" in remaining_statuses:
            edges.append(
                _filter_linked_pairs(
                    unresolved.filter(F.col("verdict") == "sparse"),
                    spots,
                    bits,
                    max_micros,
                ).select(*edge_columns)
            )
        if "crowded" not in remaining_statuses:
            break
        dense_pairs = unresolved.filter(F.col("verdict") == "crowded")
        cells_to_split = dense_pairs.select(
            F.explode(F.array("a.cell", "b.cell")).alias("involved")
        ).distinct()
        spots = checkpoint(
            spots.join(
                hint_shuffle_join(cells_to_split),
                _cell_key(bits) == F.col("involved"),
                "left_semi",
            )
        )
        pairs = _subdivide_cell_pairs(
            dense_pairs, checkpoint(_aggregate_cells(spots, bits - _SPLIT_BITS))
        )
    return reduce(DataFrame.unionByName, edges)


def _filter_linked_pairs(
    pairs: DataFrame, spots: DataFrame, bits: int, max_micros: int
) -> DataFrame:
    """Compare the spots of each cell pair and return one row per linked pair of spots."""

    def alias_spots(name: str) -> DataFrame:
        return hint_shuffle_join(
            spots.select(
                F.struct(_cell_key(bits).alias("cell"), "first", "last", *_AXES).alias(
                    name
                )
            )
        )

    return (
        pairs.join(alias_spots("p"), F.col("a.cell") == F.col("p.cell"))
        .filter(_within_link_distance("p", "p", "b.low", "b.high"))
        .join(alias_spots("q"), F.col("b.cell") == F.col("q.cell"))
        .filter(
            _within_link_distance("p", "p", "q", "q")
            & (F.col("q.first") - F.col("p.last") <= max_micros)
        )
    )


def _subdivide_cell_pairs(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Expand each cell pair into all pairs of its subcells in `parts`. The number of subcells per cell is bounded."""
    parent_position = [
        F.shiftright(f"cell.{axis}", _SPLIT_BITS).alias(axis) for axis in _AXES
    ]
    parent_key = F.struct("cell.kind", "cell.slot", *parent_position)
    expanded = pairs.select(
        "src",
        "dst",
        "place",
        F.col("a.cell").alias("a_parent"),
        F.col("b.cell").alias("b_parent"),
    )
    for side in ("a", "b"):
        cell_struct = F.struct(*parts.columns).alias(side)
        expanded = expanded.join(
            hint_shuffle_join(
                parts.select(cell_struct, parent_key.alias(f"{side}_parent"))
            ),
            f"{side}_parent",
        )
    return expanded.select("src", "dst", "place", "a", "b")
