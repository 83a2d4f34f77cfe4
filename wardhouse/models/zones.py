"""Cluster open requests into compact service zones with k-means, treating degrees as planar coordinates.

K-means is sensitive to initialization, and every iteration over all locations is a Spark job. Multiple initializations
are therefore tried on a fixed-size summary grid, and only the best is refined on the full data. If the result does not
beat a baseline of equal-count quantile cells, that baseline is refined instead, so the result is never worse than it.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.geo import COORDINATE_COLUMNS
from wardhouse.functions.times import floor_div
from wardhouse.operators.running import preceding_count, with_running_aggregates
from wardhouse.reports.places import filter_valid_coordinates
from wardhouse.schemas import KEY_COLUMN
from wardhouse.session import create_empty_df
from wardhouse.sources.scratch import checkpoint

# Convergence criteria: every centroid is within TOLERANCE degrees of its cluster mean, and another update would
# reduce the total squared distance by a fraction of at most MIN_IMPROVEMENT.
TOLERANCE = 0.0005
MIN_IMPROVEMENT = 0.001

_RANDOM_STARTS = 15
_SUMMARY_ITERATIONS = 50
_ROUNDING = 1e-6

# The grid is fine near the median location and coarse in the tails. These two limit it to 245 cells per axis.
_GRID_RESOLUTION = 16
_MAX_RANGE = 1000


def assign_service_zones(fact: DataFrame, num_zones: int = 12) -> DataFrame:
    """Return the nearest zone's number and centroid for each open request with valid coordinates. No zone is empty."""
    requests = filter_valid_coordinates(fact).filter(F.col("closed_at").isNull())
    locations = checkpoint(
        requests.groupBy(*COORDINATE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    if locations.isEmpty():
        schema = f"{KEY_COLUMN} string, zone_number bigint, centre_latitude double, centre_longitude double"
        return create_empty_df(fact.sparkSession, schema)

    centroids, cost = _refine_centroids(
        locations,
        _select_initial_centroids(*_aggregate_to_grid(locations), num_zones),
        num_zones,
    )
    baseline_centroids, baseline_cost = _quantile_centroids(requests, num_zones)
    if cost > baseline_cost * (1 - _ROUNDING):
        centroids, _ = _refine_centroids(locations, baseline_centroids, num_zones)
    zone = F.col("zone")
    return _with_nearest_centroid(requests, centroids).select(
        KEY_COLUMN,
        (zone + 1).cast("long").alias("zone_number"),
        *(
            F.lit(centroids[:, axis].tolist())[zone].alias(f"centre_{name}")
            for axis, name in enumerate(COORDINATE_COLUMNS)
        ),
    )


def _with_nearest_centroid(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add `zone`, the zero-based index of the nearest centroid, and the squared `distance` to it."""
    distances_sql = ", ".join(
        f"pow(latitude - ({y!r}D), 2) + pow(longitude - ({x!r}D), 2)"
        for y, x in centroids.tolist()
    )
    distances_df = df.withColumn("distances", F.expr(f"array({distances_sql})"))
    distances_df = distances_df.withColumn("distance", F.array_min("distances"))
    return distances_df.withColumn(
        "zone", (F.array_position("distances", F.col("distance")) - 1).cast("int")
    )


def _weighted_means() -> list[Column]:
    return [
        F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
        for name in COORDINATE_COLUMNS
    ]


def _refine_centroids(
    locations: DataFrame, centroids: np.ndarray, num_zones: int
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm on all locations and return the centroids and their cost (total squared distance).

    While there are too few clusters, the location farthest from its centroid seeds a new one. The cost never increases.
    """
    aggregations = [
        F.array(*_weighted_means()).alias("mean"),
        F.count("*").alias("spots"),
        F.sum("weight").alias("requests"),
        F.sum(F.col("weight") * F.col("distance")).alias("cost"),
        F.max(F.struct("distance", *COORDINATE_COLUMNS)).alias("worst"),
    ]
    while True:
        clusters = sorted(
            _with_nearest_centroid(locations, centroids)
            .groupBy("zone")
            .agg(*aggregations)
            .collect()
        )
        centroids = centroids[[row.zone for row in clusters]]
        means = np.array([row.mean for row in clusters])
        seed_candidates = [
            row.worst for row in clusters if row.spots > 1 and row.worst.distance > 0
        ]
        shifts = np.linalg.norm(means - centroids, axis=1).round(12)
        improvement = shifts**2 @ [row.requests for row in clusters]
        cost = sum(row.cost for row in clusters)
        if len(clusters) < num_zones and seed_candidates:
            centroids = np.vstack([centroids, max(seed_candidates)[1:]])
        elif shifts.max() > TOLERANCE or improvement > MIN_IMPROVEMENT * cost:
            centroids = means
        else:
            return centroids, cost


def _quantile_centroids(
    requests: DataFrame, num_zones: int
) -> tuple[np.ndarray, float]:
    """Bin requests into equal-count cells by latitude, then longitude. Return the cell centroids and their total cost."""
    lon_bins = max(
        divisor
        for divisor in range(1, math.isqrt(num_zones) + 1)
        if num_zones % divisor == 0
    )
    cells = requests.select(KEY_COLUMN, *COORDINATE_COLUMNS, F.lit(0).alias("cell"))
    sizes = [cells.count()]
    for axis, num_bins in zip(
        COORDINATE_COLUMNS, (num_zones // lon_bins, lon_bins), strict=True
    ):
        ranked = with_running_aggregates(
            checkpoint(cells), ["cell"], [axis, KEY_COLUMN], rank=preceding_count()
        )
        size = F.lit(sizes)[F.col("cell")]
        # Remainder rows go to the first bins.
        offsets = [
            i * floor_div(size, num_bins) + F.least(size % num_bins, F.lit(i))
            for i in range(1, num_bins)
        ]
        bin_index = sum((F.col("rank") >= offset).cast("int") for offset in offsets)
        cells = ranked.select(
            KEY_COLUMN,
            *COORDINATE_COLUMNS,
            (F.col("cell") * num_bins + bin_index).alias("cell"),
        )
        sizes = [
            parent_size // num_bins + (i < parent_size % num_bins)
            for parent_size in sizes
            for i in range(num_bins)
        ]
    cell_cost = F.count("*") * sum(map(F.var_pop, COORDINATE_COLUMNS))
    cell_stats = np.array(
        sorted(
            cells.groupBy("cell")
            .agg(*map(F.avg, COORDINATE_COLUMNS), cell_cost)
            .collect()
        )
    )
    return cell_stats[:, 1:3], cell_stats[:, 3].sum()


def _aggregate_to_grid(locations: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean position and request count of each grid cell."""
    grid_keys = []
    for name, (minimum, q1, median, q3, maximum) in zip(
        COORDINATE_COLUMNS,
        locations.approxQuantile(
            list(COORDINATE_COLUMNS), [0.0, 0.25, 0.5, 0.75, 1.0], 0.001
        ),
        strict=True,
    ):
        scale = max(q3 - q1, (maximum - minimum) / _MAX_RANGE) or 1.0
        grid_keys.append(
            F.floor(F.asinh((F.col(name) - median) / scale) * _GRID_RESOLUTION)
        )
    cell_stats = np.array(
        sorted(
            locations.groupBy(*grid_keys)
            .agg(*_weighted_means(), F.sum("weight"))
            .collect()
        )
    )
    return cell_stats[:, 2:4], cell_stats[:, 4]


def _select_initial_centroids(
    points: np.ndarray, weights: np.ndarray, num_zones: int
) -> np.ndarray:
    """Run k-means on the summary grid from several random initializations and return the lowest-cost centroids."""
    if len(points) <= num_zones:
        return points
    rng = np.random.default_rng(0)
    initializations = [
        _init_kmeans_plus_plus(points, weights, num_zones, rng)
        for _ in range(_RANDOM_STARTS)
    ]
    candidates = (_settle(points, weights, centroids) for centroids in initializations)
    return min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points[:, [0]] - centroids[:, 0]) ** 2 + (
        points[:, [1]] - centroids[:, 1]
    ) ** 2


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_zones: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed centroids with k-means++ (Arthur and Vassilvitskii, 2007), favouring points far from those already chosen."""
    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < num_zones and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[seed_indices]
        ).min(axis=1)
    return points[seed_indices]


def _settle(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(_SUMMARY_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(assignments, weights)
        weighted_sums = np.column_stack(
            [np.bincount(assignments, weights * points[:, axis]) for axis in (0, 1)]
        )
        previous_centroids = centroids
        centroids = weighted_sums[sizes > 0] / sizes[sizes > 0, None]
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids
