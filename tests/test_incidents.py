"""Tests for incident clustering against a brute-force pairwise reference implementation."""

from collections import Counter

import numpy as np
import pytest

from tests.rows import values
from wardhouse.functions.geo import EARTH_RADIUS_METRES
from wardhouse.functions.times import MICROS_PER_HOUR
from wardhouse.operators import joins, proximity
from wardhouse.session import create_local_df

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_METRES)


def brute_force_clusters(points):
    keys, kinds, latitude, longitude, time = map(np.array, zip(*points, strict=True))
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    haversine = np.sin((lat_rad - lat_rad[:, None]) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat_rad), np.cos(lat_rad))
        * np.sin((lon_rad - lon_rad[:, None]) / 2) ** 2
    )
    within_radius = (
        2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine.clip(max=1))) <= 100
    )
    adjacency = (
        within_radius
        & (kinds == kinds[:, None])
        & (abs(time - time[:, None]) <= MICROS_PER_HOUR)
    )

    labels = np.arange(len(points))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(points)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    cluster_masks = [labels == label for label in labels]
    return sorted(
        (key, min(keys[mask]), mask.sum(), time[mask].min())
        for key, mask in zip(keys, cluster_masks, strict=True)
    )


def check_clusters(spark, positions):
    points = [
        (f"r{n}", kind, float(lat), float(lon), int(time))
        for n, (kind, lat, lon, time) in enumerate(positions)
    ]
    points_df = create_local_df(
        spark,
        points,
        "key string, kind string, latitude double, longitude double, time bigint",
    )
    actual = values(
        proximity.cluster_points(points_df, 100, MICROS_PER_HOUR),
        "key",
        "cluster",
        "size",
        "start",
    )
    assert actual == brute_force_clusters(points)
    return Counter(cluster for _, cluster, *_ in actual)


@pytest.mark.parametrize("most_comparisons", [1, proximity.MOST_COMPARISONS])
def test_clusters_random_points_at_mid_latitude_antimeridian_and_pole(
    spark, monkeypatch, most_comparisons
):
    monkeypatch.setattr(proximity, "MOST_COMPARISONS", most_comparisons)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50 * most_comparisons)
    uniform = np.random.default_rng(1).uniform
    positions = []
    for kind in "aaab" * 100:
        time = uniform(-3, 3) * MICROS_PER_HOUR
        positions += [
            (
                kind,
                41 + uniform(0, 900) * DEGREES_PER_METRE,
                -52 + uniform(0, 1200) * DEGREES_PER_METRE,
                time,
            ),
            (
                kind,
                uniform(-450, 450) * DEGREES_PER_METRE,
                uniform(-450, 450) * DEGREES_PER_METRE % 360 - 180,
                time,
            ),
            (kind, 90 - uniform(0, 600) * DEGREES_PER_METRE, uniform(-180, 180), time),
        ]
    cluster_sizes = check_clusters(spark, positions)
    assert len(cluster_sizes) > 100
    assert max(cluster_sizes.values()) > 20


@pytest.mark.parametrize(
    ("gap", "hours_later", "clusters"), [(100.3, 0, 2), (99.0, 0, 1), (97.0, 1.9, None)]
)
def test_clusters_two_dense_groups_near_distance_threshold(
    spark, gap, hours_later, clusters
):
    uniform = np.random.default_rng(2).uniform
    positions = [
        (
            "a",
            41 + (side * gap + (2 * side - 1) * uniform(0, 8)) * DEGREES_PER_METRE,
            -52 + uniform(0, 60) * DEGREES_PER_METRE,
            hours * MICROS_PER_HOUR,
        )
        for side in (0, 1) * 700
        for hours in [uniform(0, 1) + side * hours_later]
    ]
    cluster_sizes = check_clusters(spark, positions)
    assert clusters in (None, len(cluster_sizes))


def test_colocated_points_exactly_one_hour_apart_form_one_cluster(spark):
    hourly_points = [("a", 41, -52, hour * MICROS_PER_HOUR) for hour in range(600)]
    cluster_sizes = check_clusters(
        spark,
        [
            *hourly_points,
            *hourly_points[:1] * 300,
            ("a", 41, -52, 600 * MICROS_PER_HOUR + 1),
        ],
    )
    assert sorted(cluster_sizes.values()) == [1, 900]
