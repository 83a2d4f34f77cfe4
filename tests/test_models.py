"""Tests for models and approximations against exact results, or against simple baselines on held-out requests."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.rows import make_fact_rows, make_request, values
from wardhouse.days import DayRange
from wardhouse.models.board_effects import board_effects
from wardhouse.models.forecast import forecast_daily_volume
from wardhouse.models.predictions import (
    AdditiveModel,
    predict_missed_deadlines,
    predict_resolution_hours,
)
from wardhouse.models.zones import assign_service_zones
from wardhouse.plans import places, resolution
from wardhouse.schemas import FACT_SCHEMA

COORDINATE_COLUMNS = ["latitude", "longitude"]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def snapshot(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def fact(snapshot):
    return with_resolution_hours(pd.read_parquet(f"{snapshot}/fact_requests.parquet"))


def with_resolution_hours(fact_pdf):
    return fact_pdf.assign(
        hours=(fact_pdf.closed_at.dt.floor("h") - fact_pdf.created_at.dt.floor("h"))
        / pd.Timedelta(hours=1)
    )


def filter_valid_coordinates(fact_pdf):
    return fact_pdf[
        (fact_pdf.latitude.abs() <= 90)
        & (fact_pdf.longitude.abs() <= 180)
        & fact_pdf[COORDINATE_COLUMNS].any(axis=1)
    ]


def generate_fact(spark, size, **columns):
    """Generate `size` fact rows from SQL expressions over a sequential `id`. Non-key columns default to null."""
    column_exprs = {"unique_key": "id", **columns}
    typed_columns = (
        F.expr(column_exprs.get(field.name, "NULL"))
        .cast(field.dataType)
        .alias(field.name)
        for field in FACT_SCHEMA
    )
    return spark.range(size).select(*typed_columns)


def test_high_cardinality_feature_retains_all_effects(spark):
    fact_df = generate_fact(spark, 100_010, descriptor="id", status="id % 2")
    scored_df = AdditiveModel.fit(fact_df, F.col("status").cast("double"), F.avg).score(
        fact_df
    )
    # The effect of a single-row category is shrunk to 1 / 31 of its deviation from the mean.
    estimates_df = scored_df.groupBy(F.round("estimate", 4).alias("estimate")).count()
    assert values(estimates_df, "estimate", "count") == [
        (0.4839, 50_005),
        (0.5161, 50_005),
    ]


def test_forecast_ignores_future_data_and_single_day_spike(spark):
    history = [str(day) for day in DayRange.of("2025-01-01", "2025-06-30")] * 3 + [
        "2025-06-24"
    ] * 500
    requests = [
        make_request(str(n), day)
        for n, day in enumerate([*history, *["2025-07-01"] * 90])
    ]
    requests += [
        make_request("x", "2025-07-01", agency="new"),
        make_request("y", "2010-01-01", agency="gone"),
    ]
    fact_df = make_fact_rows(spark, *requests)
    forecast_df = forecast_daily_volume(fact_df, DayRange.of(date(2025, 7, 1)))
    assert values(forecast_df, "agency", "actual_requests", "forecast_requests") == [
        (None, 90, pytest.approx(3, abs=0.5)),
        ("gone", 0, 0),
    ]


def check_board_effects(fact_pdf, result):
    resolved = fact_pdf[fact_pdf.closed_at >= fact_pdf.created_at].dropna(
        subset=["complaint_type", "community_board"]
    )
    board_dummies = pd.get_dummies(resolved.community_board, dtype=float)
    design = np.hstack(
        [board_dummies, pd.get_dummies(resolved.complaint_type, dtype=float)]
    )
    centred_log_hours = np.log1p(resolved.hours) - np.log1p(resolved.hours).mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ centred_log_hours
    )[: board_dummies.shape[1]]

    result = result.toPandas().set_index("community_board").sort_index()
    assert result.resolved.to_dict() == board_dummies.sum().to_dict()
    np.testing.assert_allclose(
        result.raw_factor,
        np.exp(centred_log_hours.groupby(resolved.community_board).mean()),
        rtol=1e-9,
    )
    adjusted_factors = np.exp(
        effects - np.average(effects, weights=board_dummies.sum())
    )
    np.testing.assert_allclose(result.adjusted_factor, adjusted_factors, rtol=1e-6)


@pytest.mark.parametrize(("size", "types"), [(1, 1), (40, 5), (6000, 4200)])
def test_board_effects_with_low_and_high_complaint_type_cardinality(spark, size, types):
    def make_resolved_request(n):
        categories = {
            "complaint_type": str(n % types or ""),
            "community_board": ["", "__unknown", "C"][n * n % 7 % 3],
        }
        return make_request(
            str(n), closed_date=f"2025-02-{n * n % 27 + 1:02d}", **categories
        )

    fact_df = make_fact_rows(spark, *map(make_resolved_request, range(size)))
    check_board_effects(
        with_resolution_hours(fact_df.toArrow().to_pandas()), board_effects(fact_df)
    )


def check_zones(fact_pdf, result_df):
    open_requests = filter_valid_coordinates(fact_pdf[fact_pdf.closed_at.isna()])
    assignments = open_requests.merge(result_df.toPandas(), how="outer", validate="1:1")
    zones = assignments.groupby("zone_number")
    centroids = zones[["centre_latitude", "centre_longitude"]].first()
    sq_distances = (
        (assignments[COORDINATE_COLUMNS].values[:, None] - centroids.values) ** 2
    ).sum(axis=2)
    sq_errors = (
        (assignments[COORDINATE_COLUMNS].values - assignments[centroids.columns].values)
        ** 2
    ).sum(axis=1)

    assert list(centroids.drop_duplicates().index) == list(
        range(1, min(12, len(open_requests[COORDINATE_COLUMNS].drop_duplicates())) + 1)
    )
    assert (sq_errors <= sq_distances.min(axis=1) + 1e-15).all()
    assert (
        np.linalg.norm(
            zones[COORDINATE_COLUMNS].mean().values - centroids.values, axis=1
        ).max()
        <= 0.002
    )

    def split_by_quantile(pdf, sort_column, num_bins):
        sorted_pdf = pdf.sort_values([sort_column, "unique_key"])
        return [
            sorted_pdf.iloc[indices]
            for indices in np.array_split(np.arange(len(pdf)), num_bins)
        ]

    cells = [
        cell[COORDINATE_COLUMNS]
        for band in split_by_quantile(open_requests, "latitude", 4)
        for cell in split_by_quantile(band, "longitude", 3)
    ]
    baseline_sse = sum(((cell - cell.mean()).values ** 2).sum() for cell in cells)
    # If the quantile grid is already optimal, the totals differ only by floating-point summation order.
    assert sq_errors.sum() <= baseline_sse or sq_errors.sum() == pytest.approx(
        baseline_sse, rel=1e-14, abs=1e-20
    )


@pytest.mark.parametrize(
    "spots",
    [
        [(41.1, -52.3)] * 7,
        [(41.1, -52.3)] * 30 + [(41.1, -52.3 + 1e-9), (41.2, 0), (-89, 179)],
        [(41 + n * 1e-8, -52) for n in range(20)] + [(-41, 52), (0, 1)] * 20,
        [(41 + y / 100, -52 + x / 100) for y in range(24) for x in range(18)],
    ],
    ids=["one spot", "four spots", "tight knot", "regular grid"],
)
def test_zones_for_degenerate_layouts(spark, spots):
    fact_df = make_fact_rows(
        spark,
        *(
            make_request(str(n), latitude=str(lat), longitude=str(lon))
            for n, (lat, lon) in enumerate(spots)
        ),
    )
    check_zones(fact_df.toArrow().to_pandas(), assign_service_zones(fact_df))


@pytest.mark.parametrize(("rows", "columns"), [(200, 150), (120, 90)])
def test_zones_on_dense_grid_are_no_worse_than_quantile_baseline(spark, rows, columns):
    coordinate_exprs = {
        "latitude": f"41 + (id DIV {columns}) / 1000",
        "longitude": f"-52 + id % {columns} / 1000",
    }
    fact_df = generate_fact(spark, rows * columns, **coordinate_exprs)
    check_zones(fact_df.toArrow().to_pandas(), assign_service_zones(fact_df))


def test_approx_quantiles_are_within_rank_tolerance(spark, snapshot, fact):
    resolved = fact.dropna(subset="hours").fillna({"agency": "none", "borough": "none"})
    groups = {
        (agency, False, borough): group
        for (agency, borough), group in resolved.groupby(["agency", "borough"])
    }
    groups |= {
        (agency, True, "none"): group for agency, group in resolved.groupby("agency")
    }
    estimates = (
        resolution.approx_resolution_quantiles(spark, snapshot).fillna("none").collect()
    )

    assert {row[:3]: row.resolved for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        hours = np.sort(groups[row[:3]].hours)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            ranks = np.flatnonzero(hours == estimate) + 1
            assert abs(ranks - quantile * len(hours)).min() <= 0.002 * len(hours) + 1


def test_approx_distinct_location_counts_are_within_tolerance(spark, snapshot, fact):
    pdf = (
        filter_valid_coordinates(fact)
        .dropna(subset="created_at")
        .fillna({"complaint_type": "none"})
    )
    pdf = pd.concat(
        [
            pdf.assign(month=pdf.created_at.dt.strftime("%Y-%m-01")),
            pdf.assign(month="None"),
        ]
    )
    group_columns = ["complaint_type", "month"]
    exact_counts = (
        pdf.drop_duplicates(group_columns + COORDINATE_COLUMNS)
        .groupby(group_columns)
        .size()
    )
    result_df = places.approx_distinct_locations(spark, snapshot).fillna("none")
    estimates = {
        (row.complaint_type, str(row.month_start)): row for row in result_df.collect()
    }

    assert {key: row.requests for key, row in estimates.items()} == pdf.groupby(
        group_columns
    ).size().to_dict()
    assert all(
        abs(row.distinct_spots - exact_counts[key]) <= 0.05 * exact_counts[key] + 2
        for key, row in estimates.items()
    )
