"""Tests for the date dimension."""

from datetime import date

import pytest

from wardhouse.days import DayRange
from wardhouse.operators.calendar import build_date_dimension


def test_date_dimension_boundary_dates(spark):
    calendar_df = build_date_dimension(spark)
    rows_by_date = {row.dt_y_m_d: row for row in calendar_df.collect()}
    assert (len(rows_by_date), len(calendar_df.columns)) == (4018, 31)
    assert list(rows_by_date) == sorted(rows_by_date)

    columns = (
        "dt_id",
        "dt_month_id",
        "dt_iso_weeknumber",
        "dt_iso_week_id",
        "dt_iso_weekday",
        "dt_pct_of_year",
    )
    expected = {
        date(2020, 1, 1): (1, 1, "2020W01", 1, 3, 0.0),
        date(2020, 2, 29): (60, 2, "2020W09", 9, 6, 0.16),
        date(2021, 1, 3): (369, 13, "2020W53", 53, 0, 0.01),
        date(2024, 12, 30): (1826, 60, "2025W01", 262, 1, 1.0),
        date(2030, 12, 31): (4018, 132, "2031W01", 575, 2, 1.0),
    }
    assert {
        day: tuple(rows_by_date[day][name] for name in columns) for day in expected
    } == expected

    q2_start = rows_by_date[date(2021, 4, 1)]
    assert (q2_start.dt_viz_pct_x_pos, q2_start.dt_viz_pct_y_pos) == pytest.approx(
        (1, 0)
    )


def test_ids_are_relative_to_range_start_and_1900_is_not_a_leap_year(spark):
    calendar_df = build_date_dimension(spark, DayRange.of("1899-12-31", "1900-01-01"))
    ids_df = calendar_df.select(
        "dt_id", "dt_year_id", "dt_month_id", "dt_iso_week_id", "dt_days_in_year"
    )
    assert list(map(tuple, ids_df.collect())) == [(1, 1, 1, 1, 365), (2, 2, 2, 2, 365)]
