"""Tests for parsing raw strings into typed values and for timestamp arithmetic."""

from datetime import UTC, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import make_raw_rows, make_request, values
from wardhouse.days import DayRange
from wardhouse.functions import parsing, times
from wardhouse.operators.records import filter_by_creation_day, to_typed
from wardhouse.schemas import TYPED_SCHEMA
from wardhouse.session import create_local_df

INVALID_TIMESTAMPS = [
    "",
    "N/A",
    "2025",
    "2025-01",
    "2025-1-5",
    "2025-02-30",
    "0000-01-01",
    "2025-01-05T10",
    "2025-01-05T10:00",
    "2025-01-05Tjunk",
    "2025-01-05T24:00:00",
    "2025-01-05T23:59:60",
    "2025-01-05T10:00:00.",
    "2025-01-05T10:00:00.1234567",
    " 2025-01-05",
    "2025-01-05\n",
    "２０２５-01-05",
]


def read(spark, parser, inputs):
    df = create_local_df(spark, zip(inputs), "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parse_date_requires_exact_format(spark):
    expected = {
        "2024-02-29": "2024-02-29",
        "0001-01-01": "0001-01-01",
        "2025-01-05T10:00:00": None,
    }
    expected |= dict.fromkeys(INVALID_TIMESTAMPS)
    assert (
        read(spark, lambda col: parsing.parse_date(col).cast("string"), expected)
        == expected
    )


def test_parse_timestamp_ntz_preserves_local_time_and_rejects_time_zones(spark):
    expected = {
        "2025-01-05": "2025-01-05 00:00:00",
        "2025-03-09T02:30:00.5": "2025-03-09 02:30:00.5",
        "9999-12-31 23:59:59.999999": "9999-12-31 23:59:59.999999",
        "2025-01-05T10:00:00Z": None,
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert (
        read(
            spark, lambda col: parsing.parse_timestamp_ntz(col).cast("string"), expected
        )
        == expected
    )


def test_parse_timestamp_defaults_to_utc(spark):
    expected = {
        "1970-01-02": 86400,
        "1970-01-01 00:00:05": 5,
        "1970-01-01T00:00:05Z": 5,
        "1970-01-01T14:00:00+14:00": 0,
        "1970-01-01T00:00:00-00:30": 1800,
        "1970-01-01T00:00:00+14:01": None,
        "1970-01-01T00:00:00+0100": None,
        "1970-01-01Z": None,
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert (
        read(spark, lambda col: F.unix_seconds(parsing.parse_timestamp(col)), expected)
        == expected
    )


def test_parse_double_accepts_only_finite_decimals(spark):
    expected = {"41.5": 41.5, "-.5": -0.5, "+7.": 7.0, "1E3": 1000.0, "007": 7.0}
    expected |= dict.fromkeys(
        ["", ".", "41d", "41,5", " 1", "NaN", "Infinity", "1e999", "0x10", "1e"]
    )
    assert read(spark, parsing.parse_double, expected) == expected


def test_to_typed_preserves_strings_and_adds_missing_columns(spark):
    typed_df = to_typed(
        make_raw_rows(spark, make_request(" 7", incident_zip="00083", status="")).drop(
            "due_date"
        )
    )
    assert typed_df.schema.toNullable() == TYPED_SCHEMA
    assert values(typed_df, "unique_key", "incident_zip", "status", "due_at") == [
        (" 7", "00083", "", None)
    ]


def test_to_typed_accepts_inferred_schema(spark):
    inferred_df = create_local_df(
        spark, [(12, 41.5)], "unique_key bigint, latitude double"
    )
    assert values(to_typed(inferred_df), "unique_key", "latitude") == [("12", 41.5)]


def test_filter_by_creation_day_excludes_next_midnight(spark):
    included = ["2025-01-15", "2025-01-15 00:00:00", "2025-01-15T23:59:59.999999"]
    excluded = ["2025-01-14T23:59:59", "2025-01-16T00:00:00", "2025-01-15Tnoon", None]
    raw_df = make_raw_rows(
        spark, *(make_request("a", created) for created in included + excluded)
    )
    assert (
        values(
            filter_by_creation_day(raw_df, DayRange.of("2025-01-15"), "day"),
            "created_date",
        )
        == included
    )


def test_resolution_hours_counts_hour_boundaries_crossed(spark):
    cases = [
        ("2025-01-15T10:59:00", "2025-01-15T11:01:00", 1),
        ("2025-01-15T10:00:00", "2025-01-15T10:59:59", 0),
        ("2025-01-15T11:01:00", "2025-01-15T10:59:00", -1),
        ("2025-03-09T01:30:00", "2025-03-09T03:30:00", 2),
        ("2025-01-15T10:00:00", None, None),
    ]
    raw_df = make_raw_rows(
        spark,
        *(
            make_request(str(n), start, closed_date=end)
            for n, (start, end, _) in enumerate(cases)
        )
    )
    actual = values(
        to_typed(raw_df).withColumn("hours", times.resolution_hours()),
        "unique_key",
        "hours",
    )
    assert [hours for _, hours in actual] == [hours for *_, hours in cases]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20, max_size=60))
def test_timestamp_arithmetic_matches_python(spark, timestamps):
    timestamps = [*timestamps, datetime(2025, 3, 9, 2, 30), datetime.min, datetime.max]
    epoch_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    df = create_local_df(
        spark,
        [(ts, ts.replace(tzinfo=UTC)) for ts in timestamps],
        "wall timestamp_ntz, utc timestamp",
    )
    result_df = df.select(
        times.ntz_to_micros("wall"),
        times.micros_to_ntz(times.ntz_to_micros("wall")) == F.col("wall"),
        times.utc_date("utc"),
        F.unix_micros(times.utc_hour("utc")),
    )
    expected = [
        (n, True, ts.date(), n - n % times.MICROS_PER_HOUR)
        for n, ts in zip(epoch_micros, timestamps, strict=True)
    ]
    assert list(map(tuple, result_df.collect())) == expected
