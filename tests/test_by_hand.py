"""Test plans against hand-computed results on small inputs to catch bugs shared with the reference SQL."""

from datetime import date

import pytest

from tests.rows import (
    FIRST,
    SECOND,
    THIRD,
    make_fact_rows,
    lake_lines,
    make_raw_rows,
    make_request,
    values,
)
from wardhouse.plans import audits, loads, volume


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        for name, df in tables.items():
            df.write.mode("ignore").parquet(str(tmp_path / f"{name}.parquet"))
        return plan(spark, str(tmp_path))

    return run_plan


def test_typed_and_latest_versions(spark, run):
    versions = [
        make_request("a", latitude="1.50"),
        make_request("a", "2025-1-5", SECOND, latitude="north"),
        make_request(None),
    ]
    staged_df = make_raw_rows(spark, *versions)
    columns = ("unique_key", "created_at", "latitude")
    typed_rows = values(
        run(loads.typed_stream_staging, stream_staging=staged_df), *columns
    )
    assert typed_rows == [
        (None, "2025-01-15 10:00:00", None),
        ("a", None, None),
        ("a", "2025-01-15 10:00:00", 1.5),
    ]
    assert values(run(loads.latest_stream_versions), *columns) == [("a", None, None)]


def test_rebuild_outcomes(spark, run):
    batches = [
        [make_request("a")],
        [make_request("a", "2025-01-16")],
        ["{"],
        [make_request("b", "2025-01-18T99:00:00")],
    ]
    lines = lake_lines(
        spark,
        {date(2025, 1, 15 + offset): batch for offset, batch in enumerate(batches)},
    )
    assert values(
        run(loads.lake_rebuild_outcomes, lake_lines=lines),
        "folder_day",
        "failed_step",
        "failed_rules",
    ) == [
        ("2025-01-15", None, ""),
        ("2025-01-16", None, ""),
        ("2025-01-17", "staging_gate", "not_empty,count_matches"),
        ("2025-01-18", "warehouse_gate", "created_filled"),
    ]


def test_calendar_volume(spark, run):
    fact_df = make_fact_rows(
        spark,
        make_request("a", "2021-01-03"),
        make_request("b", "2021-01-03"),
        make_request("c", "2019-12-31"),
    )
    volume_df = run(volume.calendar_daily_volume, fact_requests=fact_df)
    assert volume_df.count() == 4018
    nonzero_days = values(
        volume_df.filter("requests > 0"),
        "dt_id",
        "dt_iso_weeknumber",
        "dt_iso_weekday",
        "dt_month_id",
        "requests",
    )
    assert nonzero_days == [(369, "2020W53", 0, 13, 2)]


def test_handoffs(spark, run):
    fact_df = make_fact_rows(
        spark,
        make_request("a", agency="X"),
        make_request("b", agency="X"),
        make_request("c", agency="X"),
    )
    reassigned_df = make_raw_rows(
        spark,
        make_request("a", stamp=SECOND, agency="Y"),
        make_request("b", stamp=THIRD, agency="Y"),
    )
    same_agency_df = make_raw_rows(spark, make_request("c", stamp=THIRD, agency="X"))
    result_df = run(
        audits.agency_handoffs,
        fact_requests=fact_df,
        stream_staging=reassigned_df,
        daily_staging=same_agency_df,
    )
    assert values(result_df, *result_df.columns) == [("X", "Y", 2, 2, 36.0)]


def test_spelling_variants(spark, run):
    spellings = ["Noise", "Noise", "noise ", "Noisy"]
    fact_df = make_fact_rows(
        spark,
        *(
            make_request(str(n), complaint_type=text)
            for n, text in enumerate(spellings)
        ),
    )
    result_df = run(audits.category_spelling_variants, fact_requests=fact_df)
    assert values(result_df, *result_df.columns) == [
        ("complaint_type", "noise ", 1, "Noise")
    ]


def test_future_closure_is_flagged_regardless_of_extract_timestamp(spark, run):
    timestamps = {"none": None, "future": "2100-01-01", "usual": FIRST}
    requests = [
        make_request(name, "2024-12-01", ts, agency=name, closed_date="2099-01-01")
        for name, ts in timestamps.items()
    ]
    requests.append(
        make_request(
            "sound", "2024-12-01", None, agency="sound", closed_date="2024-12-02"
        )
    )
    findings_df = run(
        audits.closure_consistency_audit, fact_requests=make_fact_rows(spark, *requests)
    )
    assert dict(values(findings_df, "agency", "finding")) == dict.fromkeys(
        timestamps, "closed_in_future"
    ) | {"sound": "ok"}
