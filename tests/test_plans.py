"""Tests for each plan against its reference DuckDB query on provided, edge-case and empty snapshots."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_tables, run_sql
from tests.snapshots import write_snapshot
from wardhouse.plans import audits, lake, loads, places, resolution, streams, volume


def short_timed_session(spark, data_dir):
    return streams.stream_timed_session(spark, data_dir, seconds=40)


SQL_BY_PLAN = {
    plan: getattr(module, f"{name.upper()}_SQL")
    for module in (audits, lake, loads, places, resolution, streams, volume)
    for name, plan in vars(module).items()
    if callable(plan) and hasattr(module, f"{name.upper()}_SQL")
} | {
    places.approx_chronic_locations: places.CHRONIC_LOCATIONS_SQL,
    resolution.dashboard_view_publish: resolution.DASHBOARD_VIEW_SQL,
    short_timed_session: f"SELECT *, 'time_limit' AS session_ended_by FROM ({streams.STREAM_SESSION_LOAD_SQL})",
}

pytestmark = pytest.mark.parametrize("kind", ["given", "awkward", "empty"])


@pytest.fixture(scope="module")
def snapshots(spark, data_root, tmp_path_factory):
    return {
        "given": data_root / "sf0.001",
        "awkward": write_snapshot(tmp_path_factory.mktemp("awkward"), 400),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), 0),
    }


@pytest.fixture
def snapshot(snapshots, kind):
    return snapshots[kind]


@pytest.fixture(scope="module")
def runs(request, spark, snapshots):
    """Submit all selected plans to a thread pool up front, since one plan on small tables leaves most cores idle."""

    def run_plan(plan, kind):
        return plan(spark.newSession(), str(snapshots[kind])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["plan"], case["kind"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(runs, snapshot, plan, kind):
    assert_same_tables(runs[plan, kind].result(), run_sql(SQL_BY_PLAN[plan], snapshot))


def test_published_messages_match_source_records(spark, snapshot):
    def drop_null_fields(value):
        if not isinstance(value, dict):
            return value
        return {
            name: drop_null_fields(child)
            for name, child in value.items()
            if child is not None
        }

    def to_multiset(records):
        return Counter(json.dumps(record, sort_keys=True) for record in records)

    envelope = {
        "source_dataset_id": "city-req1",
        "streamed_at_utc": "2026-01-02T00:00:00+00:00",
    }
    expected = [
        drop_null_fields(row) | envelope
        for row in pq.read_table(snapshot / "api_requests.parquet").to_pylist()
    ]
    messages = (
        streams.publish_request_messages(spark, str(snapshot)).toArrow().to_pylist()
    )
    bodies = [json.loads(message.pop("body")) for message in messages]

    assert to_multiset(bodies) == to_multiset(expected)
    for message, body in zip(messages, bodies, strict=True):
        assert message.pop("field_count") == len(body)
        assert message == {name: body.get(name) for name in message}
