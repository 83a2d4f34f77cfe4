"""Streaming integration tests on synthetic data: restarts, replays, redelivery, late data and malformed messages."""

import threading
import time
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    FIRST,
    NOW,
    SECOND,
    THIRD,
    enqueue_batch,
    make_fact_rows,
    lake_lines,
    make_message,
    make_request,
    make_source_rows,
    corrupt_partitions,
    values,
)
from tests.snapshots import EXTREME_TIMES
from wardhouse.jobs.extract import extract
from wardhouse.jobs.maintenance import compact_stream_staging
from wardhouse.sources.queue import FolderQueue
from wardhouse.sources.requests import TableSource
from wardhouse.streaming import listening, monitors, state
from wardhouse.streaming.bursts import complaint_bursts
from wardhouse.streaming.consumer import stage_messages, run_consumer_session
from wardhouse.streaming.incremental import stream_lake_to_fact, stream_queue_to_fact
from wardhouse.streaming.listening import TIMED_SESSION, StreamOptions, run_stream
from wardhouse.streaming.messages import publish_latest_records


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with few state partitions, since each one writes several files per micro-batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def fail_after_batch(monkeypatch):
    """Make a stream fail once, after writing a micro-batch but before committing it to the checkpoint."""
    original_write = listening._ForeachBatchSink.write

    def inject_failure(failing_batch_id):
        def write_and_fail(sink, batch_df, batch_id):
            original_write(sink, batch_df, batch_id)
            if batch_id == failing_batch_id:
                monkeypatch.setattr(
                    listening._ForeachBatchSink, "write", original_write
                )
                raise OSError("made-up failure")

        monkeypatch.setattr(listening._ForeachBatchSink, "write", write_and_fail)

    return inject_failure


@pytest.fixture
def run_with_replay(warehouse, fail_after_batch):
    """Run a stream with a failure and restart so that its second micro-batch is processed twice."""

    def run(job, queue):
        fail_after_batch(1)
        with pytest.raises(StreamingQueryException, match="made-up"):
            job(warehouse, queue)
        return job(warehouse, queue)

    return run


def test_stages_each_delivery_once_and_deduplicates_rejected_messages(
    warehouse, run_with_replay
):
    enqueue_batch(
        warehouse, (1, make_message("a")), (1, make_message("a")), (2, b"{"), (2, b"{")
    )
    enqueue_batch(
        warehouse, (1, make_message("a")), (2, b"{"), (3, b"{}"), (4, b"\xff")
    )
    run_with_replay(
        stage_messages, enqueue_batch(warehouse, (4, b"\xff"), (5, make_message("b")))
    )

    assert values(warehouse.stream_staging.read(), "unique_key") == [
        None,
        "a",
        "a",
        "a",
        "b",
    ]
    rejected = values(
        warehouse.rejected_messages.read(), "message_id", "reason", "body"
    )
    assert rejected == [(2, "not_json", b"{"), (4, "not_utf8", b"\xff")]


def test_restart_processes_deliveries_pending_after_batch_limit(warehouse):
    enqueue_batch(warehouse, (1, make_message("a")))
    queue = enqueue_batch(warehouse, (2, make_message("b")))
    assert (
        stage_messages(warehouse, queue, StreamOptions(batch_limit=1)) == "batch_limit"
    )
    assert values(warehouse.stream_staging.read(), "unique_key") == ["a"]
    assert stage_messages(warehouse, queue, StreamOptions(batch_limit=1)) == "drained"
    assert values(warehouse.stream_staging.read(), "unique_key") == ["a", "b"]


def test_staging_resumes_after_compaction(warehouse):
    stage_messages(
        warehouse,
        enqueue_batch(warehouse, (1, make_message("a")), (2, make_message("a"))),
    )
    compact_stream_staging(warehouse)
    stage_messages(warehouse, enqueue_batch(warehouse, (3, make_message("b"))))
    assert values(warehouse.stream_staging.read(), "unique_key") == ["a", "b"]


def test_latest_source_records_are_published_and_merged_into_fact_table(
    spark, warehouse
):
    queue = FolderQueue(spark, warehouse.path("queue"))
    assert run_consumer_session(warehouse, queue).merge.affected == 0
    source = TableSource(
        make_source_rows(
            spark, *(make_request(str(day), f"2025-01-0{day}") for day in range(1, 6))
        )
    )
    publish_latest_records(queue, source, 2)
    publish_latest_records(queue, source, 3)

    report = run_consumer_session(warehouse, queue)
    assert (report.ended_by, report.merge.affected) == ("drained", 3)
    assert len(set(values(queue.deliveries.read(), "message_id"))) == 5
    assert values(warehouse.fact.read(), "unique_key", "ingestion_source") == [
        (key, "streaming") for key in "345"
    ]


def test_failed_consumer_still_merges_staged_records(warehouse, fail_after_batch):
    enqueue_batch(warehouse, (1, make_message("a")))
    queue = enqueue_batch(warehouse, (2, make_message("b")))
    fail_after_batch(0)
    report = run_consumer_session(warehouse, queue)
    assert (report.ended_by, values(warehouse.fact.read(), "unique_key")) == (
        "failure",
        ["a"],
    )
    with pytest.raises(StreamingQueryException):
        report.raise_if_failed()

    run_consumer_session(warehouse, queue).raise_if_failed()
    assert values(warehouse.stream_staging.read(), "unique_key") == ["a", "b"]


def test_live_session_consumes_messages_until_time_limit(spark, warehouse):
    queue = enqueue_batch(warehouse, (1, make_message("waiting")))

    def publish_after_delay():
        while not any(query.lastProgress for query in spark.streams.active):
            time.sleep(0.1)
        time.sleep(3)
        enqueue_batch(warehouse, (2, make_message("sent meanwhile")))

    publisher = threading.Thread(target=publish_after_delay, daemon=True)
    publisher.start()
    report = run_consumer_session(
        warehouse, queue, replace(TIMED_SESSION, time_limit=16)
    )
    publisher.join()
    assert report.ended_by == "time_limit"
    assert values(warehouse.fact.read(), "unique_key") == ["sent meanwhile", "waiting"]
    assert spark.streams.active == []


def test_live_session_stops_on_idle_timeout(warehouse):
    enqueue_batch(warehouse, (1, make_message("a")))
    queue = enqueue_batch(warehouse, (2, make_message("b")))
    for _ in range(2):
        assert (
            stage_messages(
                warehouse,
                queue,
                StreamOptions(live=True, time_limit=60, idle_limit=0.2),
            )
            == "idle"
        )
        assert values(warehouse.stream_staging.read(), "unique_key") == ["a", "b"]


def test_time_limit_completes_in_flight_batch_without_data_loss(warehouse):
    for message_id in range(3):
        queue = enqueue_batch(warehouse, (message_id, b"{}"))
    started_ids, finished_ids = [], []

    def process_slowly(batch_df, _):
        started_ids.append(batch_df.first().message_id)
        time.sleep(1.5)
        finished_ids.append(started_ids[-1])

    checkpoint_path = warehouse.progress_path("slow")
    assert (
        run_stream(
            queue.subscribe(),
            process_slowly,
            checkpoint_path,
            StreamOptions(time_limit=1),
        )
        == "time_limit"
    )
    assert started_ids == finished_ids
    assert run_stream(queue.subscribe(), process_slowly, checkpoint_path) == "drained"
    assert set(finished_ids) == {0, 1, 2}


def test_late_older_version_does_not_overwrite_newer_version(
    spark, warehouse, run_with_replay
):
    warehouse.fact.append(
        make_fact_rows(spark, make_request("stored", stamp=THIRD, status="kept"))
    )
    enqueue_batch(
        warehouse,
        (1, make_message("a", stamp=SECOND, status="kept")),
        (2, make_message("tied", status="kept")),
    )
    enqueue_batch(
        warehouse,
        (3, make_message("a", "2025-01-20", FIRST)),
        (4, make_message("stored", stamp=SECOND)),
        (5, b"[]"),
    )
    skipped = run_with_replay(
        stream_queue_to_fact,
        enqueue_batch(
            warehouse, (6, make_message("tied", status="dropped")), (7, b"{}")
        ),
    )

    assert values(warehouse.fact.read(), "unique_key", "status") == [
        (key, "kept") for key in ("a", "stored", "tied")
    ]
    assert skipped == {"not_object": 1, "null_key": 1}


def test_only_new_lake_files_are_loaded(spark, warehouse):
    assert stream_lake_to_fact(warehouse) == {}
    first_day_records = [make_request("a", stamp=SECOND, status="kept"), "{", "{}"]
    warehouse.lake.publish(lake_lines(spark, {date(2025, 1, 15): first_day_records}))
    assert stream_lake_to_fact(warehouse) == {"unreadable": 1, "null_key": 1}
    warehouse.lake.publish(
        lake_lines(spark, {date(2025, 1, 16): [make_request("a"), make_request("b")]})
    )
    assert stream_lake_to_fact(warehouse) == {}
    warehouse.lake.publish(
        lake_lines(
            spark, {date(2025, 1, 16): [make_request("b", stamp=THIRD, status="new")]}
        )
    )
    assert stream_lake_to_fact(warehouse) == {}
    assert values(warehouse.fact.read(), "unique_key", "status") == [
        ("a", "kept"),
        ("b", "new"),
    ]


def test_partition_republished_while_stopped_does_not_block_restart(
    spark, warehouse, fail_after_batch, caplog
):
    warehouse.lake.publish(lake_lines(spark, {date(2025, 1, 15): [make_request("a")]}))
    fail_after_batch(0)
    with pytest.raises(StreamingQueryException, match="made-up"):
        stream_lake_to_fact(warehouse)
    warehouse.lake.publish(
        lake_lines(
            spark, {date(2025, 1, 15): [make_request("a", stamp=SECOND, status="new")]}
        )
    )
    stream_lake_to_fact(warehouse)
    assert values(warehouse.fact.read(), "unique_key", "status") == [("a", "new")]
    assert (
        sum(
            "is gone" in line and "created_date=2025-01-15" in line
            for line in caplog.messages
        )
        == 1
    )


def test_stream_started_on_empty_lake_loads_first_partition(spark, warehouse):
    source = TableSource(make_source_rows(spark, make_request("a")))
    publisher = threading.Timer(2, extract, [source, warehouse.lake, "2025-01-15"])
    publisher.start()
    stream_lake_to_fact(warehouse, StreamOptions(live=True, time_limit=8, interval=0.2))
    publisher.join()
    assert values(warehouse.fact.read(), "unique_key", "created_at") == [
        ("a", "2025-01-15 10:00:00")
    ]


@pytest.fixture(params=[1, state.BATCHES_PER_FOLD], ids=["folded", "unfolded"])
def journals(request, monkeypatch):
    """Run a test with and without state journal compaction on every batch."""
    monkeypatch.setattr(state, "BATCHES_PER_FOLD", request.param)


def test_feed_health_counts_deliveries_and_distinct_messages(
    warehouse, run_with_replay, journals
):
    late_message = make_message("a", stamp="2025-05-31T23:59:58Z")
    enqueue_batch(warehouse, (1, late_message), (2, b""))
    enqueue_batch(warehouse, (1, late_message), (2, b""), (3, b"{}"))
    (metrics,) = (
        run_with_replay(
            monitors.monitor_feed_health, enqueue_batch(warehouse, (3, b"{}"))
        )
        .toArrow()
        .to_pylist()
    )
    assert list(metrics.values()) == [NOW, 6, 3, 1, 1, 2_000_000]


def test_sliding_window_counts_use_local_event_time(
    warehouse, run_with_replay, journals
):
    enqueue_batch(
        warehouse,
        (1, make_message("a", "2025-03-09T05:59:59")),
        (2, make_message("undated", None)),
    )
    queue = enqueue_batch(
        warehouse,
        (3, make_message("a", "2025-03-09T02:30:00")),
        (4, make_message("b", "2025-03-09T06:00:00")),
    )
    assert values(
        run_with_replay(monitors.sliding_complaint_counts, queue),
        "period_start",
        "borough",
        "requests",
    ) == [
        ("2025-03-08 06:00:00", None, 1),
        ("2025-03-08 12:00:00", None, 2),
        ("2025-03-08 18:00:00", None, 2),
        ("2025-03-09 00:00:00", None, 2),
        ("2025-03-09 06:00:00", None, 1),
    ]


def test_agency_metrics_reflect_latest_request_version(
    warehouse, run_with_replay, journals
):
    closure_message = make_message(
        "a", stamp=THIRD, status="Closed", closed_date="2025-01-15T13:00:00"
    )
    enqueue_batch(
        warehouse,
        (1, make_message("a", status="Open")),
        (2, make_message("b", status="Open")),
        (3, make_message("c")),
    )
    enqueue_batch(
        warehouse,
        (4, closure_message),
        (5, make_message("b", None, SECOND, status="Open")),
    )
    metrics_df = run_with_replay(
        monitors.monitor_agency_metrics,
        enqueue_batch(warehouse, (6, make_message("a", stamp=SECOND, status="Late"))),
    )
    assert values(metrics_df, "status", "requests", "resolved", "mean_hours") == [
        (None, 1, 0, None),
        ("Closed", 1, 1, 3.0),
    ]


def test_closure_notice_references_first_closure_message(
    spark, warehouse, run_with_replay
):
    existing_records = [
        make_request("a", due_date="2025-01-16"),
        make_request("done", closed_date="2025-01-16"),
        make_request("open"),
    ]
    warehouse.fact.append(make_fact_rows(spark, *existing_records))
    enqueue_batch(
        warehouse,
        *enumerate(
            (make_message(key, closed_date="2025-01-17") for key in ("done", "x", "a")),
            start=5,
        ),
    )
    enqueue_batch(
        warehouse,
        (2, make_message("a", closed_date="2025-01-15T11:00:00")),
        (3, make_message("open")),
    )
    notices_df = run_with_replay(
        monitors.monitor_closures,
        enqueue_batch(warehouse, (9, make_message("a", stamp=THIRD))),
    )
    assert values(
        notices_df, "unique_key", "message_id", "resolution_hours", "missed_due"
    ) == [("a", 2, 1, False)]


def test_late_complaint_merges_adjacent_bursts(warehouse, run_with_replay, journals):
    def enqueue_complaints(**times):
        fields = {"incident_zip": "00083", "complaint_type": "Noise"}
        return enqueue_batch(
            warehouse,
            *(
                (0, make_message(key[0], f"2025-{time}:00", **fields))
                for key, time in times.items()
            ),
        )

    def summarize_bursts(df):
        rows = values(df, "burst_start", "burst_end", "requests")
        return [(start[5:16], end[5:16], count) for start, end, count in rows]

    enqueue_complaints(
        a="01-31T22:00",
        b="01-31T23:00",
        x1="01-10T08:00",
        x2="01-10T08:30",
        y="03-01T08:00",
        z="03-01T09:01",
    )
    bursts_df = run_with_replay(
        complaint_bursts,
        enqueue_complaints(c="02-01T01:00", d="02-01T01:30", a="02-01T01:40"),
    )
    assert summarize_bursts(bursts_df) == [
        ("01-31 22:00", "01-31 23:00", 2),
        ("02-01 01:00", "02-01 01:40", 3),
    ]
    assert summarize_bursts(
        complaint_bursts(warehouse, enqueue_complaints(e="02-01T00:00"))
    ) == [("01-31 22:00", "02-01 01:40", 5)]


TOPIC = {"incident_zip": "00083", "complaint_type": "Noise"}


def stream_into_fact(warehouse, queue):
    stream_queue_to_fact(warehouse, queue)
    return warehouse.fact.read()


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (monitors.sliding_complaint_counts, 8),
        (monitors.monitor_agency_metrics, 1),
        (complaint_bursts, 2),
        (stream_into_fact, 4),
    ],
)
def test_streams_handle_min_and_max_timestamps(
    warehouse, run_with_replay, monkeypatch, job, rows
):
    monkeypatch.setattr(state, "BATCHES_PER_FOLD", 1)
    for key in "ab":
        queue = enqueue_batch(
            warehouse,
            *((0, make_message(key + time, time, **TOPIC)) for time in EXTREME_TIMES),
        )
    assert run_with_replay(job, queue).count() == rows


def make_request_history():
    """Return (key, created date) pairs spanning five months, with numeric keys that increase over time."""
    return [
        (str(9_996_000 + 1500 * month + n), f"2025-0{month}-15")
        for month in range(1, 6)
        for n in range(3)
    ]


def enqueue_small_batch(warehouse, **fields):
    """Enqueue updates to the oldest and newest requests, plus two edge-case keys."""
    key_dates = [
        make_request_history()[0],
        make_request_history()[-1],
        ("", "2025-05-15"),
        ("0", "2025-05-15"),
    ]
    return enqueue_batch(
        warehouse,
        *((0, make_message(*pair, SECOND, **TOPIC, **fields)) for pair in key_dates),
    )


def test_small_batch_skips_unrelated_fact_files(spark, warehouse):
    warehouse.fact.append(
        make_fact_rows(spark, *(make_request(*pair) for pair in make_request_history()))
    )
    queue = enqueue_small_batch(warehouse, closed_date="2025-06-01")
    with corrupt_partitions([warehouse.fact.path], "2025-0[234]-*"):
        assert values(monitors.monitor_closures(warehouse, queue), "unique_key") == [
            "10003502",
            "9997500",
        ]
        stream_queue_to_fact(warehouse, queue)
    closed_df = warehouse.fact.read().filter("closed_at IS NOT NULL")
    assert values(closed_df, "unique_key") == ["", "0", "10003502", "9997500"]


@pytest.mark.parametrize(
    ("job", "tables", "where", "requests"),
    [
        (
            monitors.monitor_agency_metrics,
            ["stream_progress/agency_board/counted_settled"],
            "true",
            [4, 13],
        ),
        (
            monitors.sliding_complaint_counts,
            [
                "stream_progress/sliding_complaint_counts/counts_settled",
                "sliding_complaint_counts",
            ],
            "period_start = TIMESTAMP_NTZ '2025-05-15'",
            [5],
        ),
        (
            complaint_bursts,
            ["stream_progress/complaint_bursts/reports_settled", "complaint_bursts"],
            "burst_start = TIMESTAMP_NTZ '2025-05-15'",
            [5],
        ),
    ],
    ids=["board", "sliding", "bursts"],
)
def test_small_batch_skips_unrelated_monitor_files(
    warehouse, monkeypatch, job, tables, where, requests
):
    monkeypatch.setattr(state, "BATCHES_PER_FOLD", 1)
    enqueue_batch(
        warehouse,
        *((0, make_message(*pair, **TOPIC)) for pair in make_request_history()),
    )
    job(
        warehouse,
        enqueue_batch(
            warehouse, (0, make_message(*make_request_history()[0], **TOPIC))
        ),
    )
    with corrupt_partitions(map(warehouse.path, tables), "2025-0[234]-*"):
        result_df = job(warehouse, enqueue_small_batch(warehouse, status="Closed"))
    assert values(result_df.filter(where), "requests") == requests
