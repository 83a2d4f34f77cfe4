"""Tests for pagination, retries, and the HTTP and stored page clients. No network access is required."""

import io
import json
import socket
import subprocess
import sys
from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from tests.rows import NOW, make_request, make_source_rows, values
from wardhouse.days import DayRange
from wardhouse.jobs.extract import extract
from wardhouse.sources import paged
from wardhouse.sources.page_clients import HttpPageClient, StoredPageClient, store_pages
from wardhouse.sources.paged import PagedSource, RetryPolicy, SourceBusyError

cloudpickle.register_pickle_by_value(sys.modules[__name__])

JAN_1 = date(2025, 1, 1)
NO_WAIT = RetryPolicy(first_wait=0)


@dataclass
class CountingPages:
    """Fake client that serves numbered January records, simulates throttling and writes a marker file per request."""

    sizes: list[int]
    notes: Path
    busy_times: int = 0
    short_at: int | None = None

    def fetch(self, day, limit, offset):
        (self.notes / f"{day.day}_{offset}_{uuid4().hex}").touch()
        if len(list(self.notes.glob(f"{day.day}_{offset}_*"))) <= self.busy_times:
            raise SourceBusyError("made-up throttling")
        end = offset + (1 if offset == self.short_at else limit)
        return [
            str(position)
            for position in range(offset + 1, min(end, self.sizes[day.day - 1]) + 1)
        ]


def read(spark, client):
    return PagedSource(spark, client, 3, NO_WAIT).read_days(
        DayRange(JAN_1, date(2025, 1, len(client.sizes)))
    )


def test_pagination_stops_at_first_partial_or_empty_page(spark, tmp_path):
    daily_counts = [0, 2, 3, 7, 40]
    fetched_df = read(spark, CountingPages(daily_counts, tmp_path))
    assert values(fetched_df, "day", "position", "page", "record") == [
        (f"2025-01-0{day}", position, (position + 2) // 3, str(position))
        for day, count in enumerate(daily_counts, start=1)
        for position in range(1, count + 1)
    ]
    assert fetched_df.count() == sum(daily_counts)
    fetches_per_day = Counter(
        int(marker.name.split("_")[0]) for marker in tmp_path.iterdir()
    )
    assert [fetches_per_day[day] for day in (1, 2, 3, 4)] == [1, 1, 2, 3]
    assert 14 <= fetches_per_day[5] <= 15


def test_rows_after_partial_page_are_discarded(spark, tmp_path):
    assert values(
        read(spark, CountingPages([40], tmp_path, short_at=9)), "position"
    ) == list(range(1, 11))


def test_page_is_retried_five_times(spark, tmp_path):
    assert values(
        read(spark, CountingPages([4], tmp_path, busy_times=5)), "position"
    ) == [1, 2, 3, 4]


def test_read_fails_when_retries_are_exhausted(spark, tmp_path):
    with pytest.raises(PythonException, match="made-up throttling"):
        read(spark, CountingPages([4], tmp_path, busy_times=6))


def test_backoff_is_exponential_unless_retry_after_is_set(monkeypatch):
    delays = []
    errors = iter(
        [
            SourceBusyError(""),
            SourceBusyError("", retry_after=1),
            SourceBusyError(""),
            KeyError(),
        ]
    )
    monkeypatch.setattr(paged.time, "sleep", delays.append)

    def raise_next_error():
        raise next(errors)

    with pytest.raises(KeyError):
        RetryPolicy().call(raise_next_error)
    assert delays == [5, 1, 20]


@pytest.mark.parametrize("page_size", [2, 3, 50])
def test_stored_client_returns_records_in_stable_order(spark, tmp_path, page_size):
    expected = [
        ("z", "2025-01-01"),
        ("10", "2025-01-01T08:00:00"),
        *[("9", "2025-01-01 08:00:00")] * 3,
    ]
    expected += [(None, "2025-01-01T08:00:00.0"), ("a", "2025-01-03T00:00:00")]
    source_df = make_source_rows(
        spark,
        *(make_request(*pair) for pair in reversed(expected)),
        make_request("undated", "soon"),
    )
    days = DayRange.of("2025-01-01", "2025-01-03")
    source = PagedSource(
        spark,
        store_pages(source_df, days, str(tmp_path / "two words"), block_size=3),
        page_size,
    )

    records = [
        json.loads(record)
        for *_, record in values(source.read_days(days), "day", "position", "record")
    ]
    assert [
        (record.get("unique_key"), record["created_date"]) for record in records
    ] == expected
    assert [
        json.loads(record) for (record,) in source.read_newest(2).collect()
    ] == records[:-3:-1]


def test_extraction_timestamp_is_set_per_page(spark, warehouse):
    client = store_pages(
        make_source_rows(spark, *map(make_request, "abc")),
        DayRange.of("2025-01-15"),
        warehouse.path("pages"),
    )
    source = PagedSource(
        spark, client, 2, clock=lambda page: NOW + timedelta(seconds=page / 2)
    )
    extract(source, warehouse.lake, "2025-01-15")
    timestamps = [
        ts
        for _, ts in values(
            warehouse.lake.records(), "unique_key", "etl_extracted_at_utc"
        )
    ]
    assert timestamps == ["2025-06-01T00:00:00.5+00:00"] * 2 + [
        "2025-06-01T00:00:01+00:00"
    ]


def test_connect_timeout_is_shorter_than_read_timeout(monkeypatch):
    # Mock the socket and its HTTP response.
    mock_connect = Mock(
        **{
            "return_value.makefile.return_value": io.BytesIO(
                b"HTTP/1.0 200 OK\r\n\r\n[]"
            )
        }
    )
    monkeypatch.setattr(socket, "create_connection", mock_connect)
    assert HttpPageClient("http://source.invalid").fetch(None, 1, 0) == []
    assert mock_connect.call_args.args[1] == 15
    mock_connect.return_value.settimeout.assert_called_once_with(300)


def http_client(response, sent_requests):
    def fake_open_url(request, timeout):
        sent_requests.append(request)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response.encode())

    # The URL and token are dummy values.
    return HttpPageClient(
        "https://source.invalid/requests.json", "made-up-token", open_url=fake_open_url
    )


def test_http_client_requests_single_page_filtered_by_day():
    sent_requests = []
    record = '{"city": "Zoë", "at": {"x": 1}, "note": "cut \\ud83d"}'
    client = http_client(f"[{record}]", sent_requests)
    assert client.fetch(date(2024, 12, 31), 50, 100) == [record]
    assert dict(parse_qsl(urlsplit(sent_requests[0].full_url).query)) == {
        "$where": "created_date >= '2024-12-31T00:00:00.000' AND created_date < '2025-01-01T00:00:00.000'",
        "$order": "created_date ASC, unique_key ASC",
        "$limit": "50",
        "$offset": "100",
    }
    assert sent_requests[0].get_header("X-app-token") == "made-up-token"
    assert "made-up-token" not in repr(client)


def test_page_clients_unpickle_on_executors_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (
            paged._fetch_pages,
            RetryPolicy(),
            HttpPageClient("https://source.invalid"),
            StoredPageClient("/"),
        )
    )
    script = "import pickle, sys; sys.modules['wardhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )


@pytest.mark.parametrize(
    ("answer", "error", "wait"),
    [
        (HTTPError("", 429, "", {"Retry-After": "7"}, None), SourceBusyError, 7),
        (HTTPError("", 503, "", {}, None), SourceBusyError, None),
        (URLError("no route"), SourceBusyError, None),
        (HTTPError("", 403, "", {}, None), HTTPError, None),
        ('{"error": true}', ValueError, None),
    ],
)
def test_http_client_distinguishes_transient_from_permanent_errors(answer, error, wait):
    with pytest.raises(error) as exc_info:
        http_client(answer, []).newest(1)
    assert getattr(exc_info.value, "retry_after", None) == wait
