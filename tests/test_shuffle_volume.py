"""Tests that loads shuffle full request rows only when necessary, using random payloads that resist compression."""

import random
from contextlib import suppress
from pathlib import Path

import pytest

from tests.rows import NOW, make_fact_rows, make_request, make_source_rows, values
from wardhouse.days import DayRange
from wardhouse.jobs.batch_load import backfill
from wardhouse.jobs.sync import sync_with_source
from wardhouse.operators import joins
from wardhouse.sources.page_clients import store_pages
from wardhouse.sources.paged import PagedSource
from wardhouse.sources.queue import FolderQueue
from wardhouse.sources.requests import TableSource
from wardhouse.streaming.replay import replay_source

REQUESTS, TEXT_BYTES = 200, 8000
TEXTS = {
    str(key): random.Random(key).randbytes(TEXT_BYTES // 2).hex()
    for key in range(REQUESTS)
}


def make_requests(texts):
    return [
        make_request(key, resolution_description=text) for key, text in texts.items()
    ]


def stored_texts(warehouse):
    return values(warehouse.fact.read(), "unique_key", "resolution_description")


@pytest.fixture
def times_shuffled(spark, warehouse, monkeypatch):
    """Seed the fact table, disable key broadcasts, and return a function computing shuffle bytes per payload byte."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    warehouse.fact.append(
        make_fact_rows(spark, *make_requests(TEXTS | {"unlisted": "old"}))
    )
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_sizes():
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    baseline = get_shuffle_sizes()
    return lambda: sum(
        size for file, size in get_shuffle_sizes().items() if file not in baseline
    ) / (REQUESTS * TEXT_BYTES)


def test_backfill_shuffles_once_for_lake_and_once_for_fact_table(
    spark, warehouse, times_shuffled
):
    records = [
        *make_requests(TEXTS),
        make_request("7", "2025-01-16", resolution_description="moved"),
    ]
    report = backfill(
        warehouse,
        TableSource(make_source_rows(spark, *records)),
        "2025-01-15",
        "2025-01-16",
        clock=NOW,
    )
    assert times_shuffled() < 2.6
    assert (report.merge.affected, report.merge.updated) == (REQUESTS, REQUESTS)
    assert stored_texts(warehouse) == sorted(
        (TEXTS | {"unlisted": "old", "7": "moved"}).items()
    )


def test_sync_shuffles_once_for_pages_and_once_for_fact_table(
    spark, warehouse, times_shuffled
):
    texts = TEXTS | {"7": None, "8": "", "new": "added"}
    client = store_pages(
        make_source_rows(spark, *make_requests(texts)), None, warehouse.path("pages")
    )
    assert sync_with_source(
        warehouse, PagedSource(spark, client, 150), DayRange.of("2025-01-15")
    ) == (1, 2, 1)
    assert times_shuffled() < 2.6
    assert stored_texts(warehouse) == sorted(texts.items())


def test_replay_shuffles_once_for_sorting_and_once_for_fact_table(
    spark, warehouse, times_shuffled
):
    tied_records = [
        make_request("tied", latitude=latitude, resolution_description="same")
        for latitude in ("10", "9")
    ]
    raw_df = make_source_rows(spark, *make_requests(TEXTS), *tied_records)
    replay_source(
        warehouse, FolderQueue(spark, warehouse.path("queue")), raw_df, clock=NOW
    ).session.raise_if_failed()
    assert times_shuffled() < 2.6
    assert stored_texts(warehouse) == sorted(
        (TEXTS | {"unlisted": "old", "tied": "same"}).items()
    )
    assert values(warehouse.fact.read().filter("unique_key = 'tied'"), "latitude") == [
        10.0
    ]
