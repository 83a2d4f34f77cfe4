"""Reads a paginated source, by day or in full, fetching the pages on the executors."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial, reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardhouse.days import DayRange
from wardhouse.operators.joins import join_null_safe
from wardhouse.session import create_local_df, get_task_slots
from wardhouse.sources.scratch import checkpoint

PAGE_SIZE = 50_000

_FETCHED_SCHEMA = (
    "day date, page bigint, position bigint, record string, fetched_at timestamp"
)


class SourceBusyError(Exception):
    """The source is throttling or temporarily unavailable. `retry_after` is its requested delay in seconds."""

    def __init__(self, message: str, retry_after: float | None = None) -> None:
        super().__init__(message)
        self.retry_after = retry_after


class PageClient(Protocol):
    """Client for a paginated source. It is sent to the executors, so it must be picklable."""

    def fetch(self, day: date | None, limit: int, offset: int) -> list[str]:
        """Return up to `limit` records as JSON strings, ordered by creation time and key, filtered to `day` if set."""

    def newest(self, limit: int) -> list[str]:
        """Return the most recently created records as JSON strings."""


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff: up to `times` retries, with a delay that starts at `first_wait` seconds and doubles."""

    times: int = 5
    first_wait: float = 5.0

    def call(self, request: Callable[[], list[str]]) -> list[str]:
        """Call `request`, retrying on `SourceBusyError` until retries run out. Other errors propagate immediately."""
        for attempt in range(self.times):
            try:
                return request()
            except SourceBusyError as error:
                time.sleep(
                    self.first_wait * 2**attempt
                    if error.retry_after is None
                    else error.retry_after
                )
        return request()


def _default_page_clock(_page: int) -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class PagedSource:
    """A service request source backed by a `PageClient`.

    To respect the source's rate limit, `connections` caps the number of concurrent fetches and `pause` adds a delay
    in seconds after each full page. `clock` is called with the page number as each page arrives, and returns its
    `fetched_at` timestamp.
    """

    spark: SparkSession
    client: PageClient
    page_size: int = PAGE_SIZE
    retries: RetryPolicy = RetryPolicy()
    connections: int | None = None
    pause: float = 0.0
    clock: Callable[[int], datetime] = _default_page_clock

    def read_days(self, days: DayRange) -> DataFrame:
        """Return `day`, `record`, `fetched_at`, and the 1-based `page` and `position` within each day."""
        return self._read(list(days))

    def read_all(self) -> DataFrame:
        """Return all records, even those with unparseable creation times, like `read_days` but without `day`."""
        return self._read([None]).drop("day")

    def read_newest(self, limit: int) -> DataFrame:
        """Return `record` for the most recently created requests. Uses a single fetch, so is limited to one page."""
        if limit > self.page_size:
            raise ValueError(
                f"at most {self.page_size} newest records can be fetched; read whole days instead"
            )
        records = self.retries.call(partial(self.client.newest, limit))
        return create_local_df(self.spark, zip(records), "record string")

    def _read(self, pending_days: list[date | None]) -> DataFrame:
        """Fetch pages in batches until every day has been read in full.

        A day ends at its first partial or empty page, so its page count is not known in advance. Batches grow so that
        a large day is soon read in parallel, but the lookahead is capped by the number of connections. Each batch is
        checkpointed, so downstream recomputation never refetches a page.
        """
        batch_dfs, next_page = [], 1
        while pending_days:
            lookahead = min(next_page // 2, self._tasks() // len(pending_days))
            pages = range(next_page, next_page + max(1, lookahead))
            batch_df = self._fetch(pending_days, pages)
            page_sizes = {
                (day, page): size
                for day, page, size in batch_df.groupBy("day", "page").count().collect()
            }
            last_pages = {
                day: next(
                    (
                        page
                        for page in pages
                        if page_sizes.get((day, page), 0) < self.page_size
                    ),
                    pages.stop,
                )
                for day in pending_days
            }
            # If the source grows during the read, it may return rows past the page that marked the end of a day.
            if any(page > last_pages[day] for day, page in page_sizes):
                last_pages_df = create_local_df(
                    self.spark, last_pages.items(), "day date, last_page bigint"
                )
                batch_df = (
                    join_null_safe(batch_df, last_pages_df, ["day"], "inner")
                    .filter("page <= last_page")
                    .drop("last_page")
                )
            batch_dfs.append(batch_df)
            pending_days, next_page = [
                day for day in pending_days if last_pages[day] == pages.stop
            ], pages.stop
        return reduce(DataFrame.unionByName, batch_dfs)

    def _tasks(self) -> int:
        return self.connections or get_task_slots(self.spark)

    def _fetch(self, days: list[date | None], pages: range) -> DataFrame:
        requests = [(day, page) for day in days for page in pages]
        num_tasks = min(len(requests), self._tasks())
        fetch_partition = partial(
            _fetch_pages,
            self.client,
            self.page_size,
            self.retries,
            self.pause,
            self.clock,
        )
        requests_df = create_local_df(
            self.spark, requests, "day date, page bigint"
        ).repartition(num_tasks)
        return checkpoint(requests_df.mapInArrow(fetch_partition, _FETCHED_SCHEMA))


def _fetch_pages(
    client: PageClient,
    size: int,
    retries: RetryPolicy,
    pause: float,
    clock: Callable[[int], datetime],
    requests: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in requests:
        for day, page in zip(batch["day"], batch["page"], strict=True):
            offset = (page.as_py() - 1) * size
            records = retries.call(partial(client.fetch, day.as_py(), size, offset))
            yield pa.record_batch(
                {
                    "day": pa.repeat(day, len(records)),
                    "page": pa.repeat(page, len(records)),
                    "position": pa.array(
                        range(offset + 1, offset + 1 + len(records)), pa.int64()
                    ),
                    "record": pa.array(records, pa.string()),
                    "fetched_at": pa.repeat(
                        pa.scalar(clock(page.as_py()), pa.timestamp("us", "UTC")),
                        len(records),
                    ),
                }
            )
            if len(records) == size:
                time.sleep(pause)
