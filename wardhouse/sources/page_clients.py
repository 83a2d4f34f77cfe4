"""Two clients for a paginated source: an open-data HTTP endpoint and an offline export."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta
from http.client import HTTPConnection, HTTPException, HTTPResponse
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import (
    AbstractHTTPHandler,
    HTTPHandler,
    HTTPSHandler,
    Request,
    build_opener,
)

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.json_text import to_json_object
from wardhouse.functions.parsing import parse_timestamp_ntz
from wardhouse.operators.records import filter_by_creation_day
from wardhouse.operators.running import preceding_count, with_running_aggregates
from wardhouse.schemas import KEY_COLUMN
from wardhouse.sources.files import StoragePath, parallel_small_writes
from wardhouse.sources.paged import PAGE_SIZE, SourceBusyError
from wardhouse.sources.scratch import Scratch

# HTTP status codes that indicate a transient failure.
RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)

# Request header for the application token.
TOKEN_HEADER = "X-App-Token"

# Fail fast on an unreachable host, but allow several minutes to download a large page.
CONNECT_TIMEOUT_SECONDS = 15.0
READ_TIMEOUT_SECONDS = 300.0

_ALL_DAYS = "all"

# Compresses JSON to about half the size that the default codec does.
_RECORD_CODEC = "zstd"


class _ConnectTimeoutMixin(AbstractHTTPHandler):
    """Applies `CONNECT_TIMEOUT_SECONDS` when connecting, and the request's own timeout only when reading."""

    def do_open(
        self,
        http_class: type[HTTPConnection],
        req: Request,
        **connection_kwargs: object,
    ) -> HTTPResponse:
        class TimeoutConnection(http_class):
            def connect(self) -> None:
                self.timeout = CONNECT_TIMEOUT_SECONDS
                super().connect()
                self.sock.settimeout(req.timeout)

        return super().do_open(TimeoutConnection, req, **connection_kwargs)


class _TimeoutHttpHandler(_ConnectTimeoutMixin, HTTPHandler):
    pass


class _TimeoutHttpsHandler(_ConnectTimeoutMixin, HTTPSHandler):
    pass


def _open_url(request: Request, timeout: float) -> HTTPResponse:
    return build_opener(_TimeoutHttpHandler, _TimeoutHttpsHandler).open(
        request, timeout=timeout
    )


@dataclass(frozen=True)
class HttpPageClient:
    """Client for an endpoint that returns a JSON array and supports `$where`, `$order`, `$limit` and `$offset`."""

    url: str
    token: str | None = field(default=None, repr=False)
    timeout: float = READ_TIMEOUT_SECONDS
    open_url: Callable = _open_url

    def fetch(self, day: date | None, limit: int, offset: int) -> list[str]:
        """Return one page of the records created on `day`, or of all records if `day` is None."""
        page_params = {
            "order": "created_date ASC, unique_key ASC",
            "limit": limit,
            "offset": offset,
        }
        if day is None:
            return self._get(**page_params)
        day_filter = f"created_date >= '{day}T00:00:00.000' AND created_date < '{day + timedelta(days=1)}T00:00:00.000'"
        return self._get(where=day_filter, **page_params)

    def newest(self, limit: int) -> list[str]:
        """Return the most recently created records."""
        return self._get(order="created_date DESC", limit=limit)

    def _get(self, **params: object) -> list[str]:
        query = urlencode({f"${name}": value for name, value in params.items()})
        request = Request(f"{self.url}?{query}", headers={"Accept": "application/json"})
        if self.token:
            request.add_unredirected_header(TOKEN_HEADER, self.token)
        try:
            with self.open_url(request, timeout=self.timeout) as response:
                records = json.load(response)
        except HTTPError as error:
            if error.code not in RETRYABLE_STATUS_CODES:
                raise
            delay = error.headers.get("Retry-After", "")
            raise SourceBusyError(
                f"HTTP status {error.code}", float(delay) if delay.isdigit() else None
            ) from error
        except (OSError, HTTPException) as error:
            raise SourceBusyError(f"no whole answer: {error}") from error
        if not isinstance(records, list) or not all(
            isinstance(record, dict) for record in records
        ):
            raise ValueError(f"{self.url} did not answer with an array of records")
        # A lone surrogate, e.g. from a string truncated mid-emoji, is not valid UTF-8 and must stay escaped.
        return [
            json.dumps(record, ensure_ascii=False)
            .encode(errors="backslashreplace")
            .decode()
            for record in records
        ]


@dataclass(frozen=True)
class StoredPageClient:
    """Client that serves a stored export with the same pagination as the live source.

    `store_pages` partitions each day into numbered blocks, so a fetch reads only the blocks it needs.
    """

    uri: str
    block_size: int = PAGE_SIZE

    def fetch(self, day: date | None, limit: int, offset: int) -> list[str]:
        """Return one page of a day's records, or of all records if the export is not partitioned by day."""
        first_block, block_offset = divmod(offset, self.block_size)
        block_numbers = range(first_block, (offset + limit - 1) // self.block_size + 1)
        block_names = (
            f"block={day or _ALL_DAYS}_{number:012d}" for number in block_numbers
        )
        records = [record for name in block_names for record in self._block(name)]
        return records[block_offset : block_offset + limit]

    def newest(self, limit: int) -> list[str]:
        """Return the most recently created records."""
        fs, root = FileSystem.from_uri(self.uri)
        block_names = sorted(
            entry.base_name
            for entry in fs.get_file_info(FileSelector(root))
            if not entry.is_file
        )
        records = []
        while block_names and len(records) < limit:
            records += reversed(self._block(block_names.pop()))
        return records[:limit]

    def _block(self, name: str) -> list[str]:
        fs, root = FileSystem.from_uri(self.uri)
        if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
            return []
        block = pq.read_table(
            f"{root}/{name}", filesystem=fs, partitioning=None, use_threads=False
        )
        return block.sort_by("offset")["record"].to_pylist()


def store_pages(
    raw_df: DataFrame, days: DayRange | None, path: str, block_size: int = PAGE_SIZE
) -> StoredPageClient:
    """Write raw records to a new directory in blocks, ordered by creation time and key with nulls last.

    Records are filtered and paginated per day if `days` is given, and stored as a single sequence otherwise.
    """
    selected_df = (
        filter_by_creation_day(raw_df, days, "_day")
        if days
        else raw_df.withColumn("_day", F.lit(_ALL_DAYS))
    )
    created_at = parse_timestamp_ntz(F.col("created_date"))
    records_df = selected_df.select(
        F.col("_day").cast("string").alias("day"),
        to_json_object(raw_df.columns).alias("record"),
        created_at.isNull().alias("undated"),
        created_at.alias("created_at"),
        F.col(KEY_COLUMN).isNull().alias("keyless"),
        KEY_COLUMN,
        F.monotonically_increasing_id().alias("arrival"),
    )
    sort_columns = ["undated", "created_at", "keyless", KEY_COLUMN, "arrival"]
    block_id = F.format_string("%s_%012d", "day", F.floor(F.col("offset") / block_size))
    with Scratch(raw_df.sparkSession) as scratch, parallel_small_writes(
        raw_df.sparkSession
    ):
        # `arrival` breaks ties between identical records. Materializing it keeps it stable across retries.
        numbered_df = with_running_aggregates(
            scratch.store(records_df, _RECORD_CODEC),
            ["day"],
            sort_columns,
            offset=preceding_count(),
        )
        # Numbering leaves consecutive records co-located, so each block gets few files without another shuffle.
        blocks_df = numbered_df.select("offset", "record", block_id.alias("block"))
        blocks_df.write.partitionBy("block").parquet(path, compression=_RECORD_CODEC)
    return StoredPageClient(
        re.sub("^s3a:", "s3:", StoragePath(raw_df.sparkSession, path).uri()), block_size
    )
