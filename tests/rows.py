"""Helpers for building small test inputs. All requests, messages and malformed text in the tests are synthetic."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

from wardhouse import schemas
from wardhouse.operators.records import with_load_metadata, to_typed
from wardhouse.session import create_local_df
from wardhouse.sources.queue import FolderQueue

EARLIER = datetime(2025, 1, 1, tzinfo=UTC)
NOW = datetime(2025, 6, 1, tzinfo=UTC)
FIRST, SECOND, THIRD = (f"2025-02-0{day}T00:00:00+00:00" for day in (1, 2, 3))


def make_request(key, created="2025-01-15T10:00:00", stamp=FIRST, **fields):
    """Build one version of a request as a dict of raw fields."""
    lineage = {
        "source_partition_date": created and created[:10],
        "etl_extracted_at_utc": stamp,
    }
    return {"unique_key": key, "created_date": created, **lineage, **fields}


def frame(spark, records, schema):
    """Build a DataFrame from dicts, filling missing fields with null."""
    return create_local_df(
        spark,
        ([record.get(name) for name in schema.names] for record in records),
        schema,
    )


def make_raw_rows(spark, *requests):
    """Build a DataFrame of requests with the raw schema."""
    return frame(spark, requests, schemas.RAW_SCHEMA)


def make_source_rows(spark, *requests):
    """Build rows in the source format, without lineage columns."""
    return make_raw_rows(spark, *requests).select(*schemas.RAW_PAYLOAD_COLUMNS)


def make_fact_rows(spark, *requests):
    """Build fact rows as if written by an earlier batch load."""
    return with_load_metadata(
        to_typed(make_raw_rows(spark, *requests)), schemas.BATCH, EARLIER
    )


def lake_lines(spark, lines_by_day):
    """Build a DataFrame of lake lines from request dicts or raw strings."""
    lines = [
        (day, line if isinstance(line, str) else json.dumps(line))
        for day, lines in lines_by_day.items()
        for line in lines
    ]
    return create_local_df(spark, lines, "folder_day date, line string")


def make_message(key, created="2025-01-15T10:00:00", stamp=FIRST, **fields):
    """Build a JSON-encoded message body."""
    return json.dumps(
        {"unique_key": key, "created_date": created, "streamed_at_utc": stamp, **fields}
    ).encode()


def deliveries(spark, *messages):
    """Build a deliveries DataFrame from (message id, body) pairs, all with the same publish timestamp."""
    return create_local_df(
        spark,
        ((message_id, NOW, body) for message_id, body in messages),
        schemas.DELIVERY_SCHEMA,
    )


def enqueue_batch(warehouse, *messages):
    """Append one micro-batch to the warehouse's queue and return the queue."""
    queue = FolderQueue(warehouse.spark, warehouse.path("queue"), files_per_batch=1)
    queue.deliveries.append(deliveries(warehouse.spark, *messages).coalesce(1))
    return queue


@contextmanager
def corrupt_partitions(tables, partitions):
    """Temporarily corrupt the data pages of matching partitions. Footers stay intact, so only row reads fail."""
    files_per_table = [
        list(Path(table).glob(f"*={partitions}/*.parquet")) for table in tables
    ]
    assert all(files_per_table)
    originals = {file: file.read_bytes() for files in files_per_table for file in files}
    for file, content in originals.items():
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4].ljust(footer_start, b"\xff") + content[footer_start:]
        )
    yield
    for file, content in originals.items():
        assert file.exists()
        file.write_bytes(content)


def values(df, *columns):
    """Collect columns as sorted tuples (scalars for one column), casting date and timestamp_ntz to string."""
    dtypes = dict(df.dtypes)
    projection = [
        df[name].cast("string") if dtypes[name] in ("date", "timestamp_ntz") else name
        for name in columns
    ]
    table = df.select(*projection).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return sorted_rows if columns[1:] else [value for (value,) in sorted_rows]
