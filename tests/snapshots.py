"""Generate a synthetic snapshot with a high rate of ties, nulls, duplicates and boundary values."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardhouse.plans.snapshot import TABLE_SCHEMAS
from wardhouse.schemas import RAW_PAYLOAD_COLUMNS, REQUEST_COLUMNS
from wardhouse.session import as_schema

SOURCE_COLUMNS = (
    ", ".join(f"{name} string" for name in (*RAW_PAYLOAD_COLUMNS, "incident_address"))
    + ", location struct<type: string, coordinates: array<double>>"
)

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [None, "", "Noise", "noise ", "～", "\U0001f6a7"]
VALID_COORDINATES = [
    (41.3, -52.2),
    (41.3, -52.2),
    (41.3005, -52.2),
    (41.305, -52.205),
    (0.0, 7.0),
    (-0.0, 7.0),
    (-90.0, 180.0),
]
INVALID_COORDINATES = [(0.0, 0.0), (None, 7.0), (413.0, -52.2), (float("nan"), 7.0)]
DAYS = [
    datetime(2025, 8, 12),
    datetime(2025, 3, 9),
    datetime(2025, 11, 24),
    datetime(2024, 12, 31, 23),
]
EDGE_CASE_DAYS = [
    datetime(2019, 12, 31),
    datetime(2020, 1, 1),
    datetime(2030, 12, 31, 23),
    datetime(2024, 8, 1),
    None,
]
EXTREME_TIMES = ["0001-01-01T00:00:00", "9999-12-31T23:59:59"]
MICROSECOND = timedelta(microseconds=1)
DURATIONS = [
    timedelta(hours=hours) + micros * MICROSECOND
    for hours in (0, 1, 2, 168, 720)
    for micros in (-1, 0, 0, 1)
]
TIMESTAMPS = [
    datetime(2025, 12, day, tzinfo=UTC) - offset
    for day in (1, 8, 29)
    for offset in (MICROSECOND, timedelta())
]


def write_snapshot(output_dir, size, seed=0):
    """Write all snapshot tables as Parquet, with row counts scaled by `size`."""
    rng = random.Random(seed)
    keys = [*TEXTS[1:], *map(str, range(size))]
    tables = {
        "fact_requests": [_random_fact_row(rng, key) for key in keys[:size]],
        "legacy_fact": [_random_fact_row(rng, key) for key in keys[: size // 4]],
        "api_requests": list(_random_source_rows(rng, keys, size)),
        "batch_runs": [_random_run(rng, run_id) for run_id in range(size // 10)],
        "daily_staging": [
            _random_staged_row(rng, keys, rng.randrange(2, size // 8))
            for _ in range(size)
        ],
        "lake_lines": [_random_lake_line(rng, keys) for _ in range(size // 2)],
        "stream_staging": [
            _random_raw_row(rng, _random_key(rng, keys[:40])) for _ in range(size)
        ],
        "queue_messages": [
            _random_delivery(rng, keys[:60], message_id) for message_id in range(size)
        ],
    }
    tables["queue_messages"] += [
        _extreme_delivery(index) for index in range(min(size, 4))
    ]
    for name in ("stream_staging", "queue_messages"):
        tables[name] += tables[name][::5]
    for name, rows in tables.items():
        schema = to_arrow_schema(as_schema(TABLE_SCHEMAS[name] or SOURCE_COLUMNS))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def _random_key(rng, keys):
    return None if rng.random() < 0.02 else rng.choice(keys)


def _random_typed_row(rng, key):
    def add_random_duration(timestamp, null_rate):
        return (
            timestamp + rng.choice(DURATIONS)
            if timestamp and rng.random() >= null_rate
            else None
        )

    created = add_random_duration(rng.choice(DAYS * 10 + EDGE_CASE_DAYS), 0)
    latitude, longitude = rng.choice(VALID_COORDINATES * 4 + INVALID_COORDINATES)
    return {
        "unique_key": key,
        "created_at": created,
        "closed_at": add_random_duration(created or DAYS[0], 0.4),
        "due_at": add_random_duration(created or DAYS[0], 0.3),
        **{
            name: rng.choice(TEXTS[:3])
            for name in ("agency", "status", "borough", "incident_zip")
        },
        **{
            name: rng.choice(TEXTS)
            for name in ("complaint_type", "community_board", "resolution_description")
        },
        "latitude": latitude,
        "longitude": longitude,
        "source_dataset_id": "made-up",
        "source_partition_date": rng.choice(
            [created and created.date()] * 8 + [None, date(2025, 8, 12)]
        ),
        "etl_extracted_at": rng.choice([*TIMESTAMPS, None]),
    }


def _random_fact_row(rng, key):
    ingestion_source = rng.choice([None, "batch", "streaming"])
    return _random_typed_row(rng, key) | {
        "etl_loaded_at": TIMESTAMPS[0],
        "ingestion_source": ingestion_source,
    }


def _random_raw_row(rng, key):
    def to_raw_string(value):
        if value is None or isinstance(value, str):
            return value
        return rng.choice([str(value), str(value).replace(" ", "T")] * 15 + ["", "N/A"])

    typed_row = _random_typed_row(rng, key)
    return {
        column.raw: to_raw_string(typed_row.get(column.typed))
        for column in REQUEST_COLUMNS
    }


def _random_source_rows(rng, keys, size):
    for key in keys[size // 3 : size + size // 50]:
        point = {
            "type": "Point",
            "coordinates": rng.choice([[], [None], [-52.5, 1e-7], None]),
        }
        extra_fields = {
            "incident_address": rng.choice(TEXTS),
            "location": rng.choice([None, point]),
        }
        yield _random_raw_row(rng, key) | extra_fields
    for key in [None, *keys[-12:] * 2][:size]:
        yield _random_raw_row(rng, key) | {
            "created_date": f"2025-05-{rng.randint(10, 20)}"
        }


def _random_run(rng, run_id):
    override = rng.choice([None, "", "", "2025-08-12", "2025-03-09", "2025-02-30"])
    logical_date = date(2025, 11, rng.randint(20, 28))
    return {
        "run_id": run_id,
        "logical_date": logical_date,
        "target_date": override,
        "started_at": rng.choice(TIMESTAMPS),
    }


def _random_staged_row(rng, keys, run_id):
    row = _random_raw_row(rng, _random_key(rng, keys))
    return (
        row
        | {
            name: row[name] or ""
            for name in ("source_partition_date", "etl_extracted_at_utc")
        }
        | {"run_id": run_id}
    )


def _random_json_text(rng, record):
    fields = {
        name: value
        for name, value in record.items()
        if value is not None or rng.random() < 0.1
    }
    if (fields.get("unique_key") or "").isdigit() and rng.random() < 0.2:
        fields |= {
            "unique_key": int(fields["unique_key"]),
            "extra": rng.choice([[1], {"a": 1}, True, 1.5, "5"]),
        }
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [text] * 100 + ["", "null", "{}", text[:40], text * 2, f"[{text}]"]
    )


def _random_lake_line(rng, keys):
    day = date(2025, 11, rng.randrange(1, 30, 2))
    return {
        "folder_day": day,
        "line": _random_json_text(rng, _random_raw_row(rng, _random_key(rng, keys))),
    }


def _random_delivery(rng, keys, message_id):
    row = _random_raw_row(rng, _random_key(rng, keys))
    body = _random_json_text(
        rng, row | {"streamed_at_utc": row["etl_extracted_at_utc"]}
    ).encode()
    published_at = rng.choice(TIMESTAMPS) + rng.choice(DURATIONS)
    return {
        "message_id": message_id,
        "published_at": published_at,
        "body": rng.choice([body] * 60 + [b"\xff" + body]),
    }


def _extreme_delivery(index):
    timestamp = EXTREME_TIMES[index % 2]
    fields = {
        "unique_key": str(index),
        "created_date": timestamp,
        "closed_date": timestamp,
        "streamed_at_utc": "2026-01-01",
    }
    body = json.dumps(fields | {"incident_zip": "", "complaint_type": "Noise"}).encode()
    return {"message_id": -1 - index, "published_at": TIMESTAMPS[0], "body": body}
