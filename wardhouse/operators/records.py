"""Parse JSON into raw rows, cast raw rows to the typed schema, and add lineage columns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.json_text import (
    extract_field_texts,
    is_valid_object,
    parse_object,
)
from wardhouse.functions.parsing import parse_as, parse_timestamp_ntz
from wardhouse.functions.times import timestamp_literal, format_timestamp
from wardhouse.schemas import KEY_COLUMN, REQUEST_COLUMNS


def with_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that downstream filters do not re-evaluate it."""
    return rows.withColumn(name, F.explode(F.array(expr)))


def parse_records(
    rows: DataFrame, json_text: Column, fields: Sequence[str]
) -> DataFrame:
    """Parse `fields` into string columns and add `readable`, which is true if the input is a single JSON object.

    Missing and null fields become null, strings are unquoted, and other values are returned as compact JSON with
    numbers exactly as written. All fields are null for malformed input.
    """
    record = F.col("_record")
    parsed = with_computed_once(rows, "_record", parse_object(json_text, fields))
    validated = parsed.withColumn("readable", is_valid_object(json_text, record))
    cleaned = validated.withColumn("_record", F.when(F.col("readable"), record))
    return cleaned.select(
        *rows.columns, "readable", *extract_field_texts("_record", fields)
    )


def creation_day() -> Column:
    """Return a raw row's creation date, or null if its creation timestamp is missing or cannot be parsed."""
    return parse_timestamp_ntz(F.col("created_date")).cast("date")


def filter_by_creation_day(
    raw: DataFrame, days: DayRange, day_column: str
) -> DataFrame:
    """Filter raw rows to those created within `days`, adding the creation date as `day_column`."""
    # Valid timestamps start with the date, so a string comparison can be pushed down to skip other days.
    candidates = raw.filter(
        F.col("created_date").between(str(days.first), f"{days.last}~")
    )
    return with_computed_once(candidates, day_column, creation_day()).filter(
        days.holds(F.col(day_column))
    )


def extract_lineage(
    partition_date: Column, dataset_id: str, extracted_at: datetime | Column
) -> dict[str, Column]:
    """Return the three raw lineage columns for a record extracted for `partition_date`."""
    return {
        "source_dataset_id": F.lit(dataset_id),
        "source_partition_date": partition_date.cast("string"),
        "etl_extracted_at_utc": format_timestamp(extracted_at),
    }


def typed_columns(raw: DataFrame) -> dict[str, Column]:
    """Return the cast expression for each typed column. Columns missing from `raw` are null."""
    raw_columns = set(raw.columns)
    return {
        column.typed: parse_as(
            (F.col(column.raw) if column.raw in raw_columns else F.lit(None)).cast(
                "string"
            ),
            column.kind,
        )
        for column in REQUEST_COLUMNS
    }


def to_typed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast to the typed schema, passing `keep` columns through. Invalid values become null; strings are unchanged."""
    return raw.select(
        *(expr.alias(name) for name, expr in typed_columns(raw).items()), *keep
    )


def drop_null_keys(rows: DataFrame) -> DataFrame:
    """Drop rows with a null key. The empty string is a valid key."""
    return rows.filter(F.col(KEY_COLUMN).isNotNull())


def with_load_metadata(
    typed: DataFrame, feed: str, loaded_at: datetime | Column
) -> DataFrame:
    """Convert typed rows to fact rows by adding the load timestamp and ingestion source."""
    load_timestamp = (
        timestamp_literal(loaded_at) if isinstance(loaded_at, datetime) else loaded_at
    )
    return typed.withColumns(
        {"etl_loaded_at": load_timestamp, "ingestion_source": F.lit(feed)}
    )
