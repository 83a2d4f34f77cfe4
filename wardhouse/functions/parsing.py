"""Strict parsers from raw strings to typed values. Malformed input becomes null and never fails a job.

Spark's built-in casts are too lenient: they accept `2025` as a timestamp and `41d` as a number, and silently drop
the time zone when casting to TIMESTAMP_NTZ. Each parser therefore validates the full string's format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column) -> Column:
    """Parse a valid date in YYYY-MM-DD format."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a TIMESTAMP_NTZ from a date with an optional time and no time zone."""
    return F.when(
        _is_full_match(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"),
        text.try_cast("timestamp_ntz"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp. Input without an offset is treated as UTC, regardless of the session time zone."""
    text_with_offset = (
        F.when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN), text
        )
        .when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(_is_full_match(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_offset.try_cast("timestamp")


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return F.when(
        _is_full_match(text, _NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


_PARSERS = {
    StringType(): lambda text: text,
    DateType(): parse_date,
    TimestampNTZType(): parse_timestamp_ntz,
    TimestampType(): parse_timestamp,
    DoubleType(): parse_double,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, which must be one of the types used by request columns."""
    return _PARSERS[data_type](text)
