"""Service request sources for the batch feed."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.json_text import to_json_object
from wardhouse.functions.parsing import parse_timestamp_ntz
from wardhouse.operators.records import filter_by_creation_day, with_computed_once
from wardhouse.schemas import KEY_COLUMN

# Columns that break ties on creation time when selecting the latest records.
RECENCY_TIEBREAKERS = (KEY_COLUMN, "agency", "complaint_type", "status")


class RequestSource(Protocol):
    """A source that returns each service request as `record`, a JSON string of all fields, including unknown ones."""

    def read_days(self, days: DayRange) -> DataFrame:
        """Return `day` and `record` for the requests created on `days`. The result is stable across evaluations."""

    def read_newest(self, limit: int) -> DataFrame:
        """Return `record` for the most recently created requests."""


class TableSource:
    """A source backed by a table of raw records, such as a bulk export."""

    def __init__(self, raw_df: DataFrame) -> None:
        self.raw = raw_df

    def read_days(self, days: DayRange) -> DataFrame:
        """Return `day` and `record` for the requests created on `days`."""
        return filter_by_creation_day(self.raw, days, "_day").select(
            F.col("_day").alias("day"), self._record()
        )

    def read_newest(self, limit: int) -> DataFrame:
        """Return `record` for the most recently created requests."""
        return get_latest_requests(self.raw, limit).select(self._record())

    def _record(self) -> Column:
        return to_json_object(self.raw.columns).alias("record")


def get_recency_order() -> list[Column]:
    """Return the sort order used by `get_latest_requests`."""
    return [F.desc("created_at"), *map(F.asc_nulls_last, RECENCY_TIEBREAKERS)]


def get_latest_requests(raw_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` raw rows with a parseable creation time, added as `created_at`, newest first."""
    parsed_df = with_computed_once(
        raw_df, "created_at", parse_timestamp_ntz(F.col("created_date"))
    )
    return (
        parsed_df.filter(F.col("created_at").isNotNull())
        .orderBy(*get_recency_order())
        .limit(limit)
    )
