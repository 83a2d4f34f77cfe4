"""Date parsing, date ranges and run timestamps for jobs."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_day(day: date | str) -> date:
    """Parse a date or a valid YYYY-MM-DD string. Raise `ValueError` for anything else."""
    text = str(day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"{day!r} is not a day written as YYYY-MM-DD")
    return date.fromisoformat(text)


def read_clock(clock: datetime | None = None) -> datetime:
    """Return `clock` converted to UTC, or the current UTC time if it is not set."""
    if clock is None:
        return datetime.now(UTC)
    if clock.tzinfo is None:
        raise ValueError("a job's clock needs a time zone")
    return clock.astimezone(UTC)


@dataclass(frozen=True)
class DayRange:
    """A date range, inclusive at both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the range {self.first} to {self.last} is reversed")

    @classmethod
    def of(cls, first: date | str, last: date | str | None = None) -> "DayRange":
        """Validate the bounds and build a range. `last` defaults to `first`."""
        return cls(parse_day(first), parse_day(first if last is None else last))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def holds(self, day: Column) -> Column:
        """Check whether a date column falls within the range."""
        return day.between(F.lit(self.first), F.lit(self.last))

    def frame(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return a DataFrame with one row per date in the range."""
        offsets = spark.range(0, len(self), numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias(col_name)
        )
