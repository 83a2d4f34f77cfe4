"""Extract source records into the raw lake, adding lineage metadata."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import DayRange, read_clock
from wardhouse.functions.json_text import append_json_fields
from wardhouse.functions.times import floor_div
from wardhouse.operators.records import extract_lineage
from wardhouse.schemas import DATASET_ID
from wardhouse.session import create_local_df
from wardhouse.sources.lake import Lake
from wardhouse.sources.paged import PAGE_SIZE
from wardhouse.sources.requests import RequestSource

log = logging.getLogger(__name__)


def build_manifest(counts_df: DataFrame, days: DayRange, lake: Lake) -> DataFrame:
    """Expand (`day`, `count`) rows into a manifest of every day's row count, page requests and lake location."""
    row_count = F.coalesce("count", F.lit(0))
    all_days_df = days.frame(lake.spark, "day").join(counts_df, "day", "left")
    return all_days_df.select(
        F.col("day").alias("target_date"),
        row_count.alias("row_count"),
        (floor_div(row_count, PAGE_SIZE) + 1).alias("page_requests"),
        F.when(row_count > 0, "ok").otherwise("empty").alias("outcome"),
        F.when(row_count > 0, lake.location(F.col("day"))).alias("lake_location"),
    )


def extract(
    source: RequestSource,
    lake: Lake,
    first: date | str,
    last: date | str | None = None,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> DataFrame:
    """Extract a day or a date range to the lake and return the manifest.

    All fields are preserved, including those outside the warehouse schema. A day with no records is logged as an
    error and flagged in the manifest. No data is written for it, so any earlier extract of that day is retained.
    Unless `clock` is given, records from a paginated source are timestamped with the fetch time of their page.
    """
    days = DayRange.of(first, last)
    records_df = source.read_days(days)
    extracted_at = (
        F.col("fetched_at")
        if clock is None and "fetched_at" in records_df.columns
        else read_clock(clock)
    )
    json_line = append_json_fields(
        F.col("record"), extract_lineage(F.col("day"), dataset_id, extracted_at)
    )
    counts_by_day = lake.publish(
        records_df.select(F.col("day").alias("folder_day"), json_line.alias("line"))
    )
    counts_df = create_local_df(
        lake.spark, counts_by_day.items(), "day date, count bigint"
    )
    lake.write_manifest(days, build_manifest(counts_df, days, lake))
    if empty_days := [str(day) for day in days if day not in counts_by_day]:
        log.error("the source has no records for %s", ", ".join(empty_days))
    return lake.manifest(days)
