"""Rebuild overwritten fact table history from typed versions, ignoring those without a key or extraction timestamp."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.times import MICROS_PER_HOUR, timestamp_literal
from wardhouse.operators.records import to_typed
from wardhouse.operators.running import (
    preceding_max,
    preceding_count,
    with_running_aggregates,
)
from wardhouse.operators.versions import get_latest_versions
from wardhouse.schemas import KEY_COLUMN, EXTRACTED_AT_COLUMN, TYPED_COLUMNS
from wardhouse.sources.scratch import checkpoint

_END_OF_TIME = 2**63 - 1


def union_versions(fact_df: DataFrame, raw_feeds: Iterable[DataFrame]) -> DataFrame:
    """Union the record versions available in the fact table and the given staged feeds."""
    return reduce(
        DataFrame.unionByName, map(to_typed, raw_feeds), fact_df.select(*TYPED_COLUMNS)
    )


def _state_struct() -> Column:
    """Build a version's state struct, timestamp first so that the max over preceding rows is the previous version."""
    return F.struct("micros", "status", "agency")


def _detect_changes(
    versions_df: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep each request's first version, flagged `is_first`, and every version in which a tracked column changes."""
    deduplicated_df = get_latest_versions(
        versions_df.filter(F.col(EXTRACTED_AT_COLUMN).isNotNull()),
        [EXTRACTED_AT_COLUMN],
        ["status", "agency"],
    )
    timeline_df = checkpoint(
        deduplicated_df.select(
            KEY_COLUMN,
            F.unix_micros(EXTRACTED_AT_COLUMN).alias("micros"),
            "status",
            "agency",
        )
    )
    with_previous_df = with_running_aggregates(
        timeline_df, [KEY_COLUMN], ["micros"], before=preceding_max(_state_struct())
    )
    is_changed = F.struct(*tracked_columns) != F.struct(
        *(f"before.{name}" for name in tracked_columns)
    )
    flagged_df = with_previous_df.withColumn("is_first", F.col("before").isNull())
    return checkpoint(flagged_df.filter(F.col("is_first") | is_changed).drop("before"))


def _get_transitions(versions_df: DataFrame, tracked_column: str) -> DataFrame:
    """Return each change to a column, with the previous state (`before`) and that state's duration (`hours`)."""
    changes_df = with_running_aggregates(
        _detect_changes(versions_df, [tracked_column]),
        [KEY_COLUMN],
        ["micros"],
        before=preceding_max(_state_struct()),
    )
    return changes_df.filter(~F.col("is_first")).withColumn(
        "hours", (F.col("micros") - F.col("before.micros")) / MICROS_PER_HOUR
    )


def status_periods(versions_df: DataFrame) -> DataFrame:
    """Return numbered SCD Type 2 periods of status and agency per request. The current period has a null `valid_to`."""
    # Each change closes the previous period, and an extra sentinel row per request closes the final period.
    boundaries = F.when(
        F.col("is_first"), F.array("micros", F.lit(_END_OF_TIME))
    ).otherwise(F.array("micros"))
    boundaries_df = _detect_changes(versions_df, ["status", "agency"]).withColumn(
        "micros", F.explode(boundaries)
    )
    periods_df = with_running_aggregates(
        boundaries_df,
        [KEY_COLUMN],
        ["micros"],
        period=preceding_max(_state_struct()),
        period_number=preceding_count(),
    )
    return periods_df.filter("period_number > 0").select(
        KEY_COLUMN,
        "period_number",
        "period.status",
        "period.agency",
        F.timestamp_micros("period.micros").alias("valid_from"),
        F.timestamp_micros(F.nullif("micros", F.lit(_END_OF_TIME))).alias("valid_to"),
    )


def status_transitions(versions_df: DataFrame) -> DataFrame:
    """Count status transitions by the agency assigned at the time, with mean and max hours in the previous status."""
    return (
        _get_transitions(versions_df, "status")
        .groupBy(
            "agency",
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(KEY_COLUMN).alias("requests"),
            F.avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def count_reassignments(versions_df: DataFrame) -> DataFrame:
    """Count reassignments between agencies, with the mean hours a request spent with the previous agency."""
    return (
        _get_transitions(versions_df, "agency")
        .groupBy(
            F.col("before.agency").alias("from_agency"),
            F.col("agency").alias("to_agency"),
        )
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct(KEY_COLUMN).alias("requests"),
            F.avg("hours").alias("mean_hours"),
        )
    )


def count_requests_as_of(versions_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Count each agency's known and open requests using only versions extracted before 00:00 UTC on each given day.

    Versions are first deduplicated to the latest between consecutive cutoffs, leaving at most one per request and day.
    """
    days = sorted(set(days))
    cutoffs = [timestamp_literal(datetime.combine(day, time(), UTC)) for day in days]
    first_visible_index = sum(
        (F.col(EXTRACTED_AT_COLUMN) >= cutoff).cast("int") for cutoff in cutoffs
    )
    visible_df = versions_df.filter(
        F.col(EXTRACTED_AT_COLUMN) < cutoffs[-1]
    ).withColumn("first", first_visible_index)
    latest_df = get_latest_versions(visible_df, ["first"], ["closed_at", "agency"])
    superseded_index = F.lead("first", default=len(days)).over(
        Window.partitionBy(KEY_COLUMN).orderBy("first")
    )
    valid_days = F.slice(
        F.array(*map(F.lit, days)),
        F.col("first") + 1,
        superseded_index - F.col("first"),
    )
    return (
        latest_df.withColumn("days", valid_days)
        .withColumn("as_of_day", F.explode("days"))
        .groupBy("as_of_day", "agency")
        .agg(
            F.count("*").alias("known_requests"),
            F.count_if(F.col("closed_at").isNull()).alias("open_requests"),
        )
    )
