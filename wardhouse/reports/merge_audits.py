"""Dry-run merge audits and source-to-fact reconciliation. None of these modify the fact table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.times import day_of
from wardhouse.operators.joins import prefilter_by_keys
from wardhouse.operators.records import drop_null_keys, to_typed
from wardhouse.operators.versions import max_per_group, get_latest_versions
from wardhouse.schemas import ATTRIBUTE_COLUMNS, KEY_COLUMN, EXTRACTED_AT_COLUMN


def _attributes_struct(name: str) -> Column:
    return F.struct(*ATTRIBUTE_COLUMNS).alias(name)


def _keys(raw_df: DataFrame) -> DataFrame:
    return to_typed(raw_df).select(KEY_COLUMN)


def _column_changed(name: str) -> Column:
    return ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))


def count_merge_outcomes(
    feeds: Mapping[str, DataFrame], fact_df: DataFrame
) -> DataFrame:
    """Count the raw rows that would be dropped, superseded, inserted or updated by merging each feed independently."""
    fact_row_count = fact_df.count()
    existing_keys_df = fact_df.select(KEY_COLUMN, F.lit(True).alias("stored"))

    def count_feed_outcomes(feed_name: str, raw_df: DataFrame) -> DataFrame:
        key_counts_df = (
            raw_df.groupBy(KEY_COLUMN)
            .count()
            .join(existing_keys_df, KEY_COLUMN, "left")
        )
        return key_counts_df.agg(
            F.lit(feed_name).alias("feed"),
            F.zeroifnull(F.sum("count")).alias("source_rows"),
            F.zeroifnull(
                F.sum(F.when(F.col(KEY_COLUMN).isNull(), F.col("count")))
            ).alias("null_key_rows"),
            F.count(KEY_COLUMN).alias("affected"),
            F.count("stored").alias("updated"),
        )

    inserted_count = F.col("affected") - F.col("updated")
    return reduce(
        DataFrame.unionByName, map(count_feed_outcomes, feeds.keys(), feeds.values())
    ).select(
        "feed",
        "source_rows",
        "null_key_rows",
        (F.col("source_rows") - F.col("null_key_rows") - F.col("affected")).alias(
            "superseded_rows"
        ),
        "affected",
        inserted_count.alias("inserted"),
        "updated",
        (inserted_count + fact_row_count).alias("fact_rows_after"),
    )


def find_stale_overwrites(raw_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Find fact rows that a merge would overwrite with a stream row whose extraction timestamp is older or null."""
    required_columns = [EXTRACTED_AT_COLUMN, "closed_at", "status"]
    latest_df = get_latest_versions(to_typed(raw_df), needed=required_columns).select(
        KEY_COLUMN, F.struct(*required_columns).alias("new")
    )
    new_extracted_at = F.col(f"new.{EXTRACTED_AT_COLUMN}")
    return (
        prefilter_by_keys(
            fact_df.filter(F.col(EXTRACTED_AT_COLUMN).isNotNull()), _keys(raw_df)
        )
        .join(latest_df, KEY_COLUMN)
        .filter(
            new_extracted_at.isNull() | (new_extracted_at < F.col(EXTRACTED_AT_COLUMN))
        )
        .select(
            KEY_COLUMN,
            "ingestion_source",
            F.col(EXTRACTED_AT_COLUMN).alias("fact_stamp"),
            new_extracted_at.alias("stream_stamp"),
            F.col("status").alias("fact_status"),
            F.col("new.status").alias("stream_status"),
            (F.col("closed_at").isNotNull() & F.col("new.closed_at").isNull()).alias(
                "loses_closure"
            ),
        )
    )


def change_feed(raw_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Preview a merge, returning each incoming request's change type, changed columns, and old and new creation dates."""
    latest_df = get_latest_versions(to_typed(raw_df), needed=ATTRIBUTE_COLUMNS).select(
        KEY_COLUMN, _attributes_struct("new")
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(_column_changed(name), name) for name in ATTRIBUTE_COLUMNS)
    )
    existing_df = prefilter_by_keys(fact_df, _keys(raw_df)).select(
        KEY_COLUMN, _attributes_struct("old")
    )
    diff_df = latest_df.join(existing_df, KEY_COLUMN, "left").withColumn(
        "changed", changed_columns
    )
    is_new = F.col("old").isNull()
    is_changed = F.col("changed") != ""
    return diff_df.select(
        KEY_COLUMN,
        F.when(is_new, "insert")
        .when(is_changed, "update")
        .otherwise("unchanged")
        .alias("change_type"),
        F.when(~is_new & is_changed, F.col("changed")).alias("changed_columns"),
        day_of("old.created_at").alias("old_day"),
        day_of("new.created_at").alias("new_day"),
    )


def reconcile(
    source_df: DataFrame, fact_df: DataFrame, source_date_range: DayRange
) -> DataFrame:
    """Return discrepancies between a raw source snapshot and the fact table, with the day to reload for each request.

    A fact row is reported as missing in the source only if it was created within the date range the source covers.
    """
    aggregates = [
        F.count("*").alias("source_rows"),
        F.min(day_of("created_at")).alias("source_day"),
    ]
    deduplicated_df = max_per_group(
        drop_null_keys(to_typed(source_df)),
        [KEY_COLUMN],
        ATTRIBUTE_COLUMNS,
        *aggregates,
    )
    diff_df = (
        deduplicated_df.select(
            KEY_COLUMN, "source_rows", "source_day", _attributes_struct("new")
        )
        .join(fact_df.select(KEY_COLUMN, _attributes_struct("old")), KEY_COLUMN, "full")
        .select(
            KEY_COLUMN,
            F.zeroifnull("source_rows").alias("source_rows"),
            "source_day",
            F.col("old").isNotNull().alias("in_fact"),
            day_of("old.created_at").alias("fact_day"),
            sum(_column_changed(name).cast("long") for name in ATTRIBUTE_COLUMNS).alias(
                "differences"
            ),
        )
    )
    finding = (
        F.when(F.col("source_rows") > 1, "repeated_in_source")
        .when(~F.col("in_fact"), "missing_in_fact")
        .when(
            F.col("source_rows") == 0,
            F.when(source_date_range.holds(F.col("fact_day")), "missing_in_source"),
        )
        .when(F.col("differences") > 0, "differs")
    )
    return diff_df.filter(finding.isNotNull()).select(
        KEY_COLUMN,
        finding.alias("finding"),
        "source_rows",
        F.when(finding == "differs", F.col("differences")).alias("differing_columns"),
        F.coalesce("source_day", "fact_day").alias("reload_day"),
    )
