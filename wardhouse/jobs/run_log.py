"""Process a scheduler's log of daily runs whose rows have already been extracted.

The log has `run_id`, `logical_date`, `target_date` and `started_at` columns. Staged rows are raw rows with a `run_id`.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.json_text import to_json_object
from wardhouse.functions.parsing import parse_date
from wardhouse.jobs.merge import upsert_fact
from wardhouse.operators.gates import count_keys
from wardhouse.operators.joins import broadcast_if_small
from wardhouse.operators.records import with_load_metadata, to_typed
from wardhouse.operators.versions import max_per_group, get_last_loaded_versions
from wardhouse.schemas import BATCH, KEY_COLUMN, RAW_COLUMNS
from wardhouse.sources.lake import Lake
from wardhouse.sources.scratch import checkpoint
from wardhouse.sources.tables import DatePartitionedTable
from wardhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_ORDER = ("started_at", "run_id")
MERGED = "merged"


def run_day() -> Column:
    """Return the date a run loads: the `target_date` override if set, otherwise `logical_date`. Null means invalid."""
    override = F.col("target_date")
    return F.when(override != "", parse_date(override)).otherwise(F.col("logical_date"))


def evaluate_runs(runs_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add `run_day`, `staged_rows` and `outcome` to each run. The outcome is `merged` or the first validation failure."""
    outcome = (
        F.when(F.col("run_day").isNull(), "bad_date")
        .when(F.col("staged_rows") == 0, "empty")
        .when(F.col("null_keys") > 0, "null_key")
        .when(F.col("distinct_keys") < F.col("staged_rows"), "repeated_key")
        .otherwise(MERGED)
    )
    run_counts_df = runs_df.withColumn("run_day", run_day()).join(
        count_keys(staged_df, "run_id"), "run_id", "left"
    )
    return run_counts_df.fillna(0, ["staged_rows"]).select(
        *runs_df.columns, "run_day", "staged_rows", outcome.alias("outcome")
    )


def preview_runs(
    runs_df: DataFrame, staged_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return each run's outcome and expected insert and update counts without performing the merge."""
    evaluated_df = checkpoint(evaluate_runs(runs_df, staged_df))
    first_runs_df = (
        _mergeable_rows(evaluated_df, staged_df)
        .groupBy(KEY_COLUMN)
        .agg(F.min(F.struct(*RUN_ORDER)).alias("first"))
    )
    insert_counts_df = (
        first_runs_df.join(fact_df, KEY_COLUMN, "left_anti")
        .groupBy("first.run_id")
        .count()
    )
    inserted = F.coalesce("count", F.lit(0))
    updated = F.when(
        F.col("outcome") == MERGED, F.col("staged_rows") - inserted
    ).otherwise(0)
    return evaluated_df.join(insert_counts_df, "run_id", "left").select(
        "run_id",
        "run_day",
        "staged_rows",
        "outcome",
        inserted.alias("inserted"),
        updated.alias("updated"),
    )


def recorded_runs_table(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the table of processed runs and their outcomes."""
    schema = "run_id bigint, logical_date date, started_at timestamp, run_day date, staged_rows bigint, outcome string"
    return warehouse.monthly_table(
        "recorded_runs", schema, F.col("logical_date"), RUN_ORDER
    )


def process_pending_runs(
    warehouse: Warehouse,
    runs_df: DataFrame,
    staged_df: DataFrame,
    stop_after: int | None = None,
) -> int:
    """Process all unrecorded runs, or the earliest `stop_after` of them, and return the number processed.

    A single merge takes each key from the last valid run containing it, which is equivalent to applying the runs in
    start order. Outcomes are recorded only after the merge, so an interruption in between just repeats it on retry.
    """
    runs_table = recorded_runs_table(warehouse)
    runs_table.create()
    pending_df = runs_df.join(runs_table.read(), "run_id", "left_anti")
    if stop_after is not None:
        pending_df = pending_df.orderBy(*RUN_ORDER).limit(stop_after)
    pending_df = checkpoint(pending_df)
    staged_df = staged_df.join(
        broadcast_if_small(pending_df.select("run_id")), "run_id", "left_semi"
    )
    evaluated_df = checkpoint(evaluate_runs(pending_df, staged_df))

    latest_df = get_last_loaded_versions(
        to_typed(_mergeable_rows(evaluated_df, staged_df), keep=RUN_ORDER), RUN_ORDER
    )
    upsert_fact(warehouse, with_load_metadata(latest_df, BATCH, F.col("started_at")))
    processed_count = runs_table.upsert(evaluated_df, ["run_id"]).affected
    log.info("recorded %d runs", processed_count)
    return processed_count


def republish_runs(lake: Lake, runs_df: DataFrame, staged_df: DataFrame) -> None:
    """Overwrite each daily lake partition from the latest run that extracted rows for it, bypassing quality gates."""
    nonempty_runs_df = runs_df.join(
        staged_df.select("run_id").distinct(), "run_id"
    ).withColumn("folder_day", run_day())
    latest_runs_df = checkpoint(
        max_per_group(
            nonempty_runs_df.dropna(subset="folder_day"), ["folder_day"], RUN_ORDER
        )
    )
    records_df = staged_df.join(broadcast_if_small(latest_runs_df), "run_id")
    lake.publish(
        records_df.select(
            "folder_day", to_json_object(RAW_COLUMNS, with_nulls=True).alias("line")
        )
    )


def _mergeable_rows(evaluated_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    return staged_df.join(
        broadcast_if_small(
            evaluated_df.filter(F.col("outcome") == MERGED).select(*RUN_ORDER)
        ),
        "run_id",
    )
