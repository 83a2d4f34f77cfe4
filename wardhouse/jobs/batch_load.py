"""End-to-end batch pipeline: source, lake, staging, staging quality gate, merge, warehouse quality gate.

A daily load is a single-day backfill. Each step processes the whole date range at once, so a year needs barely more
Spark jobs than a day. The fact table and gate results are the same as if each day were loaded in turn, in date order.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import read_clock
from wardhouse.jobs.extract import extract
from wardhouse.jobs.merge import upsert_fact
from wardhouse.jobs.staging import stage_from_lake
from wardhouse.operators.gates import (
    STAGING_RULES,
    WAREHOUSE_RULES,
    check_staging,
    check_warehouse,
    daily_changes,
    failed_rules,
)
from wardhouse.operators.records import with_load_metadata, to_typed
from wardhouse.operators.versions import deduplicate_versions, get_last_loaded_versions
from wardhouse.schemas import BATCH, DATASET_ID
from wardhouse.session import create_local_df
from wardhouse.sources.requests import RequestSource
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.tables import ParquetTable, UpsertResult
from wardhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Steps at which a day's load can fail. Of the failed days, only those that fail the last step have been merged.
EXTRACT = "extract"
STAGING_GATE = "staging_gate"
WAREHOUSE_GATE = "warehouse_gate"


class DayOutcome(NamedTuple):
    """The outcome of loading a single day."""

    day: date
    staged_rows: int
    failed_step: str | None = None
    failed_rules: tuple[str, ...] = ()

    def judged(self, step: str, violated_rules: tuple[str, ...]) -> "DayOutcome":
        """Return a copy marked as failed at `step` if any rules were violated, otherwise this outcome unchanged."""
        return (
            self._replace(failed_step=step, failed_rules=violated_rules)
            if violated_rules
            else self
        )


class LoadFailedError(RuntimeError):
    """Raised when at least one day of a load is empty or fails a quality gate."""


@dataclass(frozen=True)
class LoadReport:
    """The per-day outcomes and the upsert result of a load."""

    days: tuple[DayOutcome, ...]
    merge: UpsertResult

    @property
    def failures(self) -> list[DayOutcome]:
        """Return the outcomes of the days that failed at any step."""
        return [outcome for outcome in self.days if outcome.failed_step]

    @property
    def skipped_days(self) -> list[date]:
        """Return the days that were not merged."""
        return [
            outcome.day
            for outcome in self.failures
            if outcome.failed_step != WAREHOUSE_GATE
        ]

    def describe_failures(self) -> str:
        """Summarize failures grouped by step and failed rules, with each group's day count and date range."""
        days_by_cause: dict[str, list[date]] = {}
        for day, _, step, rules in self.failures:
            days_by_cause.setdefault(f"{step} ({', '.join(rules)})", []).append(day)
        return "; ".join(
            f"{cause} failed on "
            + (
                f"{len(days)} days from {days[0]} to {days[-1]}"
                if days[1:]
                else str(days[0])
            )
            for cause, days in days_by_cause.items()
        )

    def raise_if_failed(self) -> None:
        """Raise `LoadFailedError` if any day failed, so that a caller such as a scheduler task fails too."""
        if self.failures:
            raise LoadFailedError(self.describe_failures())


def load_log_table(warehouse: Warehouse) -> ParquetTable:
    """Return the audit table to which every load appends its per-day outcomes."""
    schema = "loaded_at timestamp, day date, staged_rows bigint, failed_step string, failed_rules array<string>"
    return warehouse.table("load_log", schema)


def load_day(
    warehouse: Warehouse,
    source: RequestSource,
    scheduled_day: date | str,
    override: date | str | None = None,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> LoadReport:
    """Load the scheduled day, or the `override` day if it is non-empty."""
    day = override or scheduled_day
    return backfill(warehouse, source, day, day, clock=clock, dataset_id=dataset_id)


def backfill(
    warehouse: Warehouse,
    source: RequestSource,
    first: date | str,
    last: date | str,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> LoadReport:
    """Load a date range. Days that are empty or fail the staging gate are skipped entirely; the rest still load."""
    manifest = extract(
        source, warehouse.lake, first, last, clock=clock, dataset_id=dataset_id
    )
    return _load_from_lake(
        warehouse,
        dict(manifest.select("target_date", "row_count").collect()),
        read_clock(clock),
    )


def rebuild_from_lake(
    warehouse: Warehouse, *, clock: datetime | None = None
) -> LoadReport:
    """Load every day in the lake without calling the source. A day with a malformed line fails the staging gate."""
    warehouse.fact.create()
    lines_per_day = warehouse.lake.lines().groupBy("folder_day").count()
    return _load_from_lake(warehouse, dict(lines_per_day.collect()), read_clock(clock))


def _load_from_lake(
    warehouse: Warehouse, expected_counts: dict[date, int], loaded_at: datetime
) -> LoadReport:
    outcomes = [
        DayOutcome(day, 0, EXTRACT, ("not_empty",))
        for day, count in expected_counts.items()
        if not count
    ]
    staging_outcomes = _stage_and_check(
        warehouse, {day: count for day, count in expected_counts.items() if count}
    )
    outcomes += [outcome for outcome in staging_outcomes if outcome.failed_step]

    upsert_result = UpsertResult()
    if passed_outcomes := [
        outcome for outcome in staging_outcomes if not outcome.failed_step
    ]:
        valid_df = warehouse.daily_staging.read().filter(
            F.col("folder_day").isin([str(outcome.day) for outcome in passed_outcomes])
        )
        versions_df = to_typed(valid_df, keep=["folder_day"])
        warehouse.fact.create()
        with Scratch(warehouse.spark) as scratch:
            changes_df = None
            if len(passed_outcomes) > 1:
                changes_df = scratch.store(
                    daily_changes(warehouse.fact.read(), versions_df, "folder_day")
                )
            latest_df = deduplicate_versions(
                versions_df,
                lambda duplicates_df: get_last_loaded_versions(
                    duplicates_df, ["folder_day"]
                ),
            )
            upsert_result = upsert_fact(
                warehouse, with_load_metadata(latest_df, BATCH, loaded_at)
            )
            outcomes += _check_merged(
                warehouse.fact.read(), passed_outcomes, changes_df
            )

    report = LoadReport(tuple(sorted(outcomes)), upsert_result)
    log_table = load_log_table(warehouse)
    log_table.append(
        create_local_df(
            warehouse.spark,
            [(loaded_at, *outcome) for outcome in report.days],
            log_table.schema,
        )
    )
    if report.failures:
        log.error("load failed: %s", report.describe_failures())
    if report.skipped_days:
        log.warning("skipped days: %s", ", ".join(map(str, report.skipped_days)))
    return report


def _stage_and_check(
    warehouse: Warehouse, expected_counts: dict[date, int]
) -> list[DayOutcome]:
    if not expected_counts:
        return []
    stage_from_lake(warehouse, expected_counts.keys())
    expected_df = create_local_df(
        warehouse.spark,
        expected_counts.items(),
        "folder_day date, expected_rows bigint",
    )
    return [
        DayOutcome(result.folder_day, result.staged_rows).judged(
            STAGING_GATE, failed_rules(result, STAGING_RULES)
        )
        for result in check_staging(
            warehouse.daily_staging.read(), expected_df, "folder_day"
        ).collect()
    ]


def _check_merged(
    fact_df: DataFrame, merged_outcomes: list[DayOutcome], changes_df: DataFrame | None
) -> list[DayOutcome]:
    # These days passed the staging gate, so each day's distinct key count equals its row count.
    key_counts = [(outcome.day, outcome.staged_rows) for outcome in merged_outcomes]
    key_counts_df = create_local_df(
        fact_df.sparkSession, key_counts, "run_day date, staging_keys bigint"
    )
    return [
        DayOutcome(result.run_day, result.staging_keys).judged(
            WAREHOUSE_GATE, failed_rules(result, WAREHOUSE_RULES)
        )
        for result in check_warehouse(fact_df, key_counts_df, changes_df).collect()
    ]
