"""Staging and warehouse quality gates for the batch feed. Each validates many loads at once, one result row per load."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardhouse.operators.joins import KeySet
from wardhouse.operators.records import to_typed
from wardhouse.operators.versions import get_latest_versions
from wardhouse.schemas import KEY_COLUMN
from wardhouse.session import create_local_df

STAGING_RULES = ("not_empty", "count_matches", "keys_filled", "keys_unique")
WAREHOUSE_RULES = (
    "not_empty",
    "day_count_matches",
    "keys_unique",
    "keys_filled",
    "created_filled",
)

_LOAD_DAY = "source_partition_date"


def failed_rules(result: Row, rules: tuple[str, ...]) -> tuple[str, ...]:
    """Return the names of the rules that failed in a quality gate's result row."""
    return tuple(rule for rule in rules if not result[rule])


def count_keys(staged: DataFrame, load_col: str) -> DataFrame:
    """Count the staged rows, null keys and distinct keys of each load."""
    return staged.groupBy(load_col).agg(
        F.count("*").alias("staged_rows"),
        F.count_if(F.col(KEY_COLUMN).isNull()).alias("null_keys"),
        F.count_distinct(F.col(KEY_COLUMN).cast("string")).alias("distinct_keys"),
    )


def check_staging(staged: DataFrame, expected: DataFrame, load_col: str) -> DataFrame:
    """Validate staged rows before the merge. `expected` has one row per load, with its `expected_rows`."""
    row_count = F.col("staged_rows")
    counts = expected.join(count_keys(staged, load_col), load_col, "left")
    return _with_check_results(
        counts.fillna(0, ["staged_rows", "null_keys", "distinct_keys"]),
        {
            "not_empty": row_count > 0,
            "count_matches": row_count == F.col("expected_rows"),
            "keys_filled": F.col("null_keys") == 0,
            "keys_unique": row_count == F.col("distinct_keys"),
        },
    )


def check_warehouse(
    fact: DataFrame, loads: DataFrame, deltas: DataFrame | None = None
) -> DataFrame:
    """Validate the fact table after a merge. `loads` has one row per load, with its `run_day` and `staging_keys`.

    If several days were merged at once, pass their `daily_changes` as `deltas`. Each day is then validated against
    the fact table as of that day's load, so later days can neither cause nor mask a failure.
    """
    counts = _with_fact_counts(fact, loads)
    return _with_warehouse_check_results(
        counts if deltas is None else _subtract_later_changes(counts, deltas)
    )


def daily_changes(fact: DataFrame, versions: DataFrame, date_col: str) -> DataFrame:
    """Compute the fact table's count deltas from merging typed rows day by day. Materialize this before the merge.

    `versions` has at most one row per key and `date_col`. Each row is valid from its date until the key's next version.
    """
    tracked_cols = [
        KEY_COLUMN,
        _LOAD_DAY,
        F.col("created_at").isNull().alias("undated"),
    ]
    existing = (
        KeySet(versions.select(KEY_COLUMN))
        .members(fact)
        .select(*tracked_cols, F.lit(None).cast("date").alias("since"))
    )
    recency_window = Window.partitionBy(KEY_COLUMN).orderBy(F.desc_nulls_last("since"))
    intervals = existing.union(versions.select(*tracked_cols, date_col)).select(
        "*",
        F.min("since")
        .over(recency_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("until"),
        F.coalesce("since", F.lag("since").over(recency_window))
        .isNull()
        .alias("repeats_key"),
    )
    deltas = intervals.selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (run_day, step)"
    ).filter("run_day IS NOT NULL")
    return deltas.groupBy("run_day", _LOAD_DAY).agg(
        F.sum("step").alias("total_rows"),
        F.sum(F.when(~F.col("repeats_key"), F.col("step"))).alias("distinct_keys"),
        F.sum(F.when(F.col("undated"), F.col("step"))).alias("null_created_at"),
    )


def preview_warehouse_check(
    fact: DataFrame, staged: DataFrame, loads: DataFrame, load_col: str
) -> DataFrame:
    """Dry-run the warehouse checks as if each load were merged on its own. `loads` maps each load to its `run_day`.

    No merge is executed. The fact table's counts are adjusted for each load's inserts and updates, so the same query
    handles any number of loads. The adjustment is exact provided no staged key is duplicated in the fact table.
    """
    versions = get_latest_versions(
        to_typed(staged, keep=[load_col]), [load_col], ["created_at", _LOAD_DAY]
    )
    existing = fact.select(
        KEY_COLUMN,
        F.struct(_LOAD_DAY, F.col("created_at").isNull().alias("undated")).alias("old"),
    )
    upsert_counts = (
        versions.join(existing, KEY_COLUMN, "left")
        .groupBy(
            load_col, _LOAD_DAY, F.col("created_at").isNull().alias("undated"), "old"
        )
        .count()
    )

    def count_keys_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_on_run_day, was_on_run_day = (
        F.col(name) == F.col("run_day") for name in (_LOAD_DAY, f"old.{_LOAD_DAY}")
    )
    deltas = (
        loads.join(upsert_counts, load_col, "left")
        .groupBy(load_col, "run_day")
        .agg(
            count_keys_where(F.lit(True)).alias("staging_keys"),
            count_keys_where(F.col("old").isNull()).alias("inserted"),
            (count_keys_where(is_on_run_day) - count_keys_where(was_on_run_day)).alias(
                "more_on_day"
            ),
            (
                count_keys_where(F.col("undated"))
                - count_keys_where(F.col("old.undated"))
            ).alias("more_undated"),
        )
    )
    projected_counts = _with_fact_counts(fact, deltas).withColumns(
        {
            "day_rows": F.col("day_rows") + F.col("more_on_day"),
            "total_rows": F.col("total_rows") + F.col("inserted"),
            "distinct_keys": F.col("distinct_keys") + F.col("inserted"),
            "null_created_at": F.col("null_created_at") + F.col("more_undated"),
        }
    )
    return _with_warehouse_check_results(
        projected_counts.drop("inserted", "more_on_day", "more_undated")
    )


def _with_fact_counts(fact: DataFrame, loads: DataFrame) -> DataFrame:
    """Add the fact table's totals and its row count for each load's day. Grouping sets compute both in one scan."""
    groups = fact.groupingSets([[KEY_COLUMN], [_LOAD_DAY]], KEY_COLUMN, _LOAD_DAY).agg(
        (F.grouping(KEY_COLUMN) == 0).alias("by_key"),
        F.count("*").alias("rows"),
        F.count_if(F.col("created_at").isNull()).alias("undated"),
    )
    metrics = {
        "total_rows": F.sum("rows"),
        "distinct_keys": F.count(KEY_COLUMN),
        "null_keys": F.sum(
            F.when(F.col(KEY_COLUMN).isNull(), F.col("rows")).otherwise(0)
        ),
        "null_created_at": F.sum("undated"),
    }
    metric_rows = (
        groups.groupBy("by_key", _LOAD_DAY)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .collect()
    )
    table_totals = next(
        (row for row in metric_rows if row.by_key), dict.fromkeys(metrics, 0)
    )
    day_counts = [
        (row[_LOAD_DAY], row.total_rows) for row in metric_rows if not row.by_key
    ]
    return loads.join(
        create_local_df(fact.sparkSession, day_counts, "run_day date, day_rows bigint"),
        "run_day",
        "left",
    ).select(
        *loads.columns,
        F.coalesce("day_rows", F.lit(0)).alias("day_rows"),
        *(F.lit(table_totals[name]).cast("long").alias(name) for name in metrics),
    )


def _subtract_later_changes(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Subtract later days' deltas from each day's counts. The unpartitioned window holds only one row per day."""
    metrics = ("total_rows", "distinct_keys", "null_created_at")
    daily_deltas = deltas.groupBy("run_day").agg(
        *(F.sum(name).alias(f"more_{name}") for name in metrics)
    )
    retroactive_deltas = deltas.filter(F.col("run_day") > F.col(_LOAD_DAY)).groupBy(
        F.col(_LOAD_DAY).alias("run_day")
    )
    later_days = Window.orderBy(F.desc("run_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        counts.join(daily_deltas, "run_day", "left")
        .join(
            retroactive_deltas.agg(F.sum("total_rows").alias("more_day_rows")),
            "run_day",
            "left",
        )
        .withColumn("day_rows", F.col("day_rows") - F.zeroifnull("more_day_rows"))
        .withColumns(
            {
                name: F.col(name) - F.zeroifnull(F.sum(f"more_{name}").over(later_days))
                for name in metrics
            }
        )
        .select(*counts.columns)
    )


def _with_warehouse_check_results(counts: DataFrame) -> DataFrame:
    return _with_check_results(
        counts,
        {
            "not_empty": F.col("staging_keys") > 0,
            "day_count_matches": F.col("staging_keys") == F.col("day_rows"),
            "keys_unique": F.col("total_rows") == F.col("distinct_keys"),
            "keys_filled": F.col("null_keys") == 0,
            "created_filled": F.col("null_created_at") == 0,
        },
    )


def _with_check_results(counts: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    return counts.withColumns(
        {**rules, "passed": reduce(operator.and_, rules.values())}
    )
