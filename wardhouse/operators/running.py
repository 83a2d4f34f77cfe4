"""Skew-resistant running aggregates over ordered groups.

A window processes each group in a single task. To avoid that, large groups are range-partitioned into slices, the
window runs per slice, and its result is combined with the preceding slices' totals from a small broadcast table.
Row numbers, previous values and next-event lookups can all be expressed as a running sum, maximum or minimum.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardhouse.operators.joins import join_null_safe
from wardhouse.session import get_task_slots

# Maximum number of slice boundaries, which limits the size of both broadcast tables.
MOST_CUTS = 50_000
LARGEST_SLICE_ROWS = 2_000_000
SMALLEST_SLICE_ROWS = 5_000
_SLICES_PER_CORE = 32
_SAMPLES_PER_SLICE = 20


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_min(value: Column) -> RunningAggregate:
    """Build an aggregate for the minimum non-null value of the preceding rows, or null if there is none."""
    return RunningAggregate(value, F.min, F.least)


def preceding_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum non-null value of the preceding rows, or null if there is none."""
    return RunningAggregate(value, F.max, F.greatest)


def preceding_count() -> RunningAggregate:
    """Build an aggregate that counts the preceding rows."""
    return RunningAggregate(
        F.lit(1), F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, sorted by `order` ascending with nulls first.

    Rows that tie on `order` go to the same slice, so it should end with a tiebreaker. `rows` is evaluated several
    times and must be deterministic.
    """
    boundaries, max_boundaries = _sample_slice_boundaries(rows, group, order)
    if not max_boundaries:
        window = _preceding_rows_window(group, order)
        return rows.withColumns(
            {
                name: agg.combine(agg.aggregate(agg.value).over(window), F.lit(None))
                for name, agg in aggs.items()
            }
        )

    slice_keys = [*group, "_slice"]
    with_boundaries = rows.join(
        F.broadcast(boundaries), F.xxhash64(*group) == F.col("_group"), "left"
    )
    slice_totals = (
        _with_slice_id(
            with_boundaries.filter(F.col("_group").isNotNull()), order, max_boundaries
        )
        .groupBy(*slice_keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
    )
    preceding_slices = _preceding_rows_window(group, ["_slice"])
    preceding_totals = slice_totals.select(
        *slice_keys,
        *(
            agg.aggregate(F.col(name)).over(preceding_slices).alias(name)
            for name, agg in aggs.items()
        ),
    )
    sliced, window = _with_slice_id(
        with_boundaries, order, max_boundaries
    ), _preceding_rows_window(slice_keys, order)
    return join_null_safe(
        sliced, F.broadcast(preceding_totals), slice_keys, "left"
    ).select(
        *rows.columns,
        *(
            agg.combine(agg.aggregate(agg.value).over(window), F.col(name)).alias(name)
            for name, agg in aggs.items()
        ),
    )


def _preceding_rows_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sample_slice_boundaries(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return slice boundaries for groups larger than one slice, and the maximum number of boundaries per group.

    Boundaries are estimated from a sample. They only affect load balancing, never the results.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    target_rows = min(
        LARGEST_SLICE_ROWS, row_count / (_SLICES_PER_CORE * get_task_slots(spark))
    )
    rows_per_slice = max(SMALLEST_SLICE_ROWS, target_rows, 2 * row_count / MOST_CUTS)
    if row_count <= rows_per_slice:
        return None, 0
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    sample = rows.select(
        F.xxhash64(*group).alias("_group"), F.struct(*order).alias("cut")
    ).sample(fraction, seed=0)
    ranked = sample.withColumn(
        "number", F.row_number().over(Window.partitionBy("_group").orderBy("cut"))
    )
    boundary_rows = ranked.filter(
        F.col("number") % round(rows_per_slice * fraction) == 0
    ).limit(MOST_CUTS)
    boundaries = boundary_rows.groupBy("_group").agg(
        F.sort_array(F.collect_list("cut")).alias("_cuts")
    )
    arrow_table = boundaries.toArrow()
    if not arrow_table.num_rows:
        return None, 0
    return spark.createDataFrame(arrow_table, boundaries.schema), max(
        map(len, arrow_table["_cuts"])
    )


def _with_slice_id(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace `_cuts` with `_slice`, the number of boundaries at or before the row's sort key.

    The binary search is unrolled so that it compiles into the scan. Do not filter on the result: predicate
    pushdown doubles the size of the condition at each step.
    """
    sliced = rows.withColumn("_slice", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        reached_boundary = F.get("_cuts", F.col("_slice") + (step - 1)) <= F.struct(
            *order
        )
        sliced = sliced.withColumn(
            "_slice", F.col("_slice") + F.when(reached_boundary, step).otherwise(0)
        )
    return sliced.drop("_group", "_cuts")
