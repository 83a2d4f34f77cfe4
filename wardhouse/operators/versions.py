"""Deduplication of request versions. Null sorts below any value, and NaN above any number."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import (
    join_null_safe,
    find_duplicate_keys,
    split_by_key_filter,
)
from wardhouse.operators.records import drop_null_keys
from wardhouse.schemas import KEY_COLUMN, VERSION_ORDER


def max_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group with the `order` columns of its maximum row, plus any `extra_aggs`.

    Uses an aggregate rather than a window to get map-side partial aggregation: each task shuffles one row per
    group, regardless of the group's size.
    """
    aggregated = rows.groupBy(*group).agg(
        F.max(F.struct(*order)).alias("_greatest"), *extra_aggs
    )
    return aggregated.select(
        *("_greatest.*" if name == "_greatest" else name for name in aggregated.columns)
    )


def get_latest_versions(
    typed: DataFrame, within: Sequence[str] = (), needed: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest version for each non-null request key, optionally also grouped by the `within` columns.

    Only the grouping and `needed` columns are returned. Columns later in the version order cannot affect the
    result, so they are pruned from the scan and the shuffle.
    """
    ranking_columns = VERSION_ORDER[: max(map(VERSION_ORDER.index, needed)) + 1]
    order = [name for name in ranking_columns if name not in within]
    return max_per_group(drop_null_keys(typed), [KEY_COLUMN, *within], order).select(
        KEY_COLUMN, *within, *needed
    )


def get_last_loaded_versions(typed: DataFrame, load_order: Sequence[str]) -> DataFrame:
    """Return the version of each request that would remain after merging the loads sequentially in `load_order`."""
    return max_per_group(
        drop_null_keys(typed), [KEY_COLUMN], [*load_order, *VERSION_ORDER]
    )


def deduplicate_versions(
    typed: DataFrame, select_versions: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `get_latest_versions` or `get_last_loaded_versions`, skipping the sort and shuffle for known-unique keys.

    `typed` is scanned several times, so it should come directly from a materialized table.
    """
    keyed = drop_null_keys(typed)
    possible_duplicates, unique_rows = split_by_key_filter(
        keyed, find_duplicate_keys(keyed, KEY_COLUMN)
    )
    deduplicated = select_versions(possible_duplicates)
    return deduplicated.union(unique_rows.select(*deduplicated.columns))


def drop_superseded(
    rows: DataFrame,
    other_versions: DataFrame,
    join_keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Drop rows whose match in `other_versions` is strictly greater on the `precedence` columns."""
    sort_key = F.struct(*precedence)
    joined = join_null_safe(
        rows,
        other_versions.select(*join_keys, sort_key.alias("_rival")),
        join_keys,
        "left",
    )
    return joined.filter(F.col("_rival").isNull() | (F.col("_rival") <= sort_key)).drop(
        "_rival"
    )
