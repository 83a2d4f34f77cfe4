"""Join helpers with size-checked broadcasts, Bloom filter prefiltering and skew handling."""

import operator
import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

# Maximum in-memory size of the broadcast side of any join in this library.
BROADCAST_BYTES = 32 * 1024 * 1024

# A group is hot if it has more than 1 / HOT_GROUP_LIMIT of all rows, so the hot group count is always below this.
HOT_GROUP_LIMIT = 10_000

# Maximum number of range predicates pushed down for numeric keys. All other keys get a quarter as many.
MOST_KEY_RANGES = 32

_MOST_KEY_CLUSTERS = 50_000
_BYTES_PER_VALUE = 16
_FILTER_WORDS = BROADCAST_BYTES // (2 * _BYTES_PER_VALUE)


def _value_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = F.lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            base_bytes,
        )
    if isinstance(kind, StringType | BinaryType):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, AtomicType):
        return base_bytes
    raise TypeError(f"cannot measure a column of type {kind.simpleString()}")


def _total_bytes(rows: DataFrame) -> Column:
    return F.zeroifnull(
        F.sum(
            sum(_value_bytes(rows[field.name], field.dataType) for field in rows.schema)
        )
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `rows` fits the broadcast limit. Scans the input once, so it should be materialized or cheap."""
    return rows.agg(_total_bytes(rows)).first()[0] <= BROADCAST_BYTES


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint. Spark estimates size from compressed input and can be off by 20x."""
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fits the broadcast limit, or a sort-merge join hint otherwise."""
    return F.broadcast(rows) if fits_broadcast(rows) else hint_shuffle_join(rows)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the `on` columns using null-safe equality, keeping only the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the null-safe left semi join of `rows` with `keys` on all columns of `keys`."""
    return join_null_safe(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the null-safe left anti join of `rows` with `keys` on all columns of `keys`."""
    return join_null_safe(rows, keys, keys.columns, "left_anti")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` with a Bloom filter of `keys`, without shuffling `rows`. There are no false negatives.

    Use this before joining a large table to a smaller one that may still be too large to broadcast. The filter
    has a fixed size and each key sets three bits of one word, so adding more keys only raises the false
    positive rate.
    """
    return rows.join(*_build_key_filter(keys), "left_semi")


def split_by_key_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into the candidate matches that pass `prefilter_by_keys` and the definite non-matches."""
    key_filter = _build_key_filter(keys)
    return rows.join(*key_filter, "left_semi"), rows.join(*key_filter, "left_anti")


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of `key`, including null, that occur in more than one row."""
    return rows.groupBy(key).count().filter(F.col("count") > 1).select(key)


def flag_candidate_matches(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column flagging the rows that pass `prefilter_by_keys`. Equal keys get the same flag."""
    return (
        rows.join(*_build_key_filter(keys), "left")
        .withColumn(name, F.col("_word").isNotNull())
        .drop("_word", "_bits")
    )


def _build_key_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bits = [
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(seed))
        )
        for seed in range(3)
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return F.broadcast(bloom_filter), may_match


def split_at_widest_gaps(values: Sequence[int], max_parts: int) -> list[slice]:
    """Split ascending `values` into at most `max_parts` slices, minimizing the total range they cover."""
    indices_by_gap = sorted(
        range(1, len(values)), key=lambda i: values[i - 1] - values[i]
    )
    boundaries = [0, *sorted(indices_by_gap[: max_parts - 1]), len(values)]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]


class KeySet:
    """A materialized set of keys to look up in a much larger table, broadcast if it fits the limit.

    A few narrow range predicates on the first string column are pushed down to the scan. Request ids increase over
    time, so file statistics let the scan skip the days between clusters of ids. Non-numeric keys get separate ranges.
    """

    def __init__(self, keys: DataFrame) -> None:
        self.keys = keys
        self.text = next(
            (
                F.col(field.name)
                for field in keys.schema
                if field.dataType == StringType()
            ),
            F.lit(""),
        )
        # Cluster keys by prefix (all but the last two characters), or by length if there are too many prefixes.
        prefix = F.left(self.text, F.length(self.text) - 2)
        too_many_prefixes = (
            keys.agg(F.approx_count_distinct(prefix, 0.1)).first()[0]
            > 2 * _MOST_KEY_CLUSTERS
        )
        clusters = (
            [] if too_many_prefixes else self._clusters(prefix, F.length(self.text))
        )
        if too_many_prefixes or len(clusters) > _MOST_KEY_CLUSTERS:
            clusters = self._clusters(
                F.least(F.length(self.text), F.lit(MOST_KEY_RANGES)), self.text.isNull()
            )
        self.is_small = sum(cluster.size for cluster in clusters) <= BROADCAST_BYTES
        self.has_null = any(cluster.is_null for cluster in clusters)
        spans = [
            (cluster.low, cluster.high) for cluster in clusters if not cluster.is_null
        ]
        self.ranges = (
            None if any(None in span for span in spans) else _covering_ranges(spans)
        )
        self.join_side = F.broadcast(keys) if self.is_small else hint_shuffle_join(keys)

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self.ranges is not None:
            range_predicates = (
                self.text.between(low, high) for low, high in self.ranges
            )
            rows = rows.filter(
                reduce(
                    operator.or_,
                    range_predicates,
                    self.text.isNull() & F.lit(self.has_null),
                )
            )
        return semi_join(
            rows if self.is_small else prefilter_by_keys(rows, self.keys),
            self.join_side,
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. Only rows that pass the Bloom filter are ever shuffled."""
        if self.is_small:
            return anti_join(rows, self.join_side)
        candidates, unmatched = split_by_key_filter(rows, self.keys)
        return unmatched.union(anti_join(candidates, self.join_side))

    def _clusters(self, *group_columns: Column) -> list[Row]:
        clusters = self.keys.groupBy(*group_columns).agg(
            F.try_validate_utf8(F.min(self.text)).alias("low"),
            F.try_validate_utf8(F.max(self.text)).alias("high"),
            F.max(self.text.isNull()).alias("is_null"),
            _total_bytes(self.keys).alias("size"),
        )
        return clusters.orderBy("low").limit(_MOST_KEY_CLUSTERS + 1).collect()


def _covering_ranges(spans: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Merge string spans into a few covering ranges. Prefixing a 1 keeps numbers of different lengths far apart."""
    numeric = {
        span: int(f"1{span[0]}")
        for span in spans
        if all(re.fullmatch("[0-9]{1,30}", bound) for bound in span)
    }
    numeric_spans = sorted(numeric, key=numeric.get)
    non_numeric_spans = sorted(set(spans) - numeric.keys())
    parts = [
        numeric_spans[part]
        for part in split_at_widest_gaps(sorted(numeric.values()), MOST_KEY_RANGES)
    ]
    first_code_points = [ord(low[:1] or "\0") for low, _ in non_numeric_spans]
    parts += [
        non_numeric_spans[part]
        for part in split_at_widest_gaps(first_code_points, MOST_KEY_RANGES // 4)
    ]
    return [
        (min(low for low, _ in part), max(high for _, high in part)) for part in parts
    ]


def join_group_values(
    rows: DataFrame, groups: DataFrame, on: str, size: str
) -> DataFrame:
    """Left-join `groups`, a materialized DataFrame with one row per group and its row count in column `size`.

    If `groups` is too large to broadcast, only the hot groups are broadcast. Their rows avoid the shuffle, and
    the remaining groups are too small to cause skew.
    """
    if fits_broadcast(groups):
        return rows.join(F.broadcast(groups), on, "left")
    is_hot = F.col(size) * HOT_GROUP_LIMIT > groups.agg(F.sum(size)).first()[0]
    hot_groups = broadcast_if_small(groups.filter(is_hot))
    cold_groups = hint_shuffle_join(groups.filter(~is_hot))
    return rows.join(hot_groups, on).unionByName(
        rows.join(hot_groups, on, "left_anti").join(cold_groups, on, "left")
    )
