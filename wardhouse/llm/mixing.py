"""Mix sources to target weights, assigning their blocks to shards with a splitting tree.

Each source is a stream of documents in seeded random order, repeated until it reaches its target word count and
divided into equal-length blocks. A document is assigned to the block containing its midpoint, so documents are never
split and a source deviates from its target by at most half a document. The exact block counts are recursively split
between two halves of the shards by multivariate hypergeometric sampling. This matches the distribution of a global
shuffle of all blocks, but lets each shard compute its quota independently. Each shard takes that many blocks from
its own range of each source's permuted blocks and shuffles their documents locally.

`mix_documents` and `count_sampled_words` treat a null source as its own source, and rows with a null or duplicate id
as separate documents. Documents with null text or no words are never sampled. Very long documents are included in
full or not at all. Identical rows get adjacent stream positions. Empty input gives empty output. Results do not
depend on input row order.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, ranges
from wardhouse.llm.frames import store, deterministic_uniform, word_count
from wardhouse.operators.joins import broadcast_if_small, join_null_safe
from wardhouse.session import create_local_df
from wardhouse.sources.scratch import Scratch

# The splitting tree stores one count per source, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000
MIN_SHARDS = 16

# NumPy's hypergeometric sampler needs a population below one billion. Above this block count, block size increases.
_MAX_BLOCKS = 900_000_000

Source = str | None


class MixConfig(NamedTuple):
    """Configuration for a data mix.

    `weights` maps each source to a weight, or is a callable that returns weights for the list of all sources, sorted
    by code point with null last. Sources without a weight are excluded. The mix targets `share` times the input word
    count, with each source capped at `most_epochs` times its own word count.
    """

    weights: Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]
    share: float = 1.0
    most_epochs: float = 3
    block_words: int = 4096
    shard_words: int = 4_000_000
    seed: int = 0


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled occurrence of a document, with one shuffled partition per shard.

    The output has exactly the columns of `docs`, regardless of their names.
    """
    assignments, num_shards = _assign_shards(docs, F.struct("*"), config)
    sharded = assignments.filter(F.col("shard").isNotNull()).repartitionById(
        num_shards, "shard"
    )
    return sharded.sortWithinPartitions(F.xxhash64("number", "start", "epoch")).select(
        "carried.*"
    )


def count_sampled_words(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return per-document statistics for the mix without shuffling text. Reads only `doc_id`, `text` and `source`.

    Each row has the document's `size` in words, its source's `source_size` and `target`, the number of words sampled
    from it including repeats (`taken`), and the `shards` it is assigned to.
    """
    assignments, _ = _assign_shards(docs, F.col("doc_id"), config)
    return (
        assignments.groupBy(
            "number",
            "slice",
            "rank",
            F.col("carried").alias("doc_id"),
            "size",
            "source_size",
            "target",
        )
        .agg(
            (F.count("shard") * F.col("size")).alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        .drop("number", "slice", "rank")
    )


def allocate_word_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, most_epochs: float
) -> list[float]:
    """Allocate the word budget by weight. Any excess over a source's epoch cap is redistributed by weight."""
    if min(*weights, share, most_epochs) < 0:
        raise ValueError("weights, share and most_epochs cannot be negative")
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(map(Fraction, weights))
    targets = [0.0] * len(sizes)
    for source in sorted(
        np.flatnonzero(weights),
        key=lambda source: sizes[source] / Fraction(weights[source]),
    ):
        weight = Fraction(weights[source])
        target = min(
            Fraction(most_epochs) * sizes[source],
            remaining_words * weight / remaining_weight,
        )
        targets[source], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - weight,
        )
    return targets


def shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree to a shard and return its block offset and block count for each source."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, num_shards
    while high - low > 1 and quotas.any():
        mid = (low + high) // 2
        left_blocks = total * mid // num_shards - total * low // num_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_blocks)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return offsets, quotas


def _assign_shards(
    docs: DataFrame, payload: Column, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return one row per sampled occurrence, and the shard count. Unsampled documents get a row with a null `shard`."""
    spark = docs.sparkSession
    scratch = Scratch(docs.sparkSession)

    # Compute each source's running total in slices so that a large source is not processed by a single task.
    num_slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = deterministic_uniform(F.lit(config.seed), "doc_id", "text")
    sized_docs = docs.select(
        payload.alias("carried"),
        "source",
        word_count().alias("size"),
        sort_key.alias("draw"),
    )
    sized_docs = sized_docs.withColumn("slice", F.floor(F.col("draw") * num_slices))
    slice_totals = store(
        scratch, sized_docs.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    )
    sources, targets = _plan_sources(slice_totals, config)
    slice_start = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("words")
    slice_offsets = join_null_safe(
        slice_totals.withColumn("slice_start", slice_start),
        F.broadcast(sources),
        ["source"],
        "inner",
    )

    block_words = max(config.block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    num_shards = max(MIN_SHARDS, math.ceil(sum(targets) / config.shard_words))
    blocks = store(
        scratch, _assign_blocks_to_shards(spark, quotas, num_shards, config.seed)
    )

    running_window = (
        Window.partitionBy("source", "slice")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("start") + F.col("size") / 2
    epochs = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    )
    assignments = (
        join_null_safe(
            sized_docs,
            broadcast_if_small(store(scratch, slice_offsets)),
            ["source", "slice"],
            "inner",
        )
        .withColumn("rank", F.row_number().over(running_window))
        .withColumn(
            "start",
            F.col("slice_start") + F.sum("size").over(running_window) - F.col("size"),
        )
        .withColumn(
            "epoch",
            F.explode_outer(F.when(epochs > 0, F.sequence(F.lit(0), epochs - 1))),
        )
        .withColumn(
            "block",
            F.floor((F.col("epoch") * F.col("source_size") + midpoint) / block_words),
        )
        .join(broadcast_if_small(blocks), ["number", "block"], "left")
    )
    return assignments, num_shards


def _plan_sources(
    slice_totals: DataFrame, config: MixConfig
) -> tuple[DataFrame, list[float]]:
    source_totals = (
        slice_totals.groupBy("source").sum("words").limit(MAX_SOURCES + 1).collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have {MAX_SOURCES} sources at most")
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    names = [name for name, _ in source_totals]
    sizes = [size for _, size in source_totals]
    weights = (
        config.weights(names)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in names]
    )
    targets = allocate_word_targets(sizes, weights, config.share, config.most_epochs)
    rows = zip(names, range(len(names)), sizes, targets, strict=True)
    sources = create_local_df(
        slice_totals.sparkSession,
        rows,
        "source string, number long, source_size long, target double",
    )
    return sources, targets


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return the `shard` for each source `number` and `block`. Each shard's rows are computed independently."""
    # A stride coprime with the quota visits each block exactly once.
    strides, shifts = np.random.default_rng(seed).integers(
        1, np.maximum(quotas, 1) + 1, (2, len(quotas))
    )
    while (has_common_factor := np.gcd(strides, np.maximum(quotas, 1)) > 1).any():
        strides += has_common_factor

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_quotas(quotas, num_shards, shard, seed)
            source_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
            block_ids = (
                ranges(offsets, counts) * strides[source_ids] + shifts[source_ids]
            ) % quotas[source_ids]
            yield pa.record_batch(
                {
                    "number": source_ids,
                    "block": block_ids,
                    "shard": np.full(len(block_ids), shard, np.int32),
                }
            )

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "number long, block long, shard int"
    )
