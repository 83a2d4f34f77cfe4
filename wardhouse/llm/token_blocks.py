"""Store a corpus as a single stream of token ids in patched frame-of-reference blocks (see `pfor`).

A stored corpus is a directory with two Parquet tables, so Spark handles file commits and any file system works:

    segments  batches of complete, consecutive documents: packed blocks, the block offset index, and document lengths
    shards    the stream offset at which each write task's segments begin
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    chunk_segments,
    iter_text_slices,
)
from wardhouse.llm.encoding import broadcast_encoder, get_worker_encoder
from wardhouse.llm.frames import sanitize_text
from wardhouse.llm.pfor import BLOCK_VALUES, pack_blocks, unpack_blocks
from wardhouse.operators.joins import broadcast_if_small

# Maximum tokens per segment. A document that exceeds this limit gets its own oversized segment.
SEGMENT_TOKENS = 65_536

_SEGMENTS_SCHEMA = (
    "shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_starts array<long>, blocks binary"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    shards: int | None = None,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    Each block's bit width fits `percentile` percent of its ids, and the rest are stored as exceptions. The texts are
    shuffled once into `shards` range partitions by `doc_id`, defaulting to `spark.sql.shuffle.partitions`.

    Null or empty text encodes to just `end_id`. Null document ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. Empty input produces an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder_broadcast = broadcast_encoder(spark, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids, offsets = get_worker_encoder(encoder_broadcast).encode(
                    texts, end_id
                )
                for first, end in chunk_segments(offsets, SEGMENT_TOKENS):
                    blocks, block_starts = pack_blocks(
                        ids[offsets[first] : offsets[end]], percentile
                    )
                    yield pa.record_batch(
                        {
                            "shard": pa.array([shard], pa.int32()),
                            "start": [tokens_written + offsets[first]],
                            "n_tokens": [offsets[end] - offsets[first]],
                            "doc_ids": _to_single_list_array(
                                batch["doc_id"][rows][first:end]
                            ),
                            "doc_tokens": _to_single_list_array(
                                np.diff(offsets[first : end + 1])
                            ),
                            "block_starts": _to_single_list_array(block_starts),
                            "blocks": [blocks.tobytes()],
                        }
                    )
                tokens_written += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = texts.repartitionByRange(
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")), *sort_keys
    )
    partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode, _SEGMENTS_SCHEMA
    ).write.parquet(f"{path}/segments")

    # The unpartitioned window is safe because it has only one row per write task.
    shard_sizes = (
        spark.read.schema(_SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
    )
    shard_start = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments of a stored corpus, with `start` converted to a global stream offset."""
    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    )
    segments = (
        spark.read.schema(_SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .join(shards, "shard")
    )
    return segments.withColumn("start", F.col("start") + F.col("shard_start")).drop(
        "shard_start"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's `doc_id`, stream offset (`start`) and `ids` (little-endian uint32)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            offsets = lengths_to_offsets(segment["doc_tokens"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "ids": binary_array(
                        _decode_segment_ids(segment, 0, offsets[-1]), offsets
                    ),
                }
            )

    return read_segments(spark, path).mapInArrow(
        decode, "doc_id long, start long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range [start, stop) as rows of `start` and `ids`, decoding only the blocks that overlap it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            segment_start = segment["start"].as_py()
            first = max(0, start - segment_start)
            end = min(segment["n_tokens"].as_py(), stop - segment_start)
            yield pa.record_batch(
                {
                    "start": [segment_start + first],
                    "ids": [_decode_segment_ids(segment, first, end).tobytes()],
                }
            )

    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    return (
        read_segments(spark, path)
        .filter(overlaps_range)
        .mapInArrow(decode, "start long, ids binary")
    )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return list_array(values, np.array([0, len(values)]))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _decode_segment_ids(segment: pa.StructScalar, first: int, end: int) -> np.ndarray:
    block_starts = segment["block_starts"].values.to_numpy()[
        first // BLOCK_VALUES : -(-end // BLOCK_VALUES)
    ]
    ids = unpack_blocks(
        np.frombuffer(segment["blocks"].as_buffer(), np.uint8), block_starts
    )
    return ids[first % BLOCK_VALUES :][: end - first]
