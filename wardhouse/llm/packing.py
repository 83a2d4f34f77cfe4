"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence with one long document costs more than one with many
short documents, and the slowest sequence determines the duration of a training step. Documents are hash-partitioned
into groups of bounded size. Each group allocates the minimum number of sequences and greedily assigns its documents,
longest first, to the lowest-cost sequence with enough remaining capacity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    offsets_to_segment_ids,
    ranges,
    iter_sorted_groups,
    iter_text_slices,
)
from wardhouse.llm.encoding import broadcast_encoder, get_worker_encoder
from wardhouse.llm.frames import sanitize_text
from wardhouse.llm.piece_memo import ID_TYPE

_PIECES_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def attention_cost(length: np.ndarray | int, hidden_size: int) -> np.ndarray | float:
    """Estimate a piece's compute cost in tokens, given 24 h^2 operations per token and 4 h per pair in each layer."""
    return length + length * length / (6 * hidden_size)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    hidden_size: int = 1024,
    pad_id: int = 0,
    group_pieces: int = 4096,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and return one row per sequence of at most `capacity` tokens.

    Each row has `sequence_id` (unique, not consecutive), `n_tokens`, `cost`, `ids` (little-endian uint32) and
    `pieces`, which records each piece's position in the sequence (`offset`) and in its document (`start`). `ids` is
    padded to `capacity` unless its length is a power of two.

    A document is split only if it exceeds `capacity` or no sequence has room for all of it, so a group of about
    `group_pieces` pieces wastes less than one sequence. The result is independent of input row order. Length ties are
    broken by hash, and cost ties by lowest sequence index.

    Null or empty text encodes to just `end_id`. Rows with null or duplicate ids are packed normally. Empty input
    produces no sequences. Other columns are ignored.
    """
    if min(capacity, hidden_size, group_pieces) < 1:
        raise ValueError("capacity, hidden_size and group_pieces must be positive")
    encoder_broadcast = broadcast_encoder(docs.sparkSession, tokenizer_path)

    # A token is rarely shorter than one byte, so this overestimates the piece count and favours small groups.
    estimated_pieces = docs.agg(
        F.sum(1 + F.zeroifnull(F.octet_length("text")) / capacity)
    ).first()[0]
    n_groups = math.ceil((estimated_pieces or 1) / group_pieces)

    def get_shuffle_dtype() -> np.dtype:
        return np.min_scalar_type(
            max(end_id, get_worker_encoder(encoder_broadcast).greatest_id)
        )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids, offsets = get_worker_encoder(encoder_broadcast).encode(
                    texts, end_id
                )
                yield _split_to_capacity(
                    batch["doc_id"][rows],
                    ids.astype(get_shuffle_dtype()),
                    offsets,
                    capacity,
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id_by_group = {}
        for group, pieces in iter_sorted_groups(batches, "group", 2 * group_pieces):
            sequences = _pack_group(
                pieces, get_shuffle_dtype(), capacity, hidden_size, pad_id
            )
            sequence_ids = next_id_by_group.get(group, group) + n_groups * np.arange(
                sequences.num_rows
            )
            next_id_by_group[group] = sequence_ids[-1] + n_groups
            yield sequences.add_column(0, "sequence_id", pa.array(sequence_ids))

    return (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .mapInArrow(encode_and_split, _PIECES_SCHEMA)
        .withColumn("draw", F.xxhash64("doc_id", "start", "doc_tokens", "ids"))
        .withColumn("group", F.pmod("draw", F.lit(n_groups)))
        .repartition("group")
        .sortWithinPartitions("group", "draw")
        .mapInArrow(pack_partition, _SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with `ids` sliced to that piece."""
    pieces = sequences.select(
        F.inline("pieces"), "sequence_id", F.col("cost").alias("sequence_cost"), "ids"
    )
    first_byte = F.col("offset") * ID_TYPE.itemsize + 1
    n_bytes = F.col("length") * ID_TYPE.itemsize
    return pieces.withColumn(
        "ids", F.substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
    )


def assign_by_cost(lengths: np.ndarray, capacity: int, hidden_size: int) -> np.ndarray:
    """Bin-pack items of at most `capacity` tokens, returning (sequence, item, offset in item, length) rows."""
    free_capacity = np.full(-(-lengths.sum() // capacity), capacity)
    costs = np.zeros(len(free_capacity))
    assignments = []
    for item_idx in np.argsort(-lengths, kind="stable"):
        n_assigned = 0
        while n_remaining := lengths[item_idx] - n_assigned:
            length = min(n_remaining, free_capacity.max())
            seq_idx = np.where(free_capacity >= length, costs, np.inf).argmin()
            assignments.append((seq_idx, item_idx, n_assigned, length))
            free_capacity[seq_idx] -= length
            costs[seq_idx] += attention_cost(length, hidden_size)
            n_assigned += length
    return np.array(assignments, np.int64).reshape(-1, 4)


def _split_to_capacity(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets)
    counts = -(-doc_tokens // capacity)
    doc = offsets_to_segment_ids(lengths_to_offsets(counts))
    start = ranges(np.zeros_like(counts), counts) * capacity
    pieces = binary_array(ids, np.append(offsets[doc] + start, len(ids)))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc),
            "start": start,
            "doc_tokens": doc_tokens[doc],
            "ids": pieces,
        }
    )


def _pack_group(
    items: pa.RecordBatch,
    id_type: np.dtype,
    capacity: int,
    hidden_size: int,
    pad_id: int,
) -> pa.RecordBatch:
    id_bytes, byte_offsets = flatten_bytes(items["ids"])
    ids = id_bytes.view(id_type)
    item_offsets = byte_offsets // id_type.itemsize
    assignments = assign_by_cost(np.diff(item_offsets), capacity, hidden_size)
    seq_idx, item_idx, start, length = assignments[
        np.argsort(assignments[:, 0], kind="stable")
    ].T.copy()

    piece_offsets = lengths_to_offsets(np.bincount(seq_idx))
    token_offsets = lengths_to_offsets(length)
    n_tokens = np.diff(token_offsets[piece_offsets])
    offset = token_offsets[:-1] - token_offsets[piece_offsets[seq_idx]]
    padded_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    padded_ids = np.full(padded_offsets[-1], pad_id, ID_TYPE)
    for dst, src, size in zip(
        padded_offsets[seq_idx] + offset,
        item_offsets[item_idx] + start,
        length,
        strict=True,
    ):
        padded_ids[dst : dst + size] = ids[src : src + size]

    pieces = {
        "doc_id": items["doc_id"].take(item_idx),
        "start": items["start"].to_numpy()[item_idx] + start,
        "length": length,
        "doc_tokens": items["doc_tokens"].take(item_idx),
        "offset": offset,
    }
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "cost": np.bincount(seq_idx, attention_cost(length, hidden_size)),
            "ids": binary_array(padded_ids, padded_offsets),
            "pieces": list_array(
                pa.record_batch(pieces).to_struct_array(), piece_offsets
            ),
        }
    )
