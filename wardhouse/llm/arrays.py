"""Array utilities shared by Python tasks: size-limited batch slicing, word splitting, hashing and ragged ranges."""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum bytes of text a task processes at a time, unless a single document is larger.
SLICE_BYTES = 2 * 1024 * 1024

# Two odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. The words of text `i` are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_segments(offsets: np.ndarray, max_items: int) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into chunks of at most `max_items` items. An oversized segment gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
        )
        yield start, end
        start = end


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield size-limited slices of a text batch, each with its row range. Nulls become empty strings."""
    for start, end in chunk_segments(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), max_bytes
    ):
        yield slice(start, end), texts[start:end].fill_null("").cast(pa.string())


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_column: str, max_rows: int = sys.maxsize
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each key's rows in batches of at most `max_rows`. The input must be sorted by the integer `key_column`."""

    def iter_group_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_column].to_numpy()
            for start, end in pairwise([*np.flatnonzero(run_starts(keys)), len(keys)]):
                yield int(keys[start]), batch[start:end]

    for key, parts in groupby(iter_group_slices(), itemgetter(0)):
        buffer = None
        for _, part in parts:
            buffer = part if buffer is None else pa.concat_batches([buffer, part])
            while buffer.num_rows > max_rows:
                yield key, buffer[:max_rows]
                buffer = buffer[max_rows:]
        yield key, buffer


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of a flat array."""
    offsets_buffer = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of a flat array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def extend_hash(hashes: np.ndarray, items: np.ndarray | int) -> np.ndarray:
    """Return the updated hashes after appending one item to each sequence."""
    mixed = hashes * _GOLDEN + items
    mixed ^= mixed >> 31
    mixed *= _STIR
    mixed ^= mixed >> 29
    return mixed


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first item in each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def sorted_unique(items: np.ndarray) -> np.ndarray:
    """Return the distinct items in ascending order. On integers this is several times faster than `np.unique`."""
    sorted_items = np.sort(items)
    return sorted_items[run_starts(sorted_items)]
