"""Similarity digests from statistically improbable features (Roussev, "Data fingerprinting", 2010).

Each 32-byte sliding window is assigned an entropy class, and classes are ranked by their rarity in the corpus.
Each run of 32 consecutive windows votes for its rarest, and windows with enough votes are selected as features.
Selection is local, so an edit changes only nearby features. Features are inserted in order into a chain of small
Bloom filters, and two digests are compared by how far their bit overlap exceeds the overlap expected by chance.

Digests are comparable only if they were built with the same ranks, so store the ranks alongside the digests.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    extend_hash,
    ranges,
    iter_text_slices,
)
from wardhouse.llm.frames import map_texts, limit_arrow_batch_size, sanitize_text

WINDOW_BYTES = 32
ENTROPY_CLASSES = 1001
FILTER_FEATURES = 160
FILTER_BITS = 2048

_NEIGHBOURS, _LEAST_VOTES = 32, 8
_BITS_PER_FEATURE = 5

# Two filters match only if their bit overlap exceeds the expected random overlap by this many standard deviations.
_NOISE_DEVIATIONS = 4

# Process windows in blocks that fit the CPU cache, and compare filters in blocks of about `_BLOCK_PAIRS` pairs.
_BLOCK_WINDOWS = 1 << 16
_PLACE_BITS = 17
_BLOCK_PAIRS = 1 << 16


def rank_entropies(docs: DataFrame) -> np.ndarray:
    """Count windows per entropy class over the full text of all documents and return each class's rank, rarest first.

    Ties are broken by descending entropy, so an empty table is ranked by entropy alone.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                window_counts += np.bincount(
                    _window_classes(*_padded_bytes(texts)), minlength=len(window_counts)
                )
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": window_counts[:-1]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_windows, "entropy long, windows long"
    )
    totals = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    return np.argsort(
        sorted(
            range(ENTROPY_CLASSES),
            key=lambda entropy: (totals.get(entropy, 0), -entropy),
        )
    )


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """Return the binary similarity digest of the full text, at 256 bytes per roughly 4,000 bytes of input.

    Identical texts have identical digests. Null is treated as an empty string, and a text shorter than one window
    yields a single feature. Ties between equally rare windows go to the first. This is a single-column expression,
    so it preserves all rows and other columns and requires no shuffle.
    """
    return map_texts(lambda texts: digests(texts, ranks), "binary", text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of features two texts share, from 0 to 1. Return null if either digest is null."""

    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist(), strict=True)
        return pa.array(
            [compare_digests(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    return F.arrow_udf(compare, "double")(left, right)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy of each byte window, scaled from 0 to 1000 (the maximum for a window)."""
    matches_before = np.zeros_like(data)
    matches_after = np.zeros_like(data)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal

    # Use integers for the rolling sum of n log n over a window's byte counts to avoid accumulating rounding error.
    counts = np.arange(WINDOW_BYTES + 1)
    n_log_n = np.rint(4096 * counts * np.log2(np.maximum(counts, 1))).astype(np.int32)
    deltas = np.diff(n_log_n).take(matches_before)
    deltas[WINDOW_BYTES:] -= np.diff(n_log_n).take(matches_after[:-WINDOW_BYTES])
    rolling_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    return ((n_log_n[-1] - rolling_sums) * (ENTROPY_CLASSES - 1) // n_log_n[-1]).astype(
        np.int16
    )


def digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    """Compute a digest for each text. The array must be non-empty and contain no nulls."""
    data, offsets = _padded_bytes(texts)
    rarity = np.append(ranks, ENTROPY_CLASSES).astype(np.int16)[
        _window_classes(data, offsets)
    ]
    padded = np.pad(rarity, _NEIGHBOURS - 1, constant_values=ENTROPY_CLASSES)
    positions = np.flatnonzero(
        _apply_in_blocks(_has_enough_votes, padded, 2 * _NEIGHBOURS - 1)
        & (rarity < ENTROPY_CLASSES)
    )

    hashes = np.zeros(len(positions), np.uint64)
    for chunk in sliding_window_view(data, WINDOW_BYTES)[positions].view("<u8").T:
        hashes = extend_hash(hashes, ~chunk)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    first_seen = np.sort(
        np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]
    )
    return _build_filter_chains(
        hashes[first_seen], np.bincount(text_indices[first_seen], minlength=len(texts))
    )


def compare_digests(left: bytes, right: bytes) -> float:
    """Return the fraction of set bits, across both digests, that are matched by the other digest."""
    if left == right:
        return 1.0
    left_chain, right_chain = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (left, right)
    )
    total_bits = (
        np.bitwise_count(left_chain).sum() + np.bitwise_count(right_chain).sum()
    )
    return (
        _count_matched_bits(left_chain, right_chain)
        + _count_matched_bits(right_chain, left_chain)
    ) / total_bits


def _padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pc.ascii_rpad(texts, WINDOW_BYTES, "\0"))


def _apply_in_blocks(
    func: Callable[[np.ndarray], np.ndarray], values: np.ndarray, window_size: int
) -> np.ndarray:
    """Apply `func` block by block. It must return one result per sliding window of `window_size` values."""
    starts = range(0, len(values) - window_size + 1, _BLOCK_WINDOWS)
    return np.concatenate(
        [
            func(values[start : start + _BLOCK_WINDOWS + window_size - 1])
            for start in starts
        ]
    )


def _window_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Classify the windows of concatenated texts. Those spanning two texts get the sentinel `ENTROPY_CLASSES`."""
    classes = _apply_in_blocks(entropy_classes, data, WINDOW_BYTES)
    classes[offsets[1:-1, None] - np.arange(1, WINDOW_BYTES)] = ENTROPY_CLASSES
    return classes


def _has_enough_votes(rarity: np.ndarray) -> np.ndarray:
    rolling_min = rarity.astype(np.int32) << _PLACE_BITS | np.arange(
        len(rarity), dtype=np.int32
    )
    for level in range(_NEIGHBOURS.bit_length() - 1):
        rolling_min = np.minimum(
            rolling_min[: -(1 << level)], rolling_min[1 << level :]
        )
    votes = np.bincount(rolling_min & ((1 << _PLACE_BITS) - 1), minlength=len(rarity))
    return votes[_NEIGHBOURS - 1 : len(rolling_min)] >= _LEAST_VOTES


def _build_filter_chains(hashes: np.ndarray, features_per_text: np.ndarray) -> pa.Array:
    chain_offsets = lengths_to_offsets(-(-features_per_text // FILTER_FEATURES))
    filter_indices = (
        ranges(chain_offsets[:-1] * FILTER_FEATURES, features_per_text)
        // FILTER_FEATURES
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for hash_index in range(_BITS_PER_FEATURE):
        bits[filter_indices, hashes // FILTER_BITS**hash_index % FILTER_BITS] = True
    return binary_array(np.packbits(bits), chain_offsets * (FILTER_BITS // 8))


def _count_matched_bits(filters: np.ndarray, other_filters: np.ndarray) -> float:
    """Sum the bits of each filter that are matched by its best pair of adjacent filters in `other_filters`.

    An insertion shifts all later features along the chain, so one filter's features may span two in the other chain.
    """
    other_fill_ratio = np.bitwise_count(other_filters).sum(axis=1) / FILTER_BITS
    block_size = max(1, _BLOCK_PAIRS // len(other_filters))
    matched_bits = 0.0
    for start in range(0, len(filters), block_size):
        block = filters[start : start + block_size, None]
        set_bits = np.bitwise_count(block).sum(axis=2)
        excess = (
            np.bitwise_count(block & other_filters).sum(axis=2)
            - set_bits * other_fill_ratio
        )
        max_excess = set_bits * (1 - other_fill_ratio)
        noise_threshold = _NOISE_DEVIATIONS * np.sqrt(
            max_excess * other_fill_ratio * (1 - set_bits / FILTER_BITS)
        )
        scores = (
            excess
            / max_excess
            * (excess > np.maximum(noise_threshold, _BITS_PER_FEATURE / 2))
        )
        scores[:, 1:] += scores[:, :-1]
        matched_bits += set_bits[:, 0] @ np.minimum(scores.max(axis=1), 1)
    return matched_bits
