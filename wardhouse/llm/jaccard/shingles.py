"""Shingle sets as sorted arrays of 64-bit hashes, and their bitmap signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.arrays import extend_hash, hash_values, sorted_unique, split_words

_BITS_PER_SHINGLE = 4
_NARROWEST_BITMAP, _WIDEST_BITMAP = 64, 32_768


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text after ASCII lowercasing.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    padding = shingle_words - 1
    lengths = np.diff(words.bounds)
    padded = np.insert(
        hash_values(words.vocabulary)[words.codes],
        np.repeat(words.bounds[1:], padding),
        0,
    )
    window_hashes = np.zeros(max(0, len(padded) - padding), np.uint64)
    for shift in range(shingle_words):
        window_hashes = extend_hash(
            window_hashes, padded[shift : shift + len(window_hashes)]
        )
    starts = words.bounds[:-1] + padding * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - padding, lengths > 0)
    return [
        sorted_unique(window_hashes[start:end].view(np.int64))
        for start, end in zip(starts, ends, strict=True)
    ]


def build_bitmap(shingles: np.ndarray) -> bytes:
    """Return a bitmap in which each shingle flips one bit. The width is a power of two based on the set size.

    Shared shingles cancel under XOR, so the Hamming distance between two bitmaps is at most the size of the sets'
    symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    width = min(
        max(1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length(), _NARROWEST_BITMAP),
        _WIDEST_BITMAP,
    )
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width) & 1
    ).tobytes()


def fold_to_common_width(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold bitmaps to the smallest width among them, as if built at that width. Return one uint64 row each."""
    num_words = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, num_words))
            for bits in bitmaps
        ]
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty arrays of distinct values."""
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
