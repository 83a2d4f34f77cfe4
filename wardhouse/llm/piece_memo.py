"""A fixed-size cache of token ids for short pieces of text, with vectorized batch lookups."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wardhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    extend_hash,
)

# Token ids are returned as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each slot is 64 bytes, so the cache uses 128 MB per worker.
SLOTS = 1 << 21

# A slot holds a piece and its ids, each padded with a sentinel that never occurs in UTF-8 or in a vocabulary.
_KEY_BYTES, _NO_BYTE = 24, 0xFF
_SLOT_IDS, _NO_ID = 10, 0xFFFFFFFF


class PieceCache:
    """A direct-mapped cache with byte-for-byte key comparison. A slot collision evicts the existing entry."""

    def __init__(self) -> None:
        self._keys = np.zeros((SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((SLOTS, _SLOT_IDS), ID_TYPE)

    def look_up(
        self, pieces: pa.Array, encode: Callable[[str], Sequence[int]]
    ) -> pa.Array:
        """Return the token ids of each UTF-8 piece as one binary value, calling `encode` on cache misses."""
        data, offsets = flatten_bytes(pieces)
        keys = _to_padded_rows(data, offsets, _KEY_BYTES, _NO_BYTE).view(np.uint64)
        key_fits = np.diff(offsets) < _KEY_BYTES
        slots = (reduce(extend_hash, keys.T) % len(self._keys)).view(np.int64)
        is_hit = key_fits & reduce(
            np.logical_and, (self._keys.take(slots, axis=0) == keys).T
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        rows = self._ids.take(slots[hits], axis=0)
        cached_ids = binary_array(
            rows[rows != _NO_ID], lengths_to_offsets((rows != _NO_ID).sum(axis=1))
        )

        encoded = list(
            map(
                encode,
                pieces.take(misses).cast(pa.string()).to_numpy(zero_copy_only=False),
            )
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        id_offsets = lengths_to_offsets(list(map(len, encoded)))
        cacheable = np.flatnonzero(
            key_fits[misses] & (np.diff(id_offsets) <= _SLOT_IDS)
        )
        target_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[target_slots] = keys[misses[cacheable[first_idx]]]
        self._ids[target_slots] = _to_padded_rows(ids, id_offsets, _SLOT_IDS, _NO_ID)[
            cacheable[first_idx]
        ]

        result_idx = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached_ids, binary_array(ids, id_offsets)]).take(
            result_idx
        )


def _to_padded_rows(
    values: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> np.ndarray:
    """Truncate or pad each segment to a fixed-width row. `pad_value` must have all its bits set."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    pad_masks = np.triu(np.full((width + 1, width), pad_value, values.dtype))
    return rows | pad_masks.take(np.diff(offsets), axis=0, mode="clip")
