"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128, and the last block is padded with its last value. Blocks decode independently:

    header      block minimum (4 bytes), then `width`, the exception count and `high_bytes` (1 byte each)
    bit planes  `width` planes of 16 bytes: bit 0 of every delta from the minimum, then bit 1, and so on
    exceptions  for each delta that needs more bits, its index (1 byte) and the bits above `width` (`high_bytes` bytes)

All numbers are little-endian.
"""

import math

import numpy as np

from wardhouse.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, ranges

BLOCK_VALUES = 128

_VALUE = np.dtype("<u4")
_HEADER = np.dtype(
    [("base", _VALUE), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_VALUES // 8


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as PFOR blocks and return the packed bytes and each block's start offset.

    Each block uses the smallest bit width that fits `percentile` percent of its values.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    blocks = (
        np.append(values, values[-1:].repeat(-len(values) % BLOCK_VALUES))
        .astype(_VALUE)
        .reshape(-1, BLOCK_VALUES)
    )
    headers = np.zeros(len(blocks), _HEADER)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    block_idx, value_idx = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    planes = np.zeros(
        (len(blocks), headers["width"].max(initial=0), _PLANE_BYTES), np.uint8
    )
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & (1 << bit) != 0, axis=1, bitorder="little"
        )
    exceptions = np.column_stack(
        [
            value_idx.astype(np.uint8),
            high_bits[block_idx, value_idx, None].view(np.uint8),
        ]
    )

    offsets = lengths_to_offsets(_HEADER.itemsize + sum(_section_sizes(headers)))
    starts = offsets[:-1]
    packed = np.empty(offsets[-1], np.uint8)
    plane_offsets, exception_offsets = _section_offsets(starts, headers)
    packed[_header_bytes(starts)] = headers.view(np.uint8)
    packed[plane_offsets] = planes[_bit_plane_mask(headers)].ravel()
    packed[exception_offsets] = exceptions[_exception_byte_mask(headers, block_idx)]
    return packed, starts


def unpack_blocks(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode all values in the blocks at the given start offsets, which may be any subset of the block index."""
    headers = packed[_header_bytes(starts)].view(_HEADER)
    plane_offsets, exception_offsets = _section_offsets(starts, headers)
    planes = np.zeros(
        (len(starts), headers["width"].max(initial=0), _PLANE_BYTES), np.uint8
    )
    planes[_bit_plane_mask(headers)] = packed[plane_offsets].reshape(-1, _PLANE_BYTES)
    deltas = np.zeros((len(starts), BLOCK_VALUES), _VALUE)
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")

    block_idx = offsets_to_segment_ids(lengths_to_offsets(headers["exceptions"]))
    exceptions = np.zeros((len(block_idx), 1 + _VALUE.itemsize), np.uint8)
    exceptions[_exception_byte_mask(headers, block_idx)] = packed[exception_offsets]
    deltas[block_idx, exceptions[:, 0]] |= (
        exceptions[:, 1:].copy().view(_VALUE).ravel() << headers["width"][block_idx]
    )
    return (deltas + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _header_bytes(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(_HEADER.itemsize)).ravel()


def _section_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width, n_exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in ("width", "exceptions", "high_bytes")
    )
    return width * _PLANE_BYTES, n_exceptions * (1 + high_bytes)


def _section_offsets(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of every byte in the blocks' bit-plane sections and in their exception sections."""
    plane_size, exception_size = _section_sizes(headers)
    return ranges(starts + _HEADER.itemsize, plane_size), ranges(
        starts + _HEADER.itemsize + plane_size, exception_size
    )


def _bit_plane_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]


def _exception_byte_mask(headers: np.ndarray, block_idx: np.ndarray) -> np.ndarray:
    return np.arange(1 + _VALUE.itemsize) <= headers["high_bytes"][block_idx, None]
