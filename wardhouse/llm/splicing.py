"""Tokenize very large texts in overlapping chunks, producing exactly the same ids as a single call on the full text.

A tokenizer needs over a hundred bytes of memory per input character, so very large texts are encoded in chunks.
Tokens near a chunk's edges may be incorrect, so adjacent chunks are spliced at a boundary where both are correct.

Why splicing is exact: the tokenizer splits its input into words from left to right, without lookbehind, and encodes
each word independently. The left chunk therefore matches the full-text encoding except at its end: one special token,
which may be truncated, and the two preceding words, which lookahead and combining marks can change. If the right chunk
starts a word at the same offset, with the same margin from its own start, both scans stay aligned from that point.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from tokenizers import Encoding, Tokenizer

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

_UNSTABLE_EDGE_WORDS = 2


class _Chunk(NamedTuple):
    start: int
    stop: int
    encoding: Encoding


class _Word(NamedTuple):
    offset: int
    ids: tuple[int, ...]


def encode_in_chunks(
    tokenizer: Tokenizer,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Iterator[np.ndarray]:
    """Yield the token ids of a text as consecutive arrays.

    If two chunks share no stable boundary, the left chunk is extended to double their overlap. A text with no
    boundaries, such as one very long word, is therefore encoded as a single chunk.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    margin = max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )

    def encode_chunk(start: int, length: int) -> _Chunk:
        stop = min(len(text), start + length)
        return _Chunk(
            start, stop, tokenizer.encode(text[start:stop], add_special_tokens=False)
        )

    left = encode_chunk(0, chunk_chars)
    next_token_idx = 0
    while left.stop < len(text):
        start, overlap = left.stop - overlap_chars, overlap_chars
        while left.stop < len(text):
            right = encode_chunk(start, chunk_chars + overlap)
            if boundary := _find_stable_boundary(left, right, margin):
                yield np.array(
                    left.encoding.ids[next_token_idx : boundary[0]], np.uint32
                )
                left, next_token_idx = right, boundary[1]
                break
            overlap *= 2
            left = encode_chunk(left.start, start + overlap - left.start)
    yield np.array(left.encoding.ids[next_token_idx:], np.uint32)


def _find_stable_boundary(
    left: _Chunk, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Find a word with the same offset and ids in both chunks, and return its first token index in each."""
    left_words, right_words = (
        _index_interior_words(chunk, right.start + margin, left.stop - margin)
        for chunk in (left, right)
    )
    return next(
        (
            (token_idx, right_words[word])
            for word, token_idx in left_words.items()
            if word in right_words
        ),
        None,
    )


def _index_interior_words(chunk: _Chunk, start: int, stop: int) -> dict[_Word, int]:
    """Map each word starting in [start, stop) to its first token index, excluding the unstable words at each edge."""
    encoding, ids = chunk.encoding, chunk.encoding.ids

    def get_offset(idx: int) -> int:
        return chunk.start + encoding.token_to_chars(idx)[0]

    def is_word_start(idx: int) -> bool:
        # Normalization can expand one character into several words, which then share an offset.
        return encoding.token_to_word(idx) != encoding.token_to_word(
            idx - 1
        ) and get_offset(idx) > get_offset(idx - 1)

    start_idx, end_idx = (
        bisect_left(range(len(ids)), offset, key=get_offset) for offset in (start, stop)
    )
    word_starts = [
        idx for idx in range(max(start_idx, 1), end_idx) if is_word_start(idx)
    ]
    stable_spans = pairwise(word_starts[_UNSTABLE_EDGE_WORDS:-_UNSTABLE_EDGE_WORDS])
    return {
        _Word(get_offset(first), tuple(ids[first:end])): first
        for first, end in stable_spans
    }
