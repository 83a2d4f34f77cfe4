"""Encode batches of texts as token IDs using a tokenizer file from the `tokenizers` library.

A corpus consists mostly of repeated words. If a tokenizer is known never to produce tokens that span word boundaries,
texts are split at those boundaries and each distinct piece is encoded once. Other tokenizers receive whole texts.
"""

import codecs
import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardhouse.llm.arrays import binary_array, lengths_to_offsets, flatten_bytes
from wardhouse.llm.frames import limit_arrow_batch_size
from wardhouse.llm.piece_memo import ID_TYPE, PieceCache
from wardhouse.llm.splicing import CHUNK_CHARS, encode_in_chunks

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

# Normalizers and pre-tokenizers for which `_piece_starts` is valid: byte-level BPE, and BPE with end-of-word markers
# on lowercase text. Neither pattern matches across a boundary from a visible character to whitespace, or from a
# letter to punctuation, and neither uses lookbehind.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SEPARABLE_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_PRE_TOKENIZER, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
]

# Both configs treat a run of Latin-1 letters as one word. Passing it directly to the tokenizer's model is three times
# faster, but it must first be mapped to the byte-level alphabet, where non-printable bytes become U+0100 and above.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Texts are split before punctuation from "!" through this character, so special tokens must not contain any of them.
_LAST_MARK = "/"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors, so it only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    limit_arrow_batch_size(spark)
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(broadcast: Broadcast) -> "Encoder":
    """Return the encoder for a broadcast tokenizer. Each worker reuses the encoder and its cache across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


class Encoder:
    """Encodes whole texts without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.greatest_id = max(self.tokenizer.get_vocab().values())
        self.is_separable = _is_separable(json.loads(definition))
        self._is_lower_case, self._tokenize_word = (
            self.tokenizer.normalizer is not None,
            self.tokenizer.model.tokenize,
        )
        self._memo = PieceCache()

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return flat token IDs with per-text offsets. Append `eos_id` to each text if given."""
        data, text_offsets = flatten_bytes(texts)
        is_start = (
            _piece_starts(data) if self.is_separable else np.zeros(len(data) + 1, bool)
        )
        is_start[text_offsets] = True
        piece_offsets = np.flatnonzero(is_start)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        id_bytes, byte_offsets = flatten_bytes(
            self._memo.look_up(pieces.dictionary, self._piece_ids).take(pieces.indices)
        )
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            byte_offsets[np.searchsorted(piece_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(
            np.diff(offsets) + 1
        )

    def _piece_ids(self, text: str) -> Sequence[int]:
        if self.is_separable and _PLAIN_WORD.fullmatch(text):
            word = (text.lstrip().lower() if self._is_lower_case else text).encode()
            return [
                token.id
                for token in self._tokenize_word(
                    codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)[0]
                )
            ]
        if len(text) > CHUNK_CHARS:
            return np.concatenate(list(encode_in_chunks(self.tokenizer, text)))
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _is_separable(definition: dict) -> bool:
    """Check whether encoding a text piece by piece is guaranteed to produce the same IDs as encoding it whole."""

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return not is_context_sensitive and all(
            char > _LAST_MARK for char in token["content"]
        )

    return (
        (definition["normalizer"], definition["pre_tokenizer"]) in _SEPARABLE_CONFIGS
        and not definition["model"].get("dropout")
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where UTF-8 text can be safely split.

    Splits fall between a visible character and a space or line feed, between such a line feed and a letter, and
    between a letter and punctuation. Only ASCII and Latin-1 letters are recognized.
    """
    is_visible = data > ord(" ")
    # All non-ASCII whitespace is encoded as two bytes starting with C2, or three bytes starting with E1 to E3.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # All characters with lead byte C3 are letters, except the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    is_line_feed = data == ord("\n")
    is_punctuation = (data > ord(" ")) & (data <= ord(_LAST_MARK))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        is_visible[:-1] & (is_line_feed[1:] | (data[1:] == ord(" ")))
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_start[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_letter[2:]
    return is_start
