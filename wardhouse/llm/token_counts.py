"""Exact token counting, with memory usage independent of document length."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardhouse.llm.encoding import broadcast_encoder, get_worker_encoder
from wardhouse.llm.frames import map_texts, expand_struct
from wardhouse.llm.splicing import CHUNK_CHARS, OVERLAP_CHARS, encode_in_chunks


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, and `n_chunks`, the number of chunks encoded.

    Texts longer than `chunk_chars` characters are encoded in overlapping chunks that are spliced at stable
    boundaries (see `splicing`); other texts are encoded as one chunk. No special tokens, truncation or padding are
    applied. A null or empty text has zero tokens and one chunk. Rows are processed independently, without a shuffle,
    so duplicates are preserved and empty input gives empty output. Existing columns with either name are overwritten.
    """
    encoder_broadcast = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        encoder = get_worker_encoder(encoder_broadcast)
        needs_chunking = pc.utf8_length(texts).to_numpy() > chunk_chars
        token_counts = np.zeros(len(texts), np.int64)
        chunk_counts = np.ones(len(texts), np.int64)
        token_counts[~needs_chunking] = np.diff(
            encoder.encode(texts.filter(~needs_chunking))[1]
        )
        for i in np.flatnonzero(needs_chunking):
            chunk_sizes = list(
                map(
                    len,
                    encode_in_chunks(
                        encoder.tokenizer, texts[i].as_py(), chunk_chars, overlap_chars
                    ),
                )
            )
            token_counts[i], chunk_counts[i] = sum(chunk_sizes), len(chunk_sizes)
        return pa.StructArray.from_arrays(
            [token_counts, chunk_counts], ["n_tokens", "n_chunks"]
        )

    return expand_struct(
        docs, map_texts(count_batch_tokens, "n_tokens long, n_chunks long", "text")
    )
