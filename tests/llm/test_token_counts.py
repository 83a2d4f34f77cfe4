"""Test that piecewise and chunked encoding match the tokenizer library's full-text encoding."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)
from wardhouse.llm import piece_memo, queries
from wardhouse.llm.corpus import read_table
from wardhouse.llm.encoding import Encoder
from wardhouse.llm.splicing import encode_in_chunks
from wardhouse.llm.token_counts import count_tokens

FRAGMENTS = [
    *"aeSlt'.,!|<19×÷-/ \n\t  \x85\x1ć̣éİß漢😀가",
    " the",
    "  ",
    "'ll",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 30])),
    max_size=150,
).map(lambda runs: "".join(fragment * repeats for fragment, repeats in runs))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(Path(tokenizer.path).read_text())


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(tricky_texts, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.is_separable
    assert encode_texts(encoder, texts, 7) == [
        [*tokenizer.ids(text), 7] for text in texts
    ]


def test_encodes_latin_and_adjacent_code_points(tokenizer, encoder):
    texts = [
        f"{chr(code_point)} a{chr(code_point)}b {chr(code_point)}.\n{chr(code_point)}'s"
        for code_point in range(0x300)
    ]
    assert encode_texts(encoder, texts) == list(map(tokenizer.ids, texts))


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    config = json.loads(Path(byte_tokenizer.path).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    fallback_encoder = Encoder(json.dumps(config))
    texts = ["one, two.\nthree", generate_prose(1, 6000)]
    assert not fallback_encoder.is_separable
    assert encode_texts(fallback_encoder, texts) == [
        fallback_encoder.tokenizer.encode(text).ids for text in texts
    ]


def test_full_cache_does_not_affect_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(piece_memo, "SLOTS", 10)
    encoder = Encoder(Path(tokenizer.path).read_text())
    for seed in range(3):
        assert encode_texts(encoder, [generate_prose(seed, 200)]) == [
            tokenizer.ids(generate_prose(seed, 200))
        ]


@settings(max_examples=200, deadline=None)
@given(
    parts=st.lists(tricky_texts, min_size=4, max_size=6),
    chunk=st.integers(50, 120),
    overlap=st.integers(1, 49),
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, parts, chunk, overlap):
    text = generate_prose(0, 12).join(parts)
    assert np.concatenate(
        list(encode_in_chunks(tokenizer.library, text, chunk, overlap))
    ).tolist() == tokenizer.ids(text)


def test_overlap_expands_past_long_word_and_chunking_continues(tokenizer):
    text = f"{generate_prose(1, 30)} {'ab' * 900} {generate_prose(2, 600)}"
    chunks = list(encode_in_chunks(tokenizer.library, text, 300, 100))
    assert np.concatenate(chunks).tolist() == tokenizer.ids(text)
    assert len(chunks[0]) > len(tokenizer.ids("ab" * 900)) and len(chunks) > 1


def test_overlap_must_be_smaller_than_chunk_size(word_tokenizer):
    with pytest.raises(ValueError):
        list(encode_in_chunks(word_tokenizer.library, "text", 10, 10))


def test_counts_tokens_per_row_for_edge_cases(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 30_000), "twice", "twice"]
    docs = make_documents(spark, texts, ids=[None] * len(texts)).withColumn(
        "N_TOKENS", F.lit("clash")
    )
    rows = count_tokens(docs, tokenizer.path).collect()
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.ids(text)) for text in texts
    ]
    assert rows[0].n_chunks == 1 and rows[-3].n_chunks > 10
    assert count_tokens(make_documents(spark, []), tokenizer.path).collect() == []


def test_corpus_token_counts_match_library(spark, corpus_dir, word_tokenizer):
    counts = collect_by_id(queries.token_counts(spark, corpus_dir))
    for doc in read_table(spark, corpus_dir, "documents").collect():
        n_tokens = len(word_tokenizer.ids(doc.text))
        assert counts.pop(doc.doc_id)[1:4] == (
            len(doc.text.encode()),
            n_tokens,
            n_tokens > 2048,
        )
    assert not counts
