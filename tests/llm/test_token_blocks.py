"""Round-trip tests for token ids stored in patched frame-of-reference (PFOR) blocks."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_prose
from wardhouse.llm import queries
from wardhouse.llm.corpus import read_table
from wardhouse.llm.pfor import pack_blocks, unpack_blocks
from wardhouse.llm.token_blocks import read_documents, read_range, write_token_blocks

values = st.lists(
    st.sampled_from([0, 1, 2**32 - 1])
    | st.integers(0, 300)
    | st.integers(0, 2**32 - 1),
    max_size=100,
)


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None)
@given(values, st.integers(1, 9), st.sampled_from([0.5, 50, 90, 100]))
def test_pack_unpack_round_trip(sample, repeats, percentile):
    input_values = np.array(sample * repeats, np.uint32)
    assert (
        unpack_blocks(*pack_blocks(input_values, percentile))[
            : len(input_values)
        ].tolist()
        == sample * repeats
    )


def test_outlier_is_patched_without_increasing_bit_width():
    block = 1000 + np.arange(128, dtype=np.uint32) % 4
    block[5] = 1000 + (300 << 2) + 1
    packed, offsets = pack_blocks(block, 90)
    header = [232, 3, 0, 0, 2, 1, 2]
    bit_planes = [0b10101010] * 16 + [0b11001100] * 16
    exception = [5, 44, 1]
    assert (packed.tolist(), offsets.tolist()) == (header + bit_planes + exception, [0])


def test_block_decodes_independently():
    input_values = np.random.default_rng(0).zipf(1.3, 1000).astype(np.uint32)
    packed, offsets = pack_blocks(input_values, 90)
    assert (
        unpack_blocks(packed, offsets[[5]]).tolist() == input_values[640:768].tolist()
    )


def test_edge_case_documents_are_written_in_id_order(spark, tmp_path, byte_tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 40_000), "twice", "twice", "no id"]
    ids = [*range(len(texts) - 3, 0, -1), -4, -4, None]
    docs = make_documents(spark, texts, ids).withColumns(
        {"start": F.lit("clash"), "shard": F.lit("clash")}
    )
    write_token_blocks(docs, str(tmp_path), byte_tokenizer.path, end_id=2, shards=4)

    rows = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    expected = [[*byte_tokenizer.ids(text), 2] for text in reversed(texts)]
    assert [row.doc_id for row in rows] == ids[::-1]
    assert list(map(unpack_token_ids, rows)) == expected
    assert [row.start for row in rows] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()

    token_stream = sum(expected, [])
    for start, stop in [
        (3, 700),
        (len(token_stream) - 30_000, len(token_stream) + 5),
        (9, 9),
    ]:
        parts = read_range(spark, str(tmp_path), start, stop).orderBy("start").collect()
        assert sum(map(unpack_token_ids, parts), []) == token_stream[start:stop]


def test_empty_input_writes_empty_corpus_and_overwrite_is_rejected(
    spark, tmp_path, byte_tokenizer
):
    write_token_blocks(
        make_documents(spark, []), str(tmp_path), byte_tokenizer.path, end_id=2
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_blocks(
            make_documents(spark, ["more"]),
            str(tmp_path),
            byte_tokenizer.path,
            end_id=2,
        )


def test_corpus_round_trips_through_files(spark, corpus_dir, byte_tokenizer):
    expected, offset = [], 0
    for doc in read_table(spark, corpus_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*byte_tokenizer.ids(doc.text), 2], "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.token_blocks(spark, corpus_dir).collect()))
        == expected
    )
