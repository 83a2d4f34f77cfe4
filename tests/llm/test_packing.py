"""Tests that sequence packing preserves all tokens, fills sequences and balances attention cost."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_prose
from wardhouse.llm import queries
from wardhouse.llm.corpus import read_table
from wardhouse.llm.packing import (
    assign_by_cost,
    attention_cost,
    pack_documents,
    explode_pieces,
)


def test_assigns_document_to_lowest_cost_sequence_rather_than_shortest():
    # After assigning lengths 10, 6 and 5, the first sequence has 10 tokens (cost 26.7) and the second 11 (cost 21.2).
    assignments = assign_by_cost(np.array([4, 10, 5, 6]), capacity=16, hidden_size=1)
    assert assignments.tolist() == [
        [0, 1, 0, 10],
        [1, 3, 0, 6],
        [1, 2, 0, 5],
        [1, 0, 0, 4],
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    assignments = assign_by_cost(np.array([7, 7, 6]), capacity=10, hidden_size=1)
    assert assignments.tolist() == [
        [0, 0, 0, 7],
        [1, 1, 0, 7],
        [0, 2, 0, 3],
        [1, 2, 3, 3],
    ]


def test_balances_cost_better_than_sequential_packing():
    lengths = (
        np.random.default_rng(0).lognormal(5, 0.8, 2000).clip(1, 900).astype(np.int64)
    )
    sequence_ids, _, _, piece_lengths = assign_by_cost(lengths, 2048, 64).T
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, attention_cost(np.diff(boundaries), 64)
    )[:-1]
    assert (
        np.bincount(sequence_ids, attention_cost(piece_lengths, 64)).std()
        < 0.75 * sequential_costs.std()
    )


def test_packing_preserves_all_tokens_for_edge_cases(spark, word_tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000), *["again and again"] * 300]
    ids = [None, *range(len(EDGE_CASE_TEXTS)), *[99] * 300]
    docs = make_documents(spark, texts, ids).withColumns(
        {"group": F.lit("clash"), "ids": F.lit("clash")}
    )
    sequences = pack_documents(
        docs, word_tokenizer.path, end_id=1, capacity=100, group_pieces=50
    )

    actual = Counter()
    for piece in explode_pieces(sequences).collect():
        actual.update(
            (piece.doc_id, *token)
            for token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
        )
    tokenized_docs = [
        (doc_id, [*word_tokenizer.ids(text), 1])
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, tokens in tokenized_docs
        for token in enumerate(tokens)
    )

    rows = sorted(sequences.collect())
    assert len({row.sequence_id for row in rows}) == len(rows)
    repacked_df = pack_documents(
        docs.repartition(5),
        word_tokenizer.path,
        end_id=1,
        capacity=100,
        group_pieces=50,
    )
    assert sorted(repacked_df.collect()) == rows


def test_pads_sequence_unless_length_is_power_of_two(spark, word_tokenizer):
    def get_packed_ids(texts):
        rows = pack_documents(
            make_documents(spark, texts),
            word_tokenizer.path,
            end_id=1,
            capacity=8,
            pad_id=9,
        ).collect()
        return [np.frombuffer(row.ids, "<u4").tolist() for row in rows]

    assert get_packed_ids([""] * 4) == [[1, 1, 1, 1]]
    assert get_packed_ids([""] * 3) == [[1, 1, 1, 9, 9, 9, 9, 9]]
    assert get_packed_ids([]) == []


def test_corpus_is_packed_without_gaps(spark, corpus_dir, word_tokenizer):
    docs = read_table(spark, corpus_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*word_tokenizer.ids(doc.text), 1], "<u4") for doc in docs
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * len(sequence_lengths)
