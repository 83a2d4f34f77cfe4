"""Tests for entropy and feature selection against naive implementations, and for digest similarity after edits."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_prose
from wardhouse.llm import fingerprints
from wardhouse.llm.fingerprints import (
    compare_digests,
    digests,
    entropy_classes,
    fingerprint,
    fingerprint_similarity,
    rank_entropies,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return rank_entropies(
        make_documents(
            spark, [None, *(generate_prose(seed, 500) for seed in range(20))]
        )
    )


def text_similarity(left, right, ranks):
    return compare_digests(*digests(pa.array([left, right]), ranks).to_pylist())


def test_rolling_entropy_matches_per_window_entropy():
    data = generate_prose(0, 100).encode() + b"a" * 40 + bytes(range(64))
    distributions = [
        np.array(list(Counter(data[start : start + 32]).values())) / 32
        for start in range(len(data) - 31)
    ]
    expected = [-200 * (probs @ np.log2(probs)) for probs in distributions]
    np.testing.assert_allclose(
        entropy_classes(np.frombuffer(data, np.uint8)), expected, atol=1.05
    )


def test_feature_selection_matches_naive_sliding_window_vote():
    window_ranks = np.random.default_rng(0).integers(0, 40, 600)
    votes = Counter(
        start + window_ranks[start : start + 32].argmin()
        for start in range(len(window_ranks) - 31)
    )
    assert fingerprints._has_enough_votes(window_ranks).tolist() == [
        votes[pos] >= 8 for pos in range(31, 569)
    ]


def test_most_frequent_entropy_class_is_ranked_last(spark, ranks):
    classes = np.concatenate(
        [
            entropy_classes(np.frombuffer(generate_prose(n, 500).encode(), np.uint8))
            for n in range(20)
        ]
    )
    assert ranks[np.bincount(classes).argmax()] == 1000
    assert rank_entropies(make_documents(spark, [])).tolist() == list(
        range(1000, -1, -1)
    )


@pytest.mark.parametrize("n_words", [200, 20_000])
def test_similarity_tracks_overlap_regardless_of_position(ranks, n_words):
    text = generate_prose(1, n_words)
    other = generate_prose(2, n_words)
    quarter = len(text) // 4
    assert text_similarity(
        text, text[:-quarter] + other[:quarter], ranks
    ) == pytest.approx(0.75, abs=0.1)
    assert text_similarity(
        text, other[: 2 * quarter + 7] + text[: 2 * quarter], ranks
    ) == pytest.approx(0.5, abs=0.1)
    assert (
        text_similarity(text, other, ranks)
        == text_similarity(other, text, ranks)
        < 0.02
    )


def test_digest_is_independent_of_batching_and_block_size(ranks, monkeypatch):
    texts = [generate_prose(3, 900), "", "short", "é" * 16, generate_prose(4, 50)]
    expected = [digests(pa.array([text]), ranks)[0].as_py() for text in texts]
    monkeypatch.setattr(fingerprints, "_BLOCK_WINDOWS", 50)
    assert digests(pa.array(texts), ranks).to_pylist() == expected


def test_fingerprint_handles_edge_cases_and_matches_for_equal_texts(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, generate_prose(5, 50_000), generate_prose(5, 50_000)]
    docs = (
        make_documents(spark, texts)
        .withColumn("digest", F.lit("clash"))
        .withColumn("digest", fingerprint("text", ranks))
    )
    null_digest = F.lit(None).cast("binary")
    rows = docs.select(
        "digest",
        fingerprint_similarity("digest", "digest"),
        fingerprint_similarity("digest", null_digest),
    ).collect()
    actual = [row.digest for row in rows]
    assert list(map(actual.index, actual)) == [
        0,
        0,
        *range(2, len(texts) - 1),
        len(texts) - 2,
    ]
    assert {row[1:] for row in rows} == {(1.0, None)}
    assert make_documents(spark, []).select(fingerprint("text", ranks)).collect() == []
