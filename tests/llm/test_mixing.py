"""Tests for word target allocation, tree-based shard quota splitting and source mixing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_prose, words
from wardhouse.llm import mixing, queries
from wardhouse.llm.corpus import read_table
from wardhouse.llm.mixing import (
    MixConfig,
    allocate_word_targets,
    mix_documents,
    shard_quotas,
    count_sampled_words,
)


def test_excess_from_capped_sources_is_redistributed():
    assert allocate_word_targets([10, 100, 890], [1, 1, 1], 1, 3) == [30, 300, 670]
    assert allocate_word_targets([10, 120, 870], [1, 1, 1], 1, 3) == [30, 360, 610]
    assert allocate_word_targets([100, 100, 0, 100], [1, 3, 2, 0], 1, 3) == [
        75,
        225,
        0,
        0,
    ]
    with pytest.raises(ValueError):
        allocate_word_targets([1], [-1], 1, 3)


def test_shard_quotas_are_exact_balanced_and_disjoint():
    quotas = np.array([1000, 0, 3, 250])
    offsets, counts = map(
        np.array,
        zip(
            *(shard_quotas(quotas, 13, shard, seed=1) for shard in range(13)),
            strict=True
        ),
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert set(counts.sum(axis=1)) == {96, 97}
    assert offsets.tolist() == (counts.cumsum(axis=0) - counts).tolist()


def test_shard_quotas_follow_hypergeometric_distribution():
    samples = [
        shard_quotas(np.array([30, 70]), 4, 2, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(25 * 0.3, rel=0.02)
    assert np.var(samples) == pytest.approx(25 * 0.3 * 0.7 * 75 / 99, rel=0.1)


def test_each_block_is_assigned_exactly_once(spark):
    assignments = mixing._assign_blocks_to_shards(
        spark, np.array([12, 0, 1, 30]), 5, seed=0
    ).collect()
    expected = [
        (source_index, block)
        for source_index, quota in enumerate([12, 0, 1, 30])
        for block in range(quota)
    ]
    assert sorted((row.number, row.block) for row in assignments) == expected


def test_mix_matches_sampling_stats_for_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 5000),
        *(generate_prose(seed, 30) for seed in range(150)),
        *["the same row"] * 40,
    ]
    ids = [None, *range(len(texts) - 41), *[-1] * 40]
    sources = ["big"] * 130 + [None] * 20 + ["unwanted"] * 10 + ["é"] * 40
    conflicting_columns = dict.fromkeys(["size", "shard", "carried"], F.lit("clash"))
    docs = make_documents(spark, texts, ids, sources=sources).withColumns(
        conflicting_columns
    )
    config = MixConfig({"big": 1, None: 1, "é": 1}, share=0.5, block_words=50)

    sampling_stats = count_sampled_words(docs, config).collect()
    assert Counter((row.doc_id, row.size) for row in sampling_stats) == Counter(
        zip(ids, map(len, map(words, texts)))
    )
    assert {
        (row.source_size, row.target, row.taken)
        for row in sampling_stats
        if row.doc_id == -1
    } == {(120, 360, 9)}

    mixed_df = mix_documents(docs.repartition(3), config)
    assert mixed_df.columns == docs.columns
    rows, expected = mixed_df.collect(), Counter()
    for row in sampling_stats:
        expected[row.doc_id] += len(row.shards)
    assert Counter(row.doc_id for row in rows) == +expected
    assert Counter(row.source for row in rows if row.source != "big") == {
        None: 60,
        "é": 120,
    }
    assert {row.shard for row in rows} == {"clash"}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_yields_empty_mix(spark, texts):
    assert (
        mix_documents(make_documents(spark, texts), queries.MIX_CONFIG).collect() == []
    )
    assert [
        row.taken
        for row in count_sampled_words(
            make_documents(spark, texts), queries.MIX_CONFIG
        ).collect()
    ] == [0] * len(texts)


def test_each_corpus_source_is_within_half_a_document_of_target(spark, corpus_dir):
    sources = read_table(spark, corpus_dir, "documents").select("doc_id", "source")
    mix = (
        queries.source_mix(spark, corpus_dir)
        .join(sources, "doc_id")
        .toArrow()
        .to_pandas()
    )
    by_source = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    weights = 1 + np.arange(len(by_source)) % 3
    np.testing.assert_allclose(
        by_source.target, mix["size"].sum() * weights / weights.sum()
    )
    assert ((by_source.taken - by_source.target).abs() <= by_source["size"] / 2).all()
    assert (mix.taken <= 3 * mix["size"]).all()
