"""Tests for the quality classifier's solver against a known optimum, and for its predictions on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_prose, words
from wardhouse.llm import quality_classifier, queries
from wardhouse.llm.corpus import read_table
from wardhouse.llm.quality_classifier import (
    extract_binary_features,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from wardhouse.llm.training import balanced_sample, join_labels
from wardhouse.session import create_local_df
from wardhouse.sources.scratch import Scratch

LABELS = "doc_id long, quality int"


def repetitive_text(seed, lang="aa"):
    """Return synthetic low-quality text in which every word is repeated."""
    return " ".join(
        word for word in words(generate_prose(seed, 8, lang)) for _ in range(12)
    )


def test_coordinate_descent_maximizes_margin_and_respects_cost_bound(monkeypatch):
    monkeypatch.setattr(quality_classifier, "_TOLERANCE", 1e-9)
    examples = [
        (np.arange(2), np.array(point, float))
        for point in [(2, 0), (5, 1), (0, -1), (-3, -3)]
    ]
    labels = np.array([1, 1, -1, -1])
    assert quality_classifier.dual_coordinate_descent(
        examples, labels, np.full(4, 10), 2
    ) == pytest.approx([0.5, 1])
    assert quality_classifier.dual_coordinate_descent(
        examples, labels, np.full(4, 0.3), 2
    ) == pytest.approx([0.5, 0.3])


def test_log_count_ratio_sign_indicates_feature_class():
    ratios = quality_classifier.log_count_ratios(np.array([[9, 0, 0], [0, 9, 0]]))
    assert ratios == pytest.approx([-np.log(10), np.log(10), 0])


def test_features_are_independent_of_batching():
    texts = ["a b", "b", "", "b b c!"]
    text_indices, features = extract_binary_features(pa.array(texts))
    assert [features[text_indices == n].tolist() for n in range(4)] == [
        extract_binary_features(pa.array([text]))[1].tolist() for text in texts
    ]


def test_labels_use_majority_vote_and_sample_respects_size_limits(spark):
    votes = [
        (0, 1),
        (0, 1),
        (0, 0),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 0),
        *((n, 1) for n in range(4, 200)),
    ]
    with Scratch(spark) as scratch:
        docs = make_documents(spark, ["ten bytes."] * 200)
        labelled_df = join_labels(
            scratch, docs, create_local_df(spark, votes, LABELS), "quality"
        )
        assert sorted(
            (row.doc_id, row.label)
            for row in labelled_df.filter("doc_id < 4").collect()
        ) == [(0, 1), (3, 0)]
        assert (
            sorted(
                row.label for row in balanced_sample(labelled_df, 20, 10_000).collect()
            )
            == [0] + [1] * 10
        )
        assert (
            sorted(row.label for row in balanced_sample(labelled_df, 20, 60).collect())
            == [0] + [1] * 3
        )


def test_scores_edge_cases_and_rejects_repetitive_text_with_unseen_words(spark):
    train_df = make_documents(
        spark,
        [
            generate_prose(seed, 5 + 3 * seed) if seed % 4 else repetitive_text(seed)
            for seed in range(80)
        ]
        + [None],
    )
    model = train_quality_model(
        train_df,
        create_local_df(
            spark, [(n, int(n % 4 > 0 or n == 80)) for n in range(81)], LABELS
        ),
    )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(900, 30_000),
        *[generate_prose(901, 50)] * 2,
        repetitive_text(902, "bb"),
    ]
    docs = make_documents(spark, texts).withColumns(
        {"score": F.lit("clash"), "predicted": F.lit("clash")}
    )
    rows = score_quality(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[0].score == rows[1].score and rows[-2].score == rows[-3].score
    assert [row.predicted for row in rows[-4:]] == [1, 1, 1, 0]
    assert [row.score for row in filter_by_quality_score(docs, model).collect()] == [
        "clash"
    ] * sum(r.predicted for r in rows)
    assert score_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    model = train_quality_model(
        make_documents(spark, ["one text"]), create_local_df(spark, labels, LABELS)
    )
    for texts in (["one text", "other words"], [""]):
        assert set(model.scores(pa.array(texts)) >= 0.5) == {predicted}


def test_per_class_recall_on_held_out_documents(spark, corpus_dir):
    scored_rows = (
        queries.quality_scores(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in scored_rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.95
        )
