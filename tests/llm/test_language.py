"""Tests for the conditional random field against brute-force enumeration, and for language ID on unseen texts."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, make_documents, generate_prose
from wardhouse.llm import queries
from wardhouse.llm.corpus import read_table
from wardhouse.llm.crf import forward_backward
from wardhouse.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark):
    """A model trained on two common languages and one rare language, with some unusable rows in the input."""
    rows = [
        (generate_prose(seed, 150, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(100)
    ]
    rows += [
        (generate_prose(0, 400, "cc"), "cc"),
        (None, "dd"),
        ("1 2 3", "ee"),
        (generate_prose(0, 50), None),
    ]
    docs = make_documents(
        spark, [text for text, _ in rows], langs=[lang for _, lang in rows]
    )
    return train_language_model(
        docs.withColumn("label", F.lit("clash")), sample_rows=50
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(0, 1, (3, 3))
    expected_labels = np.zeros((11, 3))
    expected_transitions = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths, positions = [
            np.array(path, int) for path in product(range(3), repeat=end - start)
        ], np.arange(start, end)
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_labels[positions, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, bounds, transitions)
    np.testing.assert_allclose(actual.labels, expected_labels)
    np.testing.assert_allclose(actual.transitions, expected_transitions)


def test_model_learns_languages_with_words_and_favors_self_transitions(model):
    assert model.languages == list(SYLLABLES)
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_identifies_language_spans_in_code_switched_text(spark, model):
    text = f"{generate_prose(900, 10)} 42 {generate_prose(901, 30, 'bb')} {generate_prose(902, 3, 'cc')}"
    (row,) = identify_language(make_documents(spark, [text]), model).collect()
    assert list(map(tuple, row.spans)) == [(0, 10, "aa"), (11, 30, "bb"), (41, 3, "cc")]
    assert row.lang_pred == "bb" and 0.6 < row.score < 0.9


def test_language_id_handles_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "́ ²",
        generate_prose(903, 60_000, "cc"),
        *[generate_prose(904, 5).upper()] * 2,
    ]
    docs = make_documents(spark, texts, langs=["bb"] * len(texts)).withColumn(
        "score", F.lit("clash")
    )
    rows = identify_language(docs, model).collect()
    assert [index for index, row in enumerate(rows) if row.lang_pred == "und"] == [
        0,
        1,
        2,
        3,
        len(EDGE_CASE_TEXTS),
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") == (not row.spans)
        and row.score <= 1
        for row in rows
    )
    assert [row.lang_pred for row in rows[-3:]] == ["cc", "aa", "aa"]
    assert {
        row.score for row in filter_by_language_score(docs, model, 0.9).collect()
    } == {"clash"}
    assert (
        identify_language(make_documents(spark, [None]), model).first().lang_pred
        == "und"
    )
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_language_is_undetermined_without_training_rows(spark):
    empty_model = train_language_model(make_documents(spark, []))
    (row,) = identify_language(
        make_documents(spark, ["some text"]), empty_model
    ).collect()
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert [
        row.text
        for row in filter_by_language_score(
            make_documents(spark, ["é", "1", None]), empty_model, 0.5
        ).collect()
    ] == ["é"]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions_df = queries.document_languages(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions_df.collect() if row.held_out
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) > 0.99
