"""Test text statistics against a Python reference, and rule learning on synthetic and real labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_prose, words
from wardhouse.llm import queries
from wardhouse.llm.corpus import is_held_out, read_table
from wardhouse.llm.decision_lists import Condition, learn_rules
from wardhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wardhouse.session import create_local_df

BASE = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_edge_case_statistics_match_python_reference(spark):
    at_repeat_limit = f"a b c d e {generate_prose(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n \n \nx\nx \n\n#*$%&|<>!",
        generate_prose(2, 10),
        generate_prose(2, 9),
        generate_prose(2, 9),
    ]
    texts += [
        at_repeat_limit,
        at_repeat_limit.replace("a b", "z a b"),
        generate_prose(3, 30_000) + " " + generate_prose(3, 30_000),
    ]
    docs = make_documents(spark, texts).withColumns(
        dict.fromkeys(["n_words", "kept", "words"], F.lit("clash"))
    )
    result_df = apply_quality_rules(docs, [])
    assert list(map(tuple, result_df.select(*BASE).collect())) == list(
        map(expected_base_statistics, texts)
    )
    assert [
        row.text for row in result_df.where("kept").collect() if row.doc_id > 8
    ] == [generate_prose(2, 10), at_repeat_limit]
    assert apply_quality_rules(make_documents(spark, []), []).collect() == []


def test_learns_conjunction_and_second_rule_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.integers(0, 10, 3000).astype(float) for name in "wxyz"}
    is_bad = (features["x"] > 6) | (features["y"] <= 2) & (features["z"] > 4)
    rules = learn_rules(features, is_bad ^ (rng.random(3000) < 0.01))
    assert [sorted(map(str, rule)) for rule in rules] == [
        ["x > 6.5"],
        ["y <= 2.5", "z > 4.5"],
    ]


def rejection_mask(rules, features):
    return np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )


@pytest.mark.parametrize("rare", [3, 59])
def test_learns_rule_for_rare_defect_class(rare):
    classes = np.random.default_rng(0).permutation(
        np.repeat([0, 1, 2], [3000, 3000 - rare, rare])
    )
    features = {"x": (classes == 1).astype(float), "y": (classes == 2).astype(float)}
    assert [list(map(str, rule)) for rule in learn_rules(features, classes > 0)] == [
        ["x > 0.5"],
        ["y > 0.5"],
    ]


def test_learning_continues_after_rejected_rule():
    classes = np.repeat([0, 1, 2], [3000, 1000, 30])
    features = {"x": (classes == 1).astype(float), "y": (classes == 2).astype(float)}
    is_bad = (classes == 1) & (np.arange(len(classes)) % 2 == 0) | (classes == 2)
    assert learn_rules(features, is_bad) == [(Condition("y", True, 0.5),)]


def test_rules_cover_all_of_many_defect_classes():
    classes = np.repeat(np.arange(25), [1000] + [30] * 24)
    features = {
        f"x{class_id}": (classes == class_id).astype(float) for class_id in range(1, 25)
    }
    assert np.array_equal(
        rejection_mask(learn_rules(features, classes > 0), features), classes > 0
    )


@pytest.mark.parametrize("seed", range(5))
def test_label_noise_adds_no_spurious_rules(seed):
    rng = np.random.default_rng(seed)
    is_bad = np.arange(6000) % 2 == 0
    features = {
        "x": is_bad.astype(float),
        **{name: rng.random(6000) for name in "abcdefgh"},
    }
    assert learn_rules(features, is_bad ^ (rng.random(6000) < 0.03)) == [
        (Condition("x", True, 0.5),)
    ]


def test_learns_no_rules_from_constant_or_empty_input(spark):
    assert learn_rules({"x": np.ones(6)}, np.arange(6) < 3) == []
    assert learn_rules({"x": np.arange(6.0)}, np.ones(6, bool)) == []
    assert (
        learn_quality_rules(
            make_documents(spark, []),
            create_local_df(spark, [], "doc_id long, quality int"),
        )
        == []
    )


def test_reports_first_matching_rule(spark):
    short_with_symbols = (
        Condition("symbols_per_word", True, 0.5),
        Condition("n_words", False, 30),
    )
    rules = [short_with_symbols, (Condition("n_words", True, 15),)]
    texts = [
        generate_prose(1, 20).replace(" ", "# "),
        generate_prose(1, 40).replace(" ", "# "),
        generate_prose(1, 15),
        "# # #",
    ]
    assert [
        (row.rejected_by, row.kept)
        for row in apply_quality_rules(make_documents(spark, texts), rules).collect()
    ] == [
        ("symbols_per_word > 0.5 and n_words <= 30", False),
        ("n_words > 15", False),
        (None, True),
        (None, False),
    ]


def test_held_out_predictions_match_labels_without_python_udfs(
    spark, corpus_dir, capsys
):
    predictions_df = queries.rule_verdicts(spark, corpus_dir)
    predictions_df.explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
        if operator in plan
    ]

    labeled_df = read_table(spark, corpus_dir, "documents").join(
        read_table(spark, corpus_dir, "labels"), "doc_id", "left"
    )
    rows = predictions_df.join(
        labeled_df.withColumn("held_out", is_held_out()), "doc_id"
    ).collect()
    assert [tuple(row[name] for name in BASE) for row in rows] == [
        expected_base_statistics(row.text) for row in rows
    ]
    eval_rows = [
        row
        for row in rows
        if row.held_out and row.quality is not None and not row.base_failed
    ]
    assert {(row.quality, row.kept) for row in eval_rows} == {(0, False), (1, True)}
