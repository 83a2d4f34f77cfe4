"""Interpretable quality rules: two fixed base rules, followed by a decision list learned from labelled documents.

Statistics and rules are Spark SQL expressions, so no Python runs on the executors.
"""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.decision_lists import Rule, learn_rules
from wardhouse.llm.text_statistics import with_statistics
from wardhouse.llm.training import balanced_sample, join_labels
from wardhouse.sources.scratch import Scratch

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Ratio features available to rules, as (numerator, denominator) pairs of statistics columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_rows: int = 6_000,
    sample_bytes: int = 16 * 1024 * 1024,
) -> list[Rule]:
    """Learn rules that reject documents that pass the base rules but are labelled 0 in `label_column` of `labels`.

    Rules are fitted on the statistics of a sample of at most `sample_rows` full texts and about `sample_bytes`.
    Null labels and ids are ignored, and duplicate labels are resolved by majority vote. No rules are returned unless
    both classes are present.
    """
    features = _measures()
    with Scratch(docs.sparkSession) as scratch:
        sample = balanced_sample(
            join_labels(scratch, docs, labels, label_column), sample_rows, sample_bytes
        )
        rows = (
            with_statistics(sample)
            .filter(~_fails_base_rules())
            .select("draw", "label", *features.values())
            .collect()
        )
    _, label, *values = np.array(sorted(rows), float).reshape(-1, 2 + len(features)).T
    return learn_rules(dict(zip(features, values, strict=True)), label == 0)


def apply_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add statistics for each full `text` (see `text_statistics`), plus `base_failed`, `rejected_by` and `kept`.

    A text fails the base rules if it has fewer than 10 words (including null or empty text) or more than 20% of its
    words are in repeated n-grams; values exactly at a threshold pass. For texts that pass, `rejected_by` describes
    the first learned rule that rejects them. Rows are evaluated independently without a shuffle, so duplicates are
    preserved and empty input stays empty. Existing output columns are overwritten.
    """
    features = _measures()
    rejection_reason = F.when(F.col("base_failed"), F.lit(None).cast("string"))
    for rule in rules:
        matches_rule = reduce(
            operator.and_, (condition.holds(features) for condition in rule)
        )
        rejection_reason = rejection_reason.when(
            matches_rule, " and ".join(map(str, rule))
        )
    return (
        with_statistics(docs)
        .withColumn("base_failed", _fails_base_rules())
        .withColumn("rejected_by", rejection_reason)
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _measures() -> dict[str, Column]:
    ratios = {
        name: F.col(numer) / F.greatest(denom, F.lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
    return {"n_words": F.col("n_words"), **ratios}
