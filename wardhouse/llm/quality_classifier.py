"""A quality classifier based on an SVM with naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each text is represented by two groups of hashed binary features: word unigrams and bigrams, and word-shape n-grams
of up to four words. A shape encodes a word's character classes, its trailing punctuation, and whether it repeats the
previous word, so it generalizes to words not seen in training. Each feature is scaled by its log-count ratio between
good and bad texts, each feature group is L2-normalized, and a linear model is fitted with hinge loss.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    flatten_bytes,
    extend_hash,
    hash_values,
    offsets_to_segment_ids,
    sorted_unique,
    split_words,
    iter_text_slices,
)
from wardhouse.llm.frames import map_texts, limit_arrow_batch_size
from wardhouse.llm.training import balanced_sample, fit_in_task, join_labels
from wardhouse.sources.scratch import Scratch

# Each feature group is hashed to this many bits, which fixes the model size at 8 MB.
_KIND_BITS = 18
FEATURES = 2 << _KIND_BITS

_LONGEST_WORD_RUN, _LONGEST_SHAPE_RUN = 2, 4
_LOWER, _UPPER, _DIGIT, _NOT_ASCII, _MARK, _REPEATED = (256 << bit for bit in range(6))

_MOST_EPOCHS = 30
_TOLERANCE = 0.05

# The margin is scaled by this factor before the sigmoid, so a support vector scores 0.95 or 0.05.
_SCORE_SLOPE = 3


class QualityModel(NamedTuple):
    """The log-count ratio and the learned weight of each feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text. `texts` must not contain nulls."""
        text_idx, feature = extract_binary_features(texts)
        margins = (
            np.bincount(
                text_idx,
                _scale_features(text_idx, feature, self.ratios) * self.weights[feature],
                len(texts),
            )
            + self.bias
        )
        return (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_rows: int = 6_000,
    sample_bytes: int = 16 * 1024 * 1024,
    penalty: float = 10.0,
) -> QualityModel:
    """Train a binary document classifier on the 0/1 values in `label_column` of `labels`.

    Log-count ratios are computed over all labelled documents. The weights are fitted on a sample of at most
    `sample_rows` full texts and about `sample_bytes`, with balanced class weights; `penalty` is the cost of a margin
    violation. Null labels and ids are ignored, and duplicate labels are resolved by majority vote. If only one class
    is present, it is always predicted; with no labels, every score is 0.5.
    """
    with Scratch(docs.sparkSession) as scratch:
        labelled_docs = join_labels(scratch, docs, labels, label_column)
        ratios = log_count_ratios(_count_features(labelled_docs))

        def fit(sample: pa.Table) -> QualityModel:
            sample = sample.sort_by("draw")
            return fit_weights(
                sample["text"].combine_chunks(),
                sample["label"].to_numpy(),
                ratios,
                penalty,
            )

        return QualityModel(
            *fit_in_task(balanced_sample(labelled_docs, sample_rows, sample_bytes), fit)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each `text` in full, adding `score` (0 to 1) and `predicted` (1 if the score is at least 0.5).

    Null or empty text has no features, so its score depends only on the bias. Rows are scored independently without
    a shuffle, so duplicates are preserved and empty input stays empty. Existing output columns are overwritten.
    """
    return docs.withColumn("score", _score_column(docs, model)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score` (see `score_quality`), leaving their columns unchanged."""
    return docs.filter(_score_column(docs, model) >= min_score)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs in ascending order, as two parallel arrays."""
    words = split_words(texts)
    text_idx = offsets_to_segment_ids(words.bounds)
    shapes = _word_shapes(words.vocabulary)[words.codes]
    shapes[1:][
        (words.codes[1:] == words.codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ] |= _REPEATED
    feature_groups = [
        (hash_values(words.vocabulary)[words.codes], _LONGEST_WORD_RUN),
        (shapes, _LONGEST_SHAPE_RUN),
    ]
    keys = []
    for group_idx, (terms, max_ngram_size) in enumerate(feature_groups):
        ngram_hashes = np.zeros(len(terms), np.uint64)
        base = text_idx * FEATURES + (group_idx << _KIND_BITS)
        for shift in range(max_ngram_size):
            last_terms = terms[shift:]
            ngram_hashes = extend_hash(ngram_hashes[: len(last_terms)], last_terms)
            ngram_keys = base[shift:] + (ngram_hashes >> (64 - _KIND_BITS)).view(
                np.int64
            )
            keys.append(ngram_keys[text_idx[: len(last_terms)] == text_idx[shift:]])
    return np.divmod(sorted_unique(np.concatenate(keys)), FEATURES)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log-count ratios from each feature's document frequency in bad (row 0) and good (row 1) texts.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of zero.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_freq_bad, log_freq_good = np.log(counts / totals + 2 / totals.sum())
    return log_freq_good - log_freq_bad


def fit_weights(
    texts: pa.Array, labels: np.ndarray, ratios: np.ndarray, penalty: float
) -> QualityModel:
    """Fit the linear model with hinge loss. `texts` must not contain nulls."""
    examples = []
    for _, text_slice in iter_text_slices(texts):
        text_idx, feature = extract_binary_features(text_slice)
        values = _scale_features(text_idx, feature, ratios)
        for start, end in pairwise(
            np.searchsorted(text_idx, np.arange(len(text_slice) + 1))
        ):
            with_bias = np.append(feature[start:end], FEATURES), np.append(
                values[start:end], 1
            )
            examples.append(
                (with_bias[0].astype(np.int32), with_bias[1].astype(np.float32))
            )
    costs = penalty * len(labels) / (2 * np.bincount(labels)[labels])
    weights = dual_coordinate_descent(examples, 2.0 * labels - 1, costs, FEATURES + 1)
    return QualityModel(ratios, weights[:-1], float(weights[-1]))


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    costs: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Minimize |w|^2 / 2 plus the cost-weighted hinge loss over sparse examples (Hsieh et al., ICML 2008)."""
    weights = np.zeros(n_features)
    duals = np.zeros(len(examples))
    squared_norms = [values @ values for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MOST_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(examples)):
            features, values = examples[row]
            gradient = signs[row] * (weights[features] @ values) - 1
            step = (
                min(max(duals[row] - gradient / squared_norms[row], 0.0), costs[row])
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * signs[row] * values
                max_violation = max(max_violation, abs(step) * squared_norms[row])
        if max_violation < _TOLERANCE:
            break
    return weights


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return map_texts(
        lambda texts: pa.array(QualityModel(*model_broadcast.value).scores(texts)),
        "double",
        "text",
    )


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(vocabulary)
    flag_by_byte = np.full(256, _MARK, np.uint16)
    for (first, last), flag in (
        ("az", _LOWER),
        ("AZ", _UPPER),
        ("09", _DIGIT),
        ("\x80\xff", _NOT_ASCII),
    ):
        flag_by_byte[ord(first) : ord(last) + 1] = flag
    flags, last = flag_by_byte[data], offsets[1:] - 1
    return (
        np.bitwise_or.reduceat(flags, offsets[:-1])
        | data[last] * (flags[last] == _MARK)
    ).astype(np.uint64)


def _scale_features(
    text_idx: np.ndarray, feature: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    values = ratios[feature]
    norm_group = 2 * text_idx + (feature >> _KIND_BITS)
    return values / np.sqrt(np.bincount(norm_group, values * values) + 1)[norm_group]


def _count_features(labelled_docs: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency per class. Each task emits at most one row per feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                text_idx, feature = extract_binary_features(texts)
                np.add.at(
                    counts.ravel(),
                    batch["label"][rows].to_numpy()[text_idx] * FEATURES + feature,
                    1,
                )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}
        )

    limit_arrow_batch_size(labelled_docs.sparkSession)
    partial_counts = labelled_docs.select("text", "label").mapInArrow(
        count_partition, "feature long, bad long, good long"
    )
    feature, *sums = (
        col.to_numpy()
        for col in partial_counts.groupBy("feature")
        .sum("bad", "good")
        .toArrow()
        .columns
    )
    totals = np.zeros((2, FEATURES))
    totals[:, feature] = sums
    return totals
