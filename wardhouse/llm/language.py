"""Word-level language identification with a linear-chain conditional random field (CRF).

Words are split on whitespace, lowercased and stripped to letters and combining marks. A word's features are its
prefixes, suffixes and character n-grams of up to three letters, the word itself, and the languages whose lexicons
contain it. Learned transitions resolve ambiguous words from their context while still allowing code-switching.

Labels are only available per document, so training sequences are built by concatenating spans of words from
different documents. This produces synthetic code-switched text with a known language for every word.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    flatten_bytes,
    extend_hash,
    list_array,
    offsets_to_segment_ids,
    ranges,
    run_starts,
    split_words,
)
from wardhouse.llm.crf import forward_backward
from wardhouse.llm.frames import map_texts, sanitize_text, expand_struct
from wardhouse.llm.training import balanced_sample, fit_in_task

UNDETERMINED = "und"

# Feature hash width and lexicon size. These values give a model of about 1 MB per language.
_FEATURE_BITS = 18
LEXICON_WORDS = 500

_MAX_NGRAM_LENGTH = 3
_PREFIX, _SUFFIX, _LISTED = 1, 2, 3

# Mini-batch shape: sequences per training step, spans per sequence and average words per span.
_CHAINS_PER_STEP = 48
_RUNS_PER_CHAIN = 3
_WORDS_PER_RUN = 16
_LEARNING_RATE, _TRANSITION_RATE = 0.2, 1.0

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<first_word: long, n_words: long, lang: string>>"


class LanguageModel(NamedTuple):
    """CRF parameters. `lexicon` holds sorted word hashes, and `listings` encodes which languages list each word."""

    languages: list[str]
    lexicon: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


class _Spelling(NamedTuple):
    """Words stored as a flat array of code points with word offsets."""

    letters: np.ndarray
    bounds: np.ndarray

    def of(self, word_ids: np.ndarray) -> "_Spelling":
        lengths = self.bounds[word_ids + 1] - self.bounds[word_ids]
        return _Spelling(
            self.letters[ranges(self.bounds[word_ids], lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(self) -> np.ndarray:
        lengths = np.diff(self.bounds)
        positions = ranges(np.zeros_like(lengths), lengths).view(np.uint64)
        return np.add.reduceat(extend_hash(positions, self.letters), self.bounds[:-1])


class _WordSequences(NamedTuple):
    """Tokenized texts, excluding words without letters.

    `codes` indexes into `spelling`, and `places` holds each word's position among all words of its text.
    """

    spelling: _Spelling
    codes: np.ndarray
    bounds: np.ndarray
    places: np.ndarray


class _Features(NamedTuple):
    """Feature index matrices with one column per letter or per word. Index 0 means no feature."""

    of_letters: np.ndarray
    of_words: np.ndarray
    bounds: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        ngram_scores = np.add.reduceat(
            sum(weights.take(row, axis=0) for row in self.of_letters), self.bounds[:-1]
        )
        return ngram_scores * self._inner_scale() + sum(
            weights.take(row, axis=0) for row in self.of_words
        )

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate per-word, per-language errors. Return the active feature indices and their gradients."""
        letter_errors = (errors * self._inner_scale())[
            offsets_to_segment_ids(self.bounds)
        ]
        contributions = np.concatenate(
            [letter_errors] * len(self.of_letters) + [errors] * len(self.of_words)
        )
        features, inverse = np.unique(
            np.append(self.of_letters, self.of_words), return_inverse=True
        )
        gradients = np.column_stack(
            [np.bincount(inverse, column) for column in contributions.T]
        )
        return features[features > 0], gradients[features > 0]

    def _inner_scale(self) -> np.ndarray:
        return np.diff(self.bounds).astype(np.float32)[:, None] ** -0.5


def train_language_model(
    docs: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 8 * 1024 * 1024,
    steps_per_language: int = 30,
) -> LanguageModel:
    """Train on the `lang` labels of a sample of at most `sample_rows` full texts and about `sample_bytes` bytes.

    The sample is balanced across languages regardless of their frequency. Rows with a null `lang` or no letters are
    ignored; if no other rows remain, the model has no languages.
    """

    def fit(sample: pa.Table) -> LanguageModel:
        sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
        return fit_crf(
            sample["text"].combine_chunks(),
            sample["label"].to_pylist(),
            steps_per_language,
        )

    labelled = docs.select(
        "doc_id", sanitize_text().alias("text"), F.col("lang").alias("label")
    ).dropna(subset="label")
    return LanguageModel(
        *fit_in_task(balanced_sample(labelled, sample_rows, sample_bytes), fit)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed from the full `text`.

    `lang_pred` is the language with the largest expected fraction of the text's letters, and `score` is that
    fraction. Ties are broken by language name. `spans` lists runs of consecutive words with the same most likely
    language, using zero-based word positions. The result is `und` with score 0 and no spans if the text is null or
    has no letters, or if the model has no languages. Rows are labelled independently without a shuffle, so duplicates
    are preserved and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    return expand_struct(docs, _prediction_column(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, least_score: float
) -> DataFrame:
    """Return the unmodified rows whose `identify_language` score would be at least `least_score`.

    A model with no languages cannot score texts, so in that case every row containing a letter is kept.
    """
    if least_score <= 0:
        raise ValueError(
            "least_score must be positive, since 0 is the score of a text without a language"
        )
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(_prediction_column(docs, model)["score"] >= least_score)


def fit_crf(
    texts: pa.Array, langs: list[str], steps_per_language: int
) -> LanguageModel:
    """Fit a CRF with AdaGrad on the conditional log-likelihood. `texts` must be sorted by language."""
    sequences = _build_word_sequences(texts)
    names, text_labels = np.unique(np.array(langs, object), return_inverse=True)
    word_counts = np.bincount(
        text_labels, np.diff(sequences.bounds), len(names)
    ).astype(np.int64)
    languages = names[word_counts > 0].tolist()
    lang_offsets = lengths_to_offsets(word_counts[word_counts > 0])
    num_langs = len(languages)
    weights = np.zeros((1 << _FEATURE_BITS, num_langs), np.float32)
    transitions = np.zeros((num_langs, num_langs))
    model = LanguageModel(
        languages, *_build_lexicons(sequences, lang_offsets), weights, transitions
    )
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)

    rng = np.random.default_rng(0)
    for _ in range(steps_per_language * num_langs):
        positions, labels, offsets = _sample_mixed_sequences(rng, lang_offsets)
        word_ids, codes = np.unique(sequences.codes[positions], return_inverse=True)
        features = _extract_features(sequences.spelling.of(word_ids), model)
        marginals = forward_backward(
            features.scores(weights)[codes], offsets, transitions
        )

        errors = np.zeros((len(word_ids), num_langs))
        np.add.at(errors, codes, np.eye(num_langs)[labels] - marginals.labels)
        active_features, gradient = features.gradient(errors)
        weight_sq_grads[active_features] += gradient**2
        weights[active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_features])
        )

        gradient = -marginals.transitions
        successors = np.delete(np.arange(len(labels)), offsets[:-1])
        np.add.at(gradient, (labels[successors - 1], labels[successors]), 1)
        transition_sq_grads += gradient**2
        transitions += _TRANSITION_RATE * gradient / np.sqrt(transition_sq_grads)
    return model


def predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Return `lang_pred`, `score` and `spans` for each text. `texts` must not contain nulls."""
    if not model.languages:
        default_result = pa.scalar(
            {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
        )
        return pa.repeat(default_result, len(texts))
    sequences = _build_word_sequences(texts)
    names = pa.array([*model.languages, UNDETERMINED])
    scores = (
        _extract_features(sequences.spelling, model)
        .scores(model.weights)
        .take(sequences.codes, axis=0)
    )
    marginals = forward_backward(scores, sequences.bounds, model.transitions).labels

    text_ids = offsets_to_segment_ids(sequences.bounds)
    word_lengths = np.diff(sequences.spelling.bounds)[sequences.codes]
    expected_letters = np.column_stack(
        [
            np.bincount(text_ids, column * word_lengths, len(texts))
            for column in marginals.T
        ]
    )
    has_letters = np.diff(sequences.bounds) > 0
    word_labels = marginals.argmax(axis=1)
    is_span_start = run_starts(text_ids) | run_starts(word_labels)
    first = np.flatnonzero(is_span_start)
    last = np.flatnonzero(np.roll(is_span_start, -1))
    spans = {
        "first_word": sequences.places[first],
        "n_words": sequences.places[last] - sequences.places[first] + 1,
        "lang": names.take(word_labels[first]),
    }
    return pa.record_batch(
        {
            "lang_pred": names.take(
                np.where(
                    has_letters, expected_letters.argmax(axis=1), len(model.languages)
                )
            ),
            "score": (
                expected_letters.max(axis=1)
                / np.where(has_letters, expected_letters.sum(axis=1), 1)
            ).round(4),
            "spans": list_array(
                pa.record_batch(spans).to_struct_array(),
                np.searchsorted(first, sequences.bounds),
            ),
        }
    ).to_struct_array()


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    # Memory per slice scales with words times languages.
    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 4)
    return map_texts(
        lambda texts: predict_languages(texts, LanguageModel(*broadcast_model.value)),
        _RESULT_SCHEMA,
        "text",
        slice_bytes,
    )


def _build_word_sequences(texts: pa.Array) -> _WordSequences:
    words = split_words(texts)
    lower_vocab = pc.utf8_lower(words.vocabulary)
    code_points = np.frombuffer(
        flatten_bytes(lower_vocab)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    category = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    category[code_points] = 1
    for code_point in np.flatnonzero(category):
        category[code_point] = ord(unicodedata.category(chr(code_point))[0])
    word_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(lower_vocab).to_numpy())
    )
    is_letter = category[code_points] == ord("L")
    is_mark = category[code_points] == ord("M")
    has_letter = np.bincount(word_ids[is_letter], minlength=len(lower_vocab)) > 0
    keep_mask = is_letter | is_mark & has_letter[word_ids]
    spelling = _Spelling(
        code_points[keep_mask],
        lengths_to_offsets(
            np.bincount(word_ids[keep_mask], minlength=len(lower_vocab))[has_letter]
        ),
    )

    valid_indices = np.flatnonzero(has_letter[words.codes])
    offsets = np.searchsorted(valid_indices, words.bounds)
    positions = valid_indices - np.repeat(words.bounds[:-1], np.diff(offsets))
    return _WordSequences(
        spelling,
        (np.cumsum(has_letter) - 1)[words.codes[valid_indices]],
        offsets,
        positions,
    )


def _extract_features(spelling: _Spelling, model: LanguageModel) -> _Features:
    letters, offsets = spelling
    starts, lengths = offsets[:-1], np.diff(offsets)
    remaining_letters = np.repeat(offsets[1:], lengths) - np.arange(len(letters))
    ngram_hashes = np.zeros(len(letters), np.uint64)
    letter_features = []
    word_features = []
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        ngram_hashes = extend_hash(ngram_hashes, np.roll(letters, 1 - size))
        letter_features.append(
            _to_feature_indices(ngram_hashes) * (remaining_letters >= size)
        )
        for affix, positions in (_PREFIX, starts), (
            _SUFFIX,
            np.maximum(starts, offsets[1:] - size),
        ):
            word_features.append(
                _to_feature_indices(extend_hash(ngram_hashes[positions], affix))
                * (lengths >= size)
            )
    hashes = spelling.hashes()
    lexicon_indices = np.minimum(
        np.searchsorted(model.lexicon, hashes), len(model.lexicon) - 1
    )
    membership = model.listings[lexicon_indices] * (
        model.lexicon[lexicon_indices] == hashes
    )
    word_features += [
        _to_feature_indices(hashes),
        _to_feature_indices(extend_hash(membership, _LISTED)),
    ]
    return _Features(np.array(letter_features), np.array(word_features), offsets)


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _build_lexicons(
    sequences: _WordSequences, lang_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each language's most frequent words. `lang_offsets` delimits each language's words in `sequences`."""
    hashes = sequences.spelling.hashes()
    membership = {}
    for language, codes in enumerate(
        np.split(sequences.codes, lang_offsets[1:])[:-1], 1
    ):
        words, counts = np.unique(hashes[codes], return_counts=True)
        for word in words[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]]:
            membership[word] = (
                membership.get(word, 0) * len(lang_offsets) + language
            ) % 2**64
    return tuple(
        np.array(sorted(membership.items()), np.uint64).reshape(-1, 2).T.copy()
    )


def _sample_mixed_sequences(
    rng: np.random.Generator, lang_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample word spans from random languages. Return word positions, language labels and sequence offsets."""
    language = rng.integers(
        len(lang_offsets) - 1, size=_CHAINS_PER_STEP * _RUNS_PER_CHAIN
    )
    starts = rng.integers(lang_offsets[language], lang_offsets[language + 1])
    lengths = np.minimum(
        rng.integers(1, 2 * _WORDS_PER_RUN, len(starts)),
        lang_offsets[language + 1] - starts,
    )
    return (
        ranges(starts, lengths),
        np.repeat(language, lengths),
        lengths_to_offsets(lengths)[::_RUNS_PER_CHAIN],
    )
