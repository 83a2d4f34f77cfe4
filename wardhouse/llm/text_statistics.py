"""Per-row text statistics computed using only built-in Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.frames import WORD_PATTERN, sanitize_text, expand_struct

REPEAT_NGRAM_SIZE = 5

_SYMBOL_PATTERN = "[#*$%&|<>]"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts for each full `text`, overwriting columns of the same name. All are 0 for null text.

    n_words, n_distinct_words  words, delimited by ASCII whitespace
    word_chars                 code points in words
    n_symbols                  occurrences of # * $ % & | < >
    n_capitals, n_digits       uppercase letters and decimal digits
    n_lines, n_dup_lines       non-blank lines, and those that duplicate an earlier line
    n_repeat_words             words covered by a repeated word 5-gram, including its first occurrence
    """
    text = sanitize_text()

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def compute_stats(parsed_text: Column) -> Column:
        words = parsed_text["words"]
        lines = parsed_text["lines"]
        stats = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars(_SYMBOL_PATTERN),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("[0-9]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    parsed_text = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # Emit the counts from a generator so Spark computes them once instead of in every filter that uses them.
    return expand_struct(
        docs, F.explode(F.transform(F.array(parsed_text), compute_stats))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    n_ngrams = F.size(words) - (REPEAT_NGRAM_SIZE - 1)

    def map_ngrams(func: Callable[[list[Column], Column], Column]) -> Column:
        starts = F.sequence(F.lit(0), n_ngrams - 1)
        return F.transform(
            starts,
            lambda start: func(
                [words[start + n] for n in range(REPEAT_NGRAM_SIZE)], start
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = map_ngrams(lambda ngram, _: F.xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda ngram, start: F.struct(
            F.concat_ws(" ", *ngram).alias("text"), start.alias("start")
        )
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
