"""Queries that run each operator with its production settings over a full corpus directory (see `corpus`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.corpus import is_held_out, read_table
from wardhouse.llm.encoding import resolve_tokenizer_path
from wardhouse.llm.html_text import extract_main_text
from wardhouse.llm.jaccard.join import jaccard_groups
from wardhouse.llm.language import identify_language, train_language_model
from wardhouse.llm.mixing import MixConfig, count_sampled_words
from wardhouse.llm.packing import pack_documents, explode_pieces
from wardhouse.llm.piece_memo import ID_TYPE
from wardhouse.llm.quality_classifier import score_quality, train_quality_model
from wardhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wardhouse.llm.token_blocks import read_documents, write_token_blocks
from wardhouse.llm.token_counts import count_tokens
from wardhouse.sources.scratch import Scratch

SEQUENCE_TOKENS = 2048

# Tokenizer files and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1

# Weights cycle through 1, 2, 3 over the sources sorted by name.
MIX_CONFIG = MixConfig(
    weights=lambda sources: [1 + i % 3 for i in range(len(sources))],
    share=1.0,
    most_epochs=3,
)


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset, length and checksum."""
    path = str(Scratch(spark).folder)
    write_token_blocks(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        BYTE_END_ID,
    )
    return read_documents(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the training split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on five-word shingles.

    `n_links` is the number of other documents to which a document is directly linked.
    """
    return jaccard_groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]
    ) AS shingles
    FROM worded
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY src, dst, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
), counted AS (
    SELECT src AS doc_id, count(*) AS partners FROM links WHERE src <> dst GROUP BY src
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, coalesce(partners, 0) AS n_links
FROM sets JOIN reached USING (doc_id) LEFT JOIN counted USING (doc_id)
GROUP BY ALL
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labelled training split and apply them to every document."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(
        docs.filter(~is_held_out()), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    sampled_counts = count_sampled_words(
        read_table(spark, data_dir, "documents"), MIX_CONFIG
    )
    return sampled_counts.withColumn("first_shard", F.get("shards", 0)).drop("shards")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs.filter(~is_held_out()), read_table(spark, data_dir, "labels")
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = explode_pieces(
        pack_documents(
            docs, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID, SEQUENCE_TOKENS
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the training sequence length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
        "n_chunks",
    )
