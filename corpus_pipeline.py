"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, regardless of column names. Each row is treated as a separate document even if its ID
is null or duplicated, texts are never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.corpus import is_held_out, read_table
from wardhouse.llm.encoding import resolve_tokenizer_path
from wardhouse.llm.frames import store
from wardhouse.llm.jaccard.join import drop_near_duplicates
from wardhouse.llm.language import filter_by_language_score, train_language_model
from wardhouse.llm.mixing import mix_documents
from wardhouse.llm.packing import pack_documents, explode_pieces
from wardhouse.llm.quality_classifier import (
    filter_by_quality_score,
    train_quality_model,
)
from wardhouse.llm.queries import (
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    WORD_END_ID,
    WORD_TOKENIZER,
)
from wardhouse.sources.scratch import Scratch

# Minimum share of letters in the dominant language. Allows long foreign-language quotes but rejects gibberish.
MIN_LANGUAGE_SHARE = 0.4


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop documents that score below 0.5.

    All documents are kept if there are no labels. Null and empty texts are scored like any other text.
    """
    model = train_quality_model(
        docs.filter(~is_held_out()), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on `lang` and drop texts that are null, have no letters or have no dominant language.

    Documents with a null `lang` are still scored. Without usable training rows, all texts containing a letter are kept.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out())), MIN_LANGUAGE_SHARE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each group. Texts without words are not deduplicated."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the target weight of each source, including null. Drop texts without words."""
    return mix_documents(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence pieces with their token IDs. A null or empty text yields only the end token."""
    pieces = explode_pieces(
        pack_documents(
            docs, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID, SEQUENCE_TOKENS
        )
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is materialized in a new shared scratch subdirectory and deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        docs = store(current_scratch, stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = current_scratch
    return docs
