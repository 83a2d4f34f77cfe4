"""Label joins, size-limited sampling and single-task fitting for classifier training."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wardhouse.llm.frames import deterministic_uniform, sanitize_text
from wardhouse.llm.memory import release_python_memory, release_session_memory
from wardhouse.operators.joins import (
    fits_broadcast,
    prefilter_by_keys,
    hint_shuffle_join,
)
from wardhouse.sources.scratch import Scratch

MAX_CLASSES = 256


def join_labels(
    scratch: Scratch, docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for the documents labelled 0 or 1 in `label_col` of `labels`.

    Multiple labels for a document are resolved by majority vote, and ties are dropped. Nulls and other values are ignored.
    """
    net_vote = F.sum(F.when(F.col(label_col) == 1, 1).when(F.col(label_col) == 0, -1))
    votes = (
        labels.groupBy("doc_id").agg(net_vote.alias("vote")).where(F.col("vote") != 0)
    )
    doc_labels = scratch.store(
        votes.select(
            F.col("doc_id").cast("long"), (F.col("vote") > 0).cast("int").alias("label")
        )
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    if fits_broadcast(doc_labels):
        return texts.join(F.broadcast(doc_labels), "doc_id")
    return prefilter_by_keys(texts, doc_labels.select("doc_id")).join(
        hint_shuffle_join(doc_labels), "doc_id"
    )


def balanced_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Take a deterministic stratified sample of rows with `doc_id`, `text` and `label`, adding the sort key `draw`.

    Both limits are split equally across labels. Texts are never truncated, so the last one sampled for a label may
    take it over its byte quota.
    """
    label_counts = df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    label_fraction = 1 / max(len(label_counts), 1)
    row_quota = max(1, int(label_fraction * max_rows))

    # Downsample each label to about twice its row quota, so window partitions stay small regardless of class size.
    class_size = F.coalesce(
        *(F.when(F.col("label") == label, count) for label, count in label_counts),
        F.lit(0),
    )
    sampled = df.withColumn("draw", deterministic_uniform("doc_id", "text")).where(
        F.col("draw") * class_size < 2 * row_quota
    )
    preceding_rows = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = F.zeroifnull(F.sum(F.octet_length("text")).over(preceding_rows))
    within_quota = (F.count("*").over(preceding_rows) < row_quota) & (
        preceding_bytes < label_fraction * max_bytes
    )
    return (
        sampled.distinct()
        .withColumn("fits", within_quota)
        .where("fits")
        .select("draw", "text", "label")
    )


def fit_in_task(sample: DataFrame, fit_fn: Callable[[pa.Table], tuple]) -> tuple:
    """Fit a model on a size-limited sample in a single task, so the driver holds only the fitted parameters."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            yield pa.record_batch(
                {
                    "parts": [
                        pickle.dumps(
                            tuple(fit_fn(pa.Table.from_batches(buffered_batches)))
                        )
                    ]
                }
            )
        buffered_batches.clear()
        release_python_memory()

    model_rows = (
        sample.repartition(1).mapInArrow(fit_partition, "parts binary").collect()
    )
    release_session_memory(sample.sparkSession)
    return (
        pickle.loads(model_rows[0].parts)
        if model_rows
        else tuple(fit_fn(to_arrow_schema(sample.schema).empty_table()))
    )
