"""Distributed connected components for graphs that do not fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import broadcast_if_small, hint_shuffle_join
from wardhouse.session import get_task_slots
from wardhouse.sources.scratch import checkpoint

# Upper and lower bounds on the number of edges that each task holds in memory.
MOST_EDGES_PER_TASK = 2_000_000
FEWEST_EDGES_PER_TASK = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every `node` that has an edge, with the smallest node in its connected component as `component`.

    `edges` has `src`, `dst` and `place`, a sortable partition key on which neighbouring edges tend to be close. Each
    task contracts one bounded range partition. Only nodes that span multiple partitions produce edges for the next
    pass, so even very long chains converge in a few passes.
    """
    edges = checkpoint(edges.groupBy("src", "dst").agg(F.min("place").alias("place")))
    num_edges = edges.count()
    target_parallelism = min(
        get_task_slots(edges.sparkSession), num_edges // FEWEST_EDGES_PER_TASK
    )
    num_partitions = max(
        1, target_parallelism, math.ceil(num_edges / MOST_EDGES_PER_TASK)
    )
    schema = edges.toDF("node", "label", "place").schema.toNullable()
    partitioned = (
        edges.coalesce(1)
        if num_partitions == 1
        else edges.repartitionByRange(num_partitions, "place", "src", "dst")
    )
    labels = checkpoint(partitioned.mapInArrow(_label_nodes, schema))
    if num_partitions == 1:
        return labels.select("node", F.col("label").alias("component"))

    # A node has at most one label per partition, so neither this aggregation nor the join back to it can be skewed.
    min_labels = checkpoint(labels.groupBy("node").agg(F.min("label").alias("least")))
    conflicts = labels.join(hint_shuffle_join(min_labels), "node").filter(
        F.col("label") != F.col("least")
    )
    merged = checkpoint(
        connected_components(
            conflicts.select("label", "least", "place").toDF("src", "dst", "place")
        )
    )
    return min_labels.join(
        broadcast_if_small(merged.toDF("least", "component")), "least", "left"
    ).select("node", F.coalesce("component", "least").alias("component"))


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the smallest node of its partition-local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    dense_ids = pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    first_indices = np.unique(dense_ids, return_index=True)[1]
    roots = find_local_roots(len(first_indices), *np.split(dense_ids, 2))
    nodes = endpoints.take(first_indices)
    partition_keys = edges["place"].take(first_indices % edges.num_rows)
    yield from pa.table(
        {"node": nodes, "label": nodes.take(roots), "place": partition_keys}
    ).to_batches()


def find_local_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root, the smallest node in its component, using vectorized union-find with path compression."""
    roots = np.arange(size)
    while (roots_differ := src != dst).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
    return roots
