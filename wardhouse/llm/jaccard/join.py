"""Jaccard similarity join, connected components and near-duplicate removal for documents.

Each document is represented by its set of distinct `shingle_words`-word shingles, with ASCII letters lowercased.
Shorter texts yield a single shingle. Two documents are linked if their Jaccard similarity is at least `percent` / 100.
Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. There are no other approximations or caps.

In all four public functions, a null, empty or whitespace-only text has an empty set and no links. Long texts are not
truncated. Rows with duplicate ids are separate documents, null ids sort last, and empty input gives empty output.
Only `doc_id` and `text` affect matching. `docs` is evaluated more than once, so it must be deterministic.
Results are backed by files in shared scratch storage, which are not cleaned up.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import lengths_to_offsets, list_array
from wardhouse.llm.frames import (
    join_groups,
    map_texts,
    temp_column_name,
    store,
    deterministic_uniform,
    expand_struct,
)
from wardhouse.llm.jaccard.prefixes import (
    bucket_entries,
    can_be_smaller_side,
    head_length,
    flag_candidates,
)
from wardhouse.llm.jaccard.shingles import build_bitmap, shingle_sets
from wardhouse.llm.jaccard.tiles import aggregate_tile_links, find_tile_links
from wardhouse.operators.components import connected_components
from wardhouse.operators.joins import KeySet, join_group_values, hint_shuffle_join
from wardhouse.sources.scratch import Scratch

SHINGLE_WORDS = 5
PERCENT = 75

# Probes per bucket in the first pass after the hub pass, and the growth factor for each subsequent pass.
FIRST_PROBES = 64
_PROBE_GROWTH = 16

_HEAD_FIELDS = "set_key binary, n_shingles long, head array<long>"
_SET_FIELDS = "set_key binary, size long, shingles array<long>, bitmap binary"


class _JoinInputs(NamedTuple):
    """Join inputs. `members` has one row per document, `classes` one per distinct set, and `sets` the candidate sets."""

    members: DataFrame
    classes: DataFrame
    sets: DataFrame
    entries: DataFrame


class JaccardJoinResult(NamedTuple):
    """Full join result. Documents with identical sets form a class keyed by `set_key` and are not expanded into pairs."""

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each document's `doc_id` and `n_links`, the number of other documents linked to it."""
        scratch = Scratch(self.members.sparkSession)
        class_sizes = (
            self.members.filter(F.col("n_shingles") > 0)
            .groupBy("set_key")
            .agg(F.count("*").alias("copies"))
        )
        edges = self.pairs.select(
            F.col("src_key").alias("owner"), F.col("dst_key").alias("set_key")
        )
        edges = edges.union(self.pairs.select("dst_key", "src_key")).union(
            class_sizes.select("set_key", "set_key")
        )
        totals = (
            edges.join(hint_shuffle_join(class_sizes), "set_key")
            .groupBy("owner")
            .sum("copies")
            .toDF("set_key", "reach")
        )
        with_totals = join_group_values(
            self.members, store(scratch, totals), "set_key", "reach"
        )
        return with_totals.select(
            "doc_id", F.zeroifnull(F.col("reach") - 1).alias("n_links")
        )


def jaccard_join(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> JaccardJoinResult:
    """Return each document's `doc_id`, `n_shingles` and `set_key`, and all similar pairs of distinct sets.

    Each pair has `src_key`, `dst_key`, `similarity`, and the minimum id of each class as `src_id` and `dst_id`.
    A group of n near-duplicates has about n^2 / 2 pairs; `jaccard_components` finds groups without enumerating them.
    """
    with Scratch(docs.sparkSession) as scratch:
        members, classes, sets, entries = _prepare_join_inputs(
            scratch, docs, shingle_words, percent
        )
        links = _find_all_links(scratch, sets, entries, percent)
        nodes = sets.select("node", "set_key", "size").join(
            hint_shuffle_join(classes), "set_key"
        )
        for side in ("src", "dst"):
            endpoints = nodes.select(
                F.col("node").alias(side),
                F.struct("first", "set_key", "size").alias(f"{side}_set"),
            )
            links = links.join(hint_shuffle_join(endpoints), side)
        src = F.least("src_set", "dst_set")
        dst = F.greatest("src_set", "dst_set")
        pairs = links.filter(src != dst).select(
            src["first"]["doc_id"].alias("src_id"),
            dst["first"]["doc_id"].alias("dst_id"),
            (F.col("overlap") / (src["size"] + dst["size"] - F.col("overlap"))).alias(
                "similarity"
            ),
            src["set_key"].alias("src_key"),
            dst["set_key"].alias("dst_key"),
        )
        result_scratch = Scratch(docs.sparkSession)
        membership = store(
            result_scratch, members.select("identity.doc_id", "n_shingles", "set_key")
        )
        return JaccardJoinResult(membership, store(result_scratch, pairs.distinct()))


def jaccard_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Return the `jaccard_components` columns plus `n_links`, the number of other documents linked to each document.

    Runs the full join, but aggregates link counts within each tile instead of materializing pairs. Comparisons are
    still quadratic in the size of a near-duplicate group. Identical sets are counted without being compared.
    """
    with Scratch(docs.sparkSession) as scratch:
        members, classes, sets, entries = _prepare_join_inputs(
            scratch, docs, shingle_words, percent
        )

        # Duplicate rows give a class several nodes with the same links, so use the minimum node as its representative.
        nodes = sets.groupBy("set_key").agg(F.min("node").alias("node"))
        classes = store(scratch, classes.join(hint_shuffle_join(nodes), "set_key"))
        weighted_sets = sets.join(
            hint_shuffle_join(classes.select("node", "copies")), "node"
        )
        tile_aggregates = store(
            scratch, aggregate_tile_links(scratch, entries, weighted_sets, percent)
        )
        links = (
            tile_aggregates.filter(F.col("root") != F.col("node"))
            .select("root", "node")
            .toDF("src", "dst")
        )
        link_counts = tile_aggregates.groupBy("node").agg(F.sum("reach").alias("reach"))
        classes = classes.join(hint_shuffle_join(link_counts), "node", "left")
        classes = classes.join(
            hint_shuffle_join(_compute_components(scratch, links)), "node", "left"
        )
        classes = store(
            scratch, classes.withColumn("component", F.coalesce("component", "node"))
        )

        leaders = classes.groupBy("component").agg(
            F.min("first").alias("leader"), F.count("*").alias("classes")
        )
        class_leaders = join_groups(
            scratch, classes, leaders, "component", "classes"
        ).select("set_key", "copies", "leader", "reach")
        result = join_group_values(
            members, store(scratch, class_leaders), "set_key", "copies"
        ).select(
            "identity.doc_id",
            "n_shingles",
            F.coalesce("leader", "identity")["doc_id"].alias("component_id"),
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("reach")).alias(
                "n_links"
            ),
        )
        return store(Scratch(docs.sparkSession), result)


def jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component."""
    with_leaders = _assign_leaders(docs, shingle_words, percent)
    return with_leaders.select(
        "identity.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each connected component, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept, even if the text has no words.
    """
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    leaders = _assign_leaders(docs, shingle_words, percent).filter(
        F.col("identity") == F.col("leader")
    )
    dedup_window = Window.partitionBy(key_col).orderBy(key_col)
    ranked = docs.withColumn(key_col, _row_identity()).withColumn(
        row_num_col, F.row_number().over(dedup_window)
    )
    leader_keys = hint_shuffle_join(leaders.select(F.col("identity").alias(key_col)))
    return (
        ranked.filter(F.col(row_num_col) == 1)
        .join(leader_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def _row_identity() -> Column:
    """Build a composite row key that sorts by id (nulls last), then by text hash."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _prepare_join_inputs(
    scratch: Scratch, docs: DataFrame, shingle_words: int, percent: int
) -> _JoinInputs:
    """Prefilter all documents, then re-shingle one document per candidate class so only those sets are stored."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and percent must be above 0 and at most 100"
        )

    def compute_prefixes(texts: pa.Array) -> pa.Array:
        batch_sets = shingle_sets(texts, shingle_words)
        prefixes = [
            shingles[: head_length(len(shingles), percent)] for shingles in batch_sets
        ]
        return _build_set_structs(
            batch_sets, "n_shingles", head=_to_list_array(prefixes)
        )

    def compute_full_sets(texts: pa.Array) -> pa.Array:
        batch_sets = shingle_sets(texts, shingle_words)
        return _build_set_structs(
            batch_sets,
            "size",
            shingles=_to_list_array(batch_sets),
            bitmap=pa.array(map(build_bitmap, batch_sets)),
        )

    with Scratch(docs.sparkSession) as prefilter_scratch:
        rows = docs.select(_row_identity().alias("identity"), "text")
        rows = expand_struct(rows, map_texts(compute_prefixes, _HEAD_FIELDS, "text"))
        rows = store(
            prefilter_scratch,
            rows.drop("text").withColumn("row", F.monotonically_increasing_id()),
        )
        members = store(scratch, flag_candidates(rows, percent))

    classes = members.filter(F.col("is_suspect")).groupBy("set_key")
    classes = store(
        scratch,
        classes.agg(F.min("identity").alias("first"), F.count("*").alias("copies")),
    )
    candidates = KeySet(classes.select("first")).members(
        docs.select(_row_identity().alias("first"), "text")
    )
    sets = expand_struct(
        candidates, map_texts(compute_full_sets, _SET_FIELDS, "text")
    ).drop("first", "text")
    sets = store(scratch, sets.withColumn("node", F.monotonically_increasing_id()))
    return _JoinInputs(
        members, classes, sets, store(scratch, bucket_entries(scratch, sets, percent))
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
    )


def _build_set_structs(
    sets: list[np.ndarray], size_field: str, **fields: pa.Array
) -> pa.Array:
    keys = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
    return pa.record_batch(
        {"set_key": keys, size_field: list(map(len, sets)), **fields}
    ).to_struct_array()


def _find_all_links(
    scratch: Scratch, sets: DataFrame, entries: DataFrame, percent: int
) -> DataFrame:
    return find_tile_links(
        scratch,
        entries.withColumns({"label": F.col("node"), "is_probe": F.lit(True)}),
        sets,
        percent,
    )


def _assign_leaders(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each document's `identity`, `n_shingles` and `leader`, the minimum identity in its component."""
    with Scratch(docs.sparkSession) as scratch:
        members, classes, sets, entries = _prepare_join_inputs(
            scratch, docs, shingle_words, percent
        )
        nodes = _cluster_sets(scratch, sets, entries, percent).join(
            hint_shuffle_join(sets.select("node", "set_key")), "node"
        )
        components = nodes.groupBy("set_key").agg(F.min("component").alias("component"))
        classes = store(
            scratch, classes.join(hint_shuffle_join(components), "set_key", "left")
        )

        linked = classes.filter(F.col("component").isNotNull())
        leaders = linked.groupBy("component").agg(
            F.min("first").alias("leader"), F.count("*").alias("classes")
        )
        class_leaders = join_groups(
            scratch, linked, leaders, "component", "classes"
        ).select("set_key", "copies", "leader")
        class_leaders = class_leaders.union(
            classes.filter(F.col("component").isNull()).select(
                "set_key", "copies", "first"
            )
        )
        result = join_group_values(
            members, store(scratch, class_leaders), "set_key", "copies"
        )
        leader = F.coalesce("leader", "identity").alias("leader")
        return store(
            Scratch(docs.sparkSession), result.select("identity", "n_shingles", leader)
        )


def _cluster_sets(
    scratch: Scratch, sets: DataFrame, entries: DataFrame, percent: int
) -> DataFrame:
    """Return `node` and `component` for all linked sets, skipping comparisons between already connected sets.

    The first pass compares each set with its buckets' hubs, connecting most of a near-duplicate group in linear time.
    Each later pass samples probes from outside a bucket's largest component. A probe is compared with the whole
    bucket and then removed from it. A bucket is finished when no entries remain outside its largest component.
    """
    links = store(
        scratch,
        find_tile_links(
            scratch, store(scratch, _regroup_by_hub(scratch, entries)), sets, percent
        ),
    )
    components = _compute_components(scratch, links)
    n_probes = FIRST_PROBES
    while not entries.isEmpty():
        labelled = entries.join(hint_shuffle_join(components), "node", "left")
        labelled = labelled.withColumn("label", F.coalesce("component", "node")).drop(
            "component"
        )
        pending = store(
            scratch,
            join_groups(
                scratch,
                labelled,
                _find_cross_component_buckets(labelled, percent),
                "bucket",
                "entries",
            ),
        )
        if pending.isEmpty():
            break
        is_sampled = (
            deterministic_uniform("node", F.lit(n_probes)) * F.col("outsiders")
            < n_probes
        )
        is_probe = (F.col("label") != F.col("main_label")) & is_sampled
        new_links = find_tile_links(
            scratch,
            pending.select(*entries.columns, "label", is_probe.alias("is_probe")),
            sets,
            percent,
        )
        if not (new_links := store(scratch, new_links)).isEmpty():
            links = links.union(new_links)
            components = _compute_components(scratch, links)
        entries = pending.filter(~is_probe & (F.col("outsiders") > n_probes)).select(
            *entries.columns
        )
        n_probes *= _PROBE_GROWTH
    return components


def _regroup_by_hub(scratch: Scratch, entries: DataFrame) -> DataFrame:
    """Regroup entries by their bucket's hub, the set with the highest `rest` / `size`, and make it the only probe."""
    hub = F.max(F.struct(F.col("rest") / F.col("size"), "node"))["node"]
    hubs = (
        entries.groupBy("bucket")
        .agg(hub.alias("hub"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    hub_entries = (
        join_groups(scratch, entries, hubs, "bucket", "entries")
        .select("hub", "node", "size")
        .distinct()
    )
    return hub_entries.withColumns(
        {
            "rest": F.col("size"),
            "label": F.col("node"),
            "is_probe": F.col("node") == F.col("hub"),
        }
    ).withColumnRenamed("hub", "bucket")


def _find_cross_component_buckets(labelled: DataFrame, percent: int) -> DataFrame:
    """Return statistics for the buckets that may still contain a link between two components."""
    return (
        labelled.groupBy("bucket", "label")
        .agg(
            F.count("*").alias("n"),
            F.max(can_be_smaller_side(percent)).alias("can_link"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("entries"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.max(F.struct("n", "label"))["label"].alias("main_label"),
            F.max("can_link").alias("can_link"),
        )
        .filter(F.col("can_link") & (F.col("outsiders") > 0))
    )


def _compute_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    return store(
        scratch,
        connected_components(links.select("src", "dst", F.col("src").alias("place"))),
    )
