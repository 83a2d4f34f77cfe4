"""Set similarity join over size-banded tiles: filter by bitmap, then verify by exact intersection.

Matching sets differ in size by less than one band. A tile pairs a bounded slice of targets from one band of a bucket
with a bounded slice of probes from that band and the two adjacent bands, so even skewed buckets are split across tasks.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import iter_sorted_groups
from wardhouse.llm.frames import join_groups
from wardhouse.llm.jaccard.prefixes import can_be_smaller_side
from wardhouse.llm.jaccard.shingles import fold_to_common_width, intersection_size
from wardhouse.operators.components import find_local_roots
from wardhouse.operators.joins import hint_shuffle_join
from wardhouse.sources.scratch import Scratch

# Approximate limits on the number of sets and total shingles on each side of a tile.
TILE_SETS = 256
TILE_SHINGLES = 2_000_000

# Number of a set's preceding buckets shuffled with its bitmap. The rest are joined later with its shingle array.
RECENT_BUCKETS = 16

_ROWS_PER_BATCH = 10_000


def find_tile_links(
    scratch: Scratch, entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return `src`, `dst` and `overlap` for links between each probe and sets in its bucket with a different label.

    `entries` has `bucket`, `node`, `size`, `rest`, `label` and `is_probe`. Only bitmaps are replicated to every tile.
    Shingle arrays are joined only for pairs that pass the bitmap filter, and each pair is verified in one tile.
    """
    tiles = _build_signature_tiles(scratch, entries, sets, percent)
    pairs = tiles.mapInArrow(
        partial(_find_candidate_pairs, percent=percent), "tile long, src long, dst long"
    )

    distinct_pairs = pairs.groupBy("src", "dst").agg(F.min("tile").alias("tile"))
    endpoints = distinct_pairs.select(
        "tile", "dst", F.explode(F.array("src", "dst")).alias("node")
    )
    adjacency = endpoints.groupBy("tile", "node").agg(
        F.collect_list(F.nullif("dst", "node")).alias("partners")
    )
    with_shingles = adjacency.join(
        hint_shuffle_join(sets.select("node", "shingles")), "node"
    )
    return _partition_by_tile(with_shingles).mapInArrow(
        partial(_verify_links, percent=percent), "src long, dst long, overlap long"
    )


def aggregate_tile_links(
    scratch: Scratch, entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Find all links and aggregate them into a `reach` and `root` per tile and linked `node`.

    `reach` is the sum of `copies` (a column of `sets`) over the node's neighbours, and `root` is the smallest node
    in its connected component within the tile. `entries` has `bucket`, `node`, `size` and `rest`. Each pair is
    assigned to the first bucket its sets share, which a tile can determine locally. As a result, pairs are never
    shuffled and no tile outputs more rows than it receives.
    """
    preceding_window = (
        Window.partitionBy("node")
        .orderBy(F.desc("rest"))
        .rowsBetween(-RECENT_BUCKETS, -1)
    )
    probes = entries.withColumns(
        {
            "label": F.col("node"),
            "is_probe": F.lit(True),
            "earlier": F.collect_list("bucket").over(preceding_window),
        }
    )
    masks = _build_signature_tiles(
        scratch, probes, sets, percent, "earlier"
    ).mapInArrow(
        partial(_build_partner_masks, percent=percent),
        "tile long, node long, rest long, seat long, partners binary",
    )

    prefixes = entries.groupBy("node").agg(
        F.collect_list(F.struct("rest", "bucket")).alias("prefix")
    )
    sets_with_prefixes = sets.select("node", "copies", "shingles").join(
        hint_shuffle_join(prefixes), "node"
    )
    earlier = F.filter("prefix", lambda entry: entry["rest"] > F.col("rest"))["bucket"]
    with_shingles = (
        masks.join(hint_shuffle_join(sets_with_prefixes), "node")
        .withColumn("earlier", earlier)
        .drop("prefix", "rest")
    )
    return _partition_by_tile(with_shingles).mapInArrow(
        partial(_aggregate_verified_links, percent=percent),
        "node long, root long, reach long",
    )


def _build_signature_tiles(
    scratch: Scratch,
    entries: DataFrame,
    sets: DataFrame,
    percent: int,
    *extra_cols: str,
) -> DataFrame:
    with_bitmaps = entries.join(
        hint_shuffle_join(sets.select("node", "bitmap")), "node"
    )
    cells = _cell_grids(_build_join_sides(entries, percent))
    return _partition_by_tile(
        _assign_tiles(
            join_groups(
                scratch,
                _build_join_sides(with_bitmaps, percent),
                cells,
                "cell",
                "members",
            ),
            *extra_cols,
        )
    )


def _build_join_sides(entries: DataFrame, percent: int) -> DataFrame:
    """Emit each entry as a target in its own cell, and replicate each probe to every cell that may contain a match."""
    band = F.floor(F.log("size") / math.log(100 / percent + 0.01))
    is_smaller = can_be_smaller_side(percent)

    def build_cell(shift: int, smaller_side: Column, as_probe: bool) -> Column:
        return F.struct(
            F.xxhash64("bucket", band + shift, smaller_side).alias("cell"),
            F.lit(as_probe).alias("as_probe"),
        )

    cells = [
        build_cell(0, is_smaller, False),
        *(
            F.when(F.col("is_probe"), build_cell(shift, F.lit(True), True))
            for shift in (-1, 0, 1)
        ),
        *(
            F.when(
                F.col("is_probe") & is_smaller, build_cell(shift, F.lit(False), True)
            )
            for shift in (0, 1)
        ),
    ]
    return (
        entries.select("*", F.inline(F.array(*cells)))
        .filter(F.col("cell").isNotNull())
        .drop("bucket")
    )


def _cell_grids(sides: DataFrame) -> DataFrame:
    """Compute the number of probe and target slices per cell. Cells missing either side are dropped."""
    load = F.least(
        F.greatest(F.lit(1 / TILE_SETS), F.col("size") / TILE_SHINGLES), F.lit(1)
    )
    return (
        sides.groupBy("cell")
        .agg(
            F.count("*").alias("members"),
            F.ceil(F.sum(F.when(F.col("as_probe"), load))).alias("probe_slices"),
            F.ceil(F.sum(F.when(~F.col("as_probe"), load))).alias("target_slices"),
        )
        .dropna()
    )


def _assign_tiles(sides: DataFrame, *extra_cols: str) -> DataFrame:
    as_probe = F.col("as_probe")
    slice_id = F.pmod(
        F.xxhash64("node"),
        F.when(as_probe, F.col("probe_slices")).otherwise(F.col("target_slices")),
    )
    num_other_slices = F.when(as_probe, F.col("target_slices")).otherwise(
        F.col("probe_slices")
    )
    tile = F.when(as_probe, F.xxhash64("cell", slice_id, "other")).otherwise(
        F.xxhash64("cell", "other", slice_id)
    )
    return sides.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_other_slices - 1))
    ).select(
        tile.alias("tile"),
        "as_probe",
        "is_probe",
        "node",
        "size",
        "rest",
        "label",
        "bitmap",
        *extra_cols,
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile")


def _meets_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, percent: int
) -> np.ndarray | bool:
    return 100 * overlap >= percent * (size_sum - overlap)


def _iter_candidates(
    rows: pa.RecordBatch, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe in a tile with the targets that pass the bitmap filter, skipping probes that have none."""
    as_probe, is_probe, node, size, remaining, label = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("as_probe", "is_probe", "node", "size", "rest", "label")
    )
    bitmaps = fold_to_common_width(rows["bitmap"].to_pylist())
    for probe in np.flatnonzero(as_probe):
        # A pair of probes appears in both directions, so compare it in only one.
        is_eligible = (
            ~as_probe & (label != label[probe]) & (~is_probe | (node > node[probe]))
        )
        candidates = np.flatnonzero(
            is_eligible
            & _meets_threshold(
                np.minimum(remaining, remaining[probe]), size + size[probe], percent
            )
        )
        hamming_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        size_sum = size[candidates] + size[probe]
        if len(
            targets := node[
                candidates[
                    _meets_threshold(
                        (size_sum - hamming_distance) // 2, size_sum, percent
                    )
                ]
            ]
        ):
            yield node[probe], targets


def _find_candidate_pairs(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    def iter_pairs() -> Iterator[tuple[int, int, int]]:
        for tile, rows in iter_sorted_groups(batches, "tile"):
            for probe, targets in _iter_candidates(rows, percent):
                for target in targets:
                    yield tile, min(probe, target), max(probe, target)

    return _to_record_batches(iter_pairs(), ["tile", "src", "dst"])


def _verify_links(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    def iter_links() -> Iterator[tuple[int, int, int]]:
        for _, rows in iter_sorted_groups(batches, "tile"):
            nodes = rows["node"].to_pylist()
            sets = {
                node: shingles.values.to_numpy()
                for node, shingles in zip(nodes, rows["shingles"], strict=True)
            }
            for src, partners in zip(nodes, rows["partners"].to_pylist(), strict=True):
                for dst in partners:
                    overlap = intersection_size(sets[src], sets[dst])
                    if _meets_threshold(
                        overlap, len(sets[src]) + len(sets[dst]), percent
                    ):
                        yield src, dst, overlap

    return _to_record_batches(iter_links(), ["src", "dst", "overlap"])


def _build_partner_masks(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Emit each candidate set's tile-local index (`seat`) and a bitmask of its targets' indices."""

    def iter_masks() -> Iterator[tuple[int, int, int, int, bytes]]:
        for tile, rows in iter_sorted_groups(batches, "tile"):
            if not (candidates := list(_iter_candidates(rows, percent))):
                continue
            nodes, first_rows = np.unique(rows["node"].to_numpy(), return_index=True)
            adjacency = np.zeros((len(nodes), len(nodes)), bool)
            for probe, targets in candidates:
                adjacency[nodes.searchsorted(probe), nodes.searchsorted(targets)] = True
            local_ids = range(len(nodes))
            earlier = rows["earlier"].take(first_rows).to_pylist()
            partners = _deduplicate_partners(
                local_ids,
                list(map(bytes, np.packbits(adjacency, axis=1, bitorder="little"))),
                earlier,
            )
            target_mask = reduce(operator.or_, partners)
            remaining = rows["rest"].to_numpy()[first_rows]
            for local_id, mask in enumerate(partners):
                if mask or target_mask >> local_id & 1:
                    yield tile, nodes[local_id], remaining[
                        local_id
                    ], local_id, _mask_to_bytes(mask)

    for chunk in batched(iter_masks(), _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))),
            ["tile", "node", "rest", "seat", "partners"],
        )


def _aggregate_verified_links(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    def iter_aggregates() -> Iterator[tuple[int, int, int]]:
        for _, unsorted_rows in iter_sorted_groups(batches, "tile"):
            rows = unsorted_rows.sort_by("seat")
            nodes, local_ids, copies = (
                rows[name].to_numpy() for name in ("node", "seat", "copies")
            )
            sets = [shingles.values.to_numpy() for shingles in rows["shingles"]]
            partners = _deduplicate_partners(
                local_ids.tolist(),
                rows["partners"].to_pylist(),
                rows["earlier"].to_pylist(),
            )
            links = [
                (src, dst)
                for src, mask in enumerate(partners)
                for dst in local_ids.searchsorted(_mask_to_indices(mask)).tolist()
                if _meets_threshold(
                    intersection_size(sets[src], sets[dst]),
                    len(sets[src]) + len(sets[dst]),
                    percent,
                )
            ]
            edges = np.array(links, np.int64).reshape(-1, 2)
            neighbour_copies = np.zeros(len(nodes), np.int64)
            np.add.at(neighbour_copies, edges, copies[edges[:, ::-1]])
            roots = nodes[find_local_roots(len(nodes), *edges.T)]
            is_linked = neighbour_copies > 0
            yield from zip(
                nodes[is_linked],
                roots[is_linked],
                neighbour_copies[is_linked],
                strict=True,
            )

    return _to_record_batches(iter_aggregates(), ["node", "root", "reach"])


def _deduplicate_partners(
    local_ids: Sequence[int], partners: list[bytes], earlier: list[list[int]]
) -> list[int]:
    """Remove partners that share an earlier bucket with a set from that set's partner bitmask."""
    bucket_masks = defaultdict(int)
    for local_id, buckets in zip(local_ids, earlier, strict=True):
        for bucket in buckets:
            bucket_masks[bucket] |= 1 << local_id
    seen_masks = (
        reduce(operator.or_, map(bucket_masks.get, buckets), 0) for buckets in earlier
    )
    return [
        int.from_bytes(mask, "little") & ~seen
        for mask, seen in zip(partners, seen_masks, strict=True)
    ]


def _mask_to_bytes(mask: int) -> bytes:
    return mask.to_bytes((mask.bit_length() + 7) // 8, "little")


def _mask_to_indices(mask: int) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(_mask_to_bytes(mask), np.uint8), bitorder="little")
    )


def _to_record_batches(
    rows: Iterator[tuple[int, ...]], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), column_names)
