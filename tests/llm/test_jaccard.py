"""Tests that the Jaccard join finds the same links and connected components as a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_tables
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_prose, words
from wardhouse.llm import queries
from wardhouse.llm.jaccard import join, tiles
from wardhouse.llm.jaccard.prefixes import head_length
from wardhouse.llm.jaccard.shingles import (
    build_bitmap,
    fold_to_common_width,
    intersection_size,
    shingle_sets,
)


def shingles(text, size=5):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_links(sets, percent=75):
    pairs = combinations(
        [index for index, shingle_set in enumerate(sets) if shingle_set], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def expected_components(n_nodes, links):
    components = [{node} for node in range(n_nodes)]
    for a, b in links:
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    return [min(component) for component in components]


@pytest.fixture(scope="module")
def texts():
    """Exact duplicates, near duplicates around the threshold, a transitive chain, subsets and shared boilerplate."""
    rng = random.Random(1)
    samples = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB", "É", "é"]
    for seed, length in enumerate([30, 100, 160]):
        for variant in range(50):
            edited = words(generate_prose(seed, length))
            for edit in range(rng.randint(1, 1 + length // 40)):
                edited[rng.randrange(length)] = f"edit{variant % 20}-{edit}"
            samples.append(" ".join(edited[: length - rng.randrange(length // 5)]))
    base_words = words(generate_prose(7, 700))
    samples += [" ".join(base_words[start : start + 74]) for start in range(0, 300, 10)]
    samples += [
        " ".join(base_words[400 : 404 + size]) for size in (27, 36, 48, 64, 86, 115)
    ]
    samples += [
        f"{generate_prose(8, 60)} {generate_prose(100 + seed, rng.randint(3, 40))}"
        for seed in range(40)
    ]
    samples += [generate_prose(9, 20_000), generate_prose(9, 20_000) + " more"]
    rng.shuffle(samples)
    return samples


@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1),
    st.sets(st.integers(0, 999), min_size=1),
    st.booleans(),
)
def test_bitmaps_give_upper_bound_on_intersection_size(left, right, is_subset):
    right = right | left if is_subset else right
    arrays = [np.array(sorted(items)) for items in (left, right)]
    hamming_distance = np.bitwise_count(
        np.bitwise_xor(*fold_to_common_width(list(map(build_bitmap, arrays))))
    ).sum()
    assert (
        intersection_size(*arrays)
        == len(left & right)
        <= (len(left) + len(right) - hamming_distance) // 2
    )


def test_bitmaps_prune_unrelated_texts():
    sets = shingle_sets(pa.array([generate_prose(1, 400), generate_prose(2, 400)]), 5)
    assert (
        np.bitwise_count(
            np.bitwise_xor(*fold_to_common_width(list(map(build_bitmap, sets))))
        ).sum()
        > 500
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉ \n\x0b\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(samples, size):
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(samples), size)]
    unhashed = [shingles(text, size) for text in samples]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_head_length_is_one_third_of_set_size():
    assert [head_length(size, 75) for size in (0, 1, 3, 4, 300)] == [0, 1, 1, 2, 100]


def test_components_match_brute_force_with_small_tiles_and_multiple_passes(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_SETS", 4)
    monkeypatch.setattr(join, "FIRST_PROBES", 3)
    sets = list(map(shingles, texts))
    expected = zip(
        range(len(sets)),
        map(len, sets),
        expected_components(len(sets), brute_force_links(sets)),
        strict=True,
    )
    assert sorted(
        map(tuple, join.jaccard_components(make_documents(spark, texts)).collect())
    ) == list(expected)


def test_pairs_match_brute_force_with_custom_shingle_size_and_threshold(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    deduped_sets = [
        shingle_set if sets.index(shingle_set) == i else set()
        for i, shingle_set in enumerate(sets)
    ]
    members, pairs = links = join.jaccard_join(
        make_documents(spark, texts), shingle_words=3, percent=60
    )
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_links(deduped_sets, 60)
    ]
    assert sorted(pair[:3] for pair in pairs.collect()) == expected
    keys = [row.set_key for row in sorted(members.collect())]
    assert list(map(keys.index, keys)) == list(map(sets.index, sets))
    n_links = np.bincount(np.ravel(brute_force_links(sets, 60)), minlength=len(sets))
    assert [
        row.n_links for row in sorted(links.link_counts().collect())
    ] == n_links.tolist()


def test_query_link_counts_match_brute_force_with_null_and_duplicate_ids(
    spark, texts, tmp_path
):
    extra_texts = [
        generate_prose(20, 80),
        generate_prose(20, 80),
        generate_prose(20, 80) + " x",
        generate_prose(21, 80),
    ]
    texts, ids = [*texts, *extra_texts], [*range(len(texts)), 900, 900, None, 900]
    make_documents(spark, texts, ids).write.parquet(str(tmp_path / "documents.parquet"))
    sets = list(map(shingles, texts))
    links = brute_force_links(sets)
    component_ids = [ids[index] for index in expected_components(len(sets), links)]
    expected = zip(
        ids,
        map(len, sets),
        component_ids,
        np.bincount(np.ravel(links), minlength=len(ids)).tolist(),
        strict=True,
    )
    actual_df = queries.near_duplicate_groups(spark, str(tmp_path))
    assert actual_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)


def test_links_are_counted_once_across_tiles_and_buckets(spark, texts, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SETS", 4)
    monkeypatch.setattr(tiles, "RECENT_BUCKETS", 1)
    links = brute_force_links([shingles(text, 3) for text in texts], 60)
    expected = zip(
        expected_components(len(texts), links),
        np.bincount(np.ravel(links), minlength=len(texts)),
        strict=True,
    )
    actual_df = join.jaccard_groups(
        make_documents(spark, texts), shingle_words=3, percent=60
    )
    assert [row[2:] for row in sorted(actual_df.collect())] == list(expected)


def test_near_duplicate_links_are_counted_without_materializing_pairs(
    spark, monkeypatch
):
    row_counts, original_store = [], join.store

    def store_and_count(scratch, df):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(join, "store", store_and_count)
    actual_df = join.jaccard_groups(
        make_documents(
            spark, [f"{generate_prose(1, 80)} end{variant}" for variant in range(300)]
        )
    )
    assert [row[2:] for row in actual_df.collect()] == [(0, 299)] * 300
    assert max(row_counts) <= 5 * 300


def test_deduplication_keeps_one_row_per_group_regardless_of_ids_and_column_names(
    spark,
):
    text_a = generate_prose(1, 80)
    text_b = generate_prose(2, 80)
    text_c = generate_prose(3, 80)
    rows = [
        (None, text_a),
        (5, text_a + " x"),
        (5, text_a + " x"),
        (7, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, None),
    ]
    docs = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs = docs.withColumns(
        dict.fromkeys(["identity", "leader", "first", "node"], F.lit("clash"))
    )
    deduped_df = join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(5, text_a + " x"), (5, text_b), (None, text_c), (8, None), (9, None)]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_corpus_groups_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL))
    assert_same_tables(
        queries.near_duplicate_groups(spark, corpus_dir).toArrow(), expected
    )
