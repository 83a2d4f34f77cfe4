"""Tests for skew-handling operators against built-in Spark equivalents, and for physical query plans."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_frames, assert_same_tables, run_sql
from tests.rows import values
from tests.snapshots import write_snapshot
from wardhouse.operators import components, joins, running
from wardhouse.operators.running import (
    preceding_max,
    preceding_min,
    preceding_count,
    with_running_aggregates,
)
from wardhouse.plans import audits, lake, loads, places, resolution, volume
from wardhouse.session import create_local_df, session_defaults
from wardhouse.sources.files import StoragePath
from wardhouse.sources.scratch import Scratch, get_checkpoint_dir


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows have a null key, a third share a hot key, and the rest span many keys."""
    row_id = F.col("id")
    group = F.when(row_id % 3 == 1, -1).when(row_id % 3 == 2, row_id % 5000)
    step = F.when(row_id % 5 > 0, F.hash(row_id) % 4)
    value = F.when(row_id % 7 > 0, F.hash(row_id, row_id))
    return spark.range(60_000).select(
        "id", group.alias("group"), step.alias("step"), value.alias("value")
    )


@pytest.mark.parametrize("slice_rows", [3, 5_000, 100_000])
def test_running_aggregates_match_window_functions(skewed, monkeypatch, slice_rows):
    monkeypatch.setattr(running, "SMALLEST_SLICE_ROWS", slice_rows)
    monkeypatch.setattr(running, "LARGEST_SLICE_ROWS", slice_rows)
    value = F.col("value")
    running_aggs = {
        "least": preceding_min(value),
        "greatest": preceding_max(value),
        "number": preceding_count(),
    }
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("step", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_aggs = {
        "least": F.min(value),
        "greatest": F.max(value),
        "number": F.count("*"),
    }
    expected_df = skewed.withColumns(
        {name: agg.over(preceding_window) for name, agg in window_aggs.items()}
    )
    assert_same_frames(
        with_running_aggregates(skewed, ["group"], ["step", "id"], **running_aggs),
        expected_df,
    )


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (audits.request_status_history, audits.REQUEST_STATUS_HISTORY_SQL),
        (lake.paged_source_read, lake.PAGED_SOURCE_READ_SQL),
        (places.likely_duplicate_reports, places.LIKELY_DUPLICATE_REPORTS_SQL),
        (places.recurrence_after_closure, places.RECURRENCE_AFTER_CLOSURE_SQL),
    ],
    ids=["history", "pages", "duplicates", "recurrence"],
)
def test_results_match_sql_with_small_slices(
    spark, tmp_path, monkeypatch, plan, statement
):
    monkeypatch.setattr(running, "SMALLEST_SLICE_ROWS", 3)
    monkeypatch.setattr(running, "LARGEST_SLICE_ROWS", 3)
    snapshot = write_snapshot(tmp_path, 400, seed=1)
    assert_same_tables(
        plan(spark, str(snapshot)).toArrow(), run_sql(statement, snapshot)
    )


def test_skewed_groups_are_split_into_balanced_slices(skewed, monkeypatch):
    monkeypatch.setattr(running, "LARGEST_SLICE_ROWS", running.SMALLEST_SLICE_ROWS)
    order_by = ["step", "id"]
    bounds_df, max_bounds = running._sample_slice_boundaries(
        skewed, ["group"], order_by
    )
    sliced_df = running._with_slice_id(
        skewed.join(bounds_df, F.xxhash64("group") == F.col("_group"), "left"),
        order_by,
        max_bounds,
    )
    assert (
        max(values(sliced_df.groupBy("group", "_slice").count(), "count"))
        < 2 * running.SMALLEST_SLICE_ROWS
    )


def test_fits_broadcast_compares_measured_size_to_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(
        spark.range(2).select(F.struct(F.repeat(F.lit("x"), 6000)).alias("long"))
    )


def test_join_group_values_matches_left_join_on_skewed_data(skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    counts_df = skewed.filter("group < 4000").groupBy("group").count()
    assert_same_frames(
        joins.join_group_values(skewed, counts_df, "group", "count"),
        skewed.join(counts_df, "group", "left"),
    )


def test_key_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 256)
    df = spark.range(20_000).select(
        F.nullif(F.col("id").cast("string"), F.lit("0")).alias("key")
    )
    keys_df = df.filter("key IS NULL OR length(key) <= 3")
    candidate_keys = set(values(joins.prefilter_by_keys(df, keys_df), "key"))
    assert set(values(keys_df, "key")) <= candidate_keys
    assert len(candidate_keys) < 1300


def test_key_lookup_pushes_down_range_filter(spark, capsys):
    with Scratch(spark) as scratch:
        stored_df = scratch.store(
            create_local_df(spark, zip([None, "1", "5", "6", "7", "9"]), "key string")
        )
        matched_df = joins.KeySet(
            create_local_df(spark, zip(["5", "7", None]), "key string")
        ).members(stored_df)
        assert "GreaterThanOrEqual(key,5),LessThanOrEqual(key,7)" in explain_plan(
            matched_df, capsys
        )
        assert values(matched_df, "key") == [None, "5", "7"]


def test_connected_components_handles_long_chains_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(components, "MOST_EDGES_PER_TASK", 300)
    nodes = [f"é{i}" for i in range(4000)]
    random.Random(0).shuffle(nodes)
    chains = [nodes[:2500], nodes[2500:2502], nodes[2502:3000]]
    star = nodes[3000:]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (star[0], node) for node in star
    ]
    edge_rows = [(*pair, position) for position, pair in enumerate(pairs)]
    edges_df = create_local_df(spark, edge_rows, "src string, dst string, place int")

    expected = {
        node: min_node
        for members in (*chains, star)
        for min_node in [min(members)]
        for node in members
    }
    assert values(
        components.connected_components(edges_df), "node", "component"
    ) == sorted(expected.items())


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_directory(spark):
    with Scratch(spark) as other_scratch:
        with Scratch(spark) as scratch:
            assert scratch.store(spark.range(3)).count() == 3
            assert str(scratch.folder).startswith(
                str(StoragePath(spark, get_checkpoint_dir(spark)))
            )
        assert other_scratch.folder.exists()
        assert not scratch.folder.exists()


def test_checkpoint_dir_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert StoragePath(spark, get_checkpoint_dir(spark)).exists()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_session_defaults_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {configured_key: 3, unset_key: 5}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_latest_versions_use_partial_aggregation_and_single_shuffle(
    spark, data_root, capsys
):
    plan = explain_plan(
        loads.latest_stream_versions(spark, data_root / "sf0.001"), capsys
    )
    assert "partial_max" in plan
    assert plan.count("hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(unique_key)]" in plan


def test_reports_prune_unused_columns(spark, data_root, capsys):
    plan = explain_plan(
        resolution.agency_resolution_speed(spark, data_root / "sf0.001"), capsys
    )
    assert (
        "ReadSchema: struct<created_at:timestamp_ntz,closed_at:timestamp_ntz,agency:string>"
        in plan
    )
    assert "resolution_description" not in explain_plan(
        audits.requests_as_of(spark, data_root / "sf0.001"), capsys
    )


def test_date_range_filter_is_pushed_down(spark, data_root, capsys):
    plan = explain_plan(lake.extract_manifest(spark, data_root / "sf0.001"), capsys)
    assert "GreaterThanOrEqual(created_date,2025-01-01)" in plan
    assert "ReadSchema: struct<created_date:string>" in plan


def test_each_line_is_parsed_once(spark, data_root, capsys):
    assert (
        explain_plan(lake.staging_gate(spark, data_root / "sf0.001"), capsys).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        audits.warehouse_gate,
        lake.lake_schema_drift,
        places.complaint_hotspot_cells,
        places.likely_duplicate_reports,
        places.recurrence_after_closure,
        volume.daily_open_backlog,
        volume.hour_of_week_demand,
        volume.top_complaint_types,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, data_root, capsys, report):
    plan = explain_plan(report(spark, data_root / "sf0.001"), capsys)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "MapInArrow")
        if node in plan
    ]
