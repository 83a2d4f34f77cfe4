"""End-to-end CLI tests, from warehouse setup to reporting."""

import json

import pyarrow.parquet as pq
import pytest

from tests.rows import make_request, make_source_rows, values
from wardhouse import cli
from wardhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("source") / "export")
    common_fields = {
        "latitude": "41.3",
        "longitude": "-52.2",
        "complaint_type": "Noise",
    }
    requests = [
        make_request("a", closed_date="2025-01-16", **common_fields),
        make_request("b", "2025-01-17", **common_fields),
    ]
    make_source_rows(spark, *requests).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def loaded(spark, export, tmp_path_factory):
    """Return a warehouse set up through the CLI and loaded from the batch and streaming feeds."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    assert run(warehouse, "setup") == 0
    assert run(warehouse, "daily", "2025-01-15", "--source", export) == 0
    assert (
        run(
            warehouse,
            "produce",
            "--source",
            export,
            "--queue",
            warehouse.path("queue"),
            "--count",
            "1",
        )
        == 0
    )
    assert run(warehouse, "consume", "--queue", warehouse.path("queue")) == 0
    return warehouse


def run(warehouse, *args):
    return cli.main(["--warehouse", warehouse.root, *map(str, args)])


def test_sql_command_queries_batch_and_streaming_rows(loaded, tmp_path):
    query = """
        SELECT ingestion_source, dt_iso_dow_short, resolution_hours
        FROM fact_service_requests fact JOIN dim_date ON fact.source_partition_date = dt_y_m_d
        JOIN vw_dashboard_service_requests USING (unique_key) ORDER BY 1
    """
    assert run(loaded, "--output", tmp_path / "result", "sql", query) == 0
    rows = [
        tuple(row.values()) for row in pq.read_table(tmp_path / "result").to_pylist()
    ]
    assert rows == [("batch", "Wed", 14), ("streaming", "Fri", None)]


@pytest.mark.parametrize("name", cli.REPORTS)
def test_every_report_prints_a_table(loaded, capsys, name):
    assert run(loaded, "report", name, "--day", "2025-04-16") == 0
    assert capsys.readouterr().out.startswith("+--")


def test_remaining_commands_succeed_and_leave_fact_table_intact(warehouse, export):
    queue_args = ("--queue", warehouse.path("queue"))
    commands = [
        ("extract", "2025-01-15", "--source", export),
        ("rebuild",),
        ("extract", "2025-01-17", "--source", export),
        ("stage", "2025-01-15", "2025-01-17", "--infer"),
        ("stage", "2025-01-17"),
        ("merge", "batch", "--rule", "unless_older"),
        ("summarize",),
        ("refresh-open", export),
        ("produce", "--source", export, *queue_args),
        ("follow-queue", *queue_args),
        ("follow-lake",),
        ("monitor", "agency-board", *queue_args),
        ("replay", export, *queue_args),
        ("sync", "2025-01-01", "2025-12-31", "--source", export),
        ("publish", "from_command_line"),
        ("period", "2025-01-15"),
        *zip(["upgrade", "reorganize", "compact", "quarantine"]),
    ]
    assert [command for command in commands if run(warehouse, *command)] == []
    assert values(warehouse.fact.read(), "unique_key") == ["a", "b"]
    assert values(warehouse.summary.read(), "requests") == [1, 1]


def test_failed_load_logs_alert(warehouse, export, tmp_path):
    alert_log = tmp_path / "alerts.jsonl"
    assert (
        run(
            warehouse,
            "--alert-log",
            alert_log,
            "backfill",
            "2025-01-15",
            "2025-01-17",
            "--source",
            export,
        )
        == 1
    )
    alert = json.loads(alert_log.read_text())
    assert (alert["command"], alert["error"]) == (
        "backfill",
        "extract (not_empty) failed on 2025-01-16",
    )
    assert values(warehouse.fact.read(), "unique_key") == ["a", "b"]


def test_rejects_malformed_date(warehouse, export):
    with pytest.raises(SystemExit):
        run(warehouse, "extract", "15/01/2025", "--source", export)
