"""CLI tests using the shared test Spark session. Files and URLs are synthetic, and no real requests are made."""

import pytest

from lakewright import cli, commands
from lakewright.queries import get_all_queries
from lakewright.sources.web import recorded_transport
from lakewright.workspace import scratch_schema
from tests import odd_rows
from tests.odd_rows import make_snapshot, station
from tests.support import write_files


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a helper that runs a command, checks its exit status and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args: object, status: int = 0) -> str:
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def web(spark, monkeypatch):
    """Provide a helper that stubs the commands' HTTP transport with response bodies keyed by URL."""

    def stub_responses(bodies_by_url: dict[str, str]) -> None:
        responses = [
            (url, n, 200, body) for n, (url, body) in enumerate(bodies_by_url.items())
        ]
        recordings = spark.createDataFrame(
            responses, "url string, response_id bigint, http_status int, body string"
        )
        monkeypatch.setattr(
            commands, "http_transport", lambda: recorded_transport(recordings, ["url"])
        )

    return stub_responses


def test_list_shows_every_query_with_description(run):
    lines = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        get_all_queries()
    )


def test_query_command_prints_and_writes_result(spark, run, odd_dir, tmp_path):
    assert "promedio" in run("query", "payments_summary", odd_dir, "--output", tmp_path)
    assert not spark.read.parquet(str(tmp_path)).isEmpty()
    with pytest.raises(SystemExit, match="there is no query"):
        run("query", "nonsense", odd_dir)


def test_payment_commands(run, odd_dir, tmp_path):
    landing_dir = write_files(tmp_path / "landing", odd_rows.LANDED_FILES)
    schema = scratch_schema("test")
    publish_args = (
        "publish-summary",
        landing_dir,
        tmp_path / "out",
        f"{schema}.summary",
    )
    assert run(*publish_args, "--strict", status=cli.NON_RETRYABLE_EXIT_CODE) == ""
    assert "Ñandú" in run(*publish_args)
    assert "inferred_type" in run("profile-landing", landing_dir, tmp_path / "profile")
    assert "field_values" in run("load-csv", landing_dir, tmp_path / "bronze")
    assert "cantidad" in run(
        "publish-detail",
        f"{odd_dir}/payments_raw.parquet",
        tmp_path / "out",
        f"{schema}.detail",
    )
    assert "Alfa" in run(
        "update-summary", f"{odd_dir}/payments_raw.parquet", tmp_path / "totals"
    )


def test_station_commands_poll_load_backfill_and_compact(spark, run, web, tmp_path):
    web({"https://feed.example/a": make_snapshot(station(4711))})
    write_files(
        tmp_path,
        {"feeds.txt": "https://feed.example/a\n\n https://feed.example/silent\n"},
    )
    snapshots_path = tmp_path / "polls.parquet"
    history_dir = tmp_path / "history"
    table = f"{scratch_schema('test')}.history"
    assert "timeout" in run(
        "poll-feeds",
        tmp_path / "feeds.txt",
        snapshots_path,
        "2024-03-01T00:00",
        "--wait",
        0,
    )
    assert "2024-02-29 16:00:00" in run(
        "load-stations",
        snapshots_path,
        history_dir,
        "--zone",
        "UTC-06:00",
        "--table",
        table,
    )
    assert spark.table(table).count() == 1
    run("backfill-stations", snapshots_path, history_dir, "2024-02-29", "2024-02-29")
    assert "2024-02-29 22:00:00" in run(
        "compact-stations", history_dir, tmp_path / "compact"
    )


def test_extract_commands(spark, run, web, odd_dir, tmp_path):
    output = run(
        "extract-replica",
        odd_dir,
        tmp_path / "sales",
        "2024-01-01",
        "2024-02-01",
        "--columns",
        "txn_id",
    )
    assert "txn_id" in output and "amount" not in output

    page_url = "https://crm.example/customers?changed_from=0&changed_before=60&page=1"
    web({page_url: '{"n_pages": 1, "customers": [{"event_id": 1, "crm_id": "A"}]}'})
    for _ in range(2):
        run(
            "extract-crm",
            "https://crm.example",
            tmp_path / "cache",
            tmp_path / "crm",
            "1970-01-01",
            "19700101T0001",
        )
    assert spark.read.parquet(str(tmp_path / "crm")).count() == 1


def test_lake_commands(spark, run, odd_dir, tmp_path):
    streams = ("crm_events", "f2_changes", "f3_messages")
    run(
        "land-bronze",
        *(f"{odd_dir}/{name}.parquet" for name in streams),
        tmp_path / "landed",
    )
    assert spark.read.parquet(str(tmp_path / "landed")).count() == sum(
        len(odd_rows.TABLES[name]) for name in streams
    )
    root = tmp_path / "lake"
    schema = scratch_schema("test")
    assert "n_customers" in run("build-lakehouse", odd_dir, root, schema)
    assert "paid" in run("refresh-lakehouse", root, schema, "--sources", odd_dir)
    assert "gold/daily_status" in run("lineage", root)
