"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import shutil
from pathlib import Path

import pytest

from reeltally import cli
from reeltally.plans.catalog import discover_jobs
from reeltally.plans.churn import churn_status
from reeltally.plans.churn_sql import CHURN_STATUS_SQL
from reeltally.plans.refresh_sql import MART_REFRESH_SQL
from reeltally.sources import versions
from reeltally.sources.mart import Mart
from reeltally.sources.reports import read_csv
from reeltally.sources.versions import VersionedFolder, read_current
from reeltally.streaming.players import LiveChurn
from reeltally.streaming.summaries_sql import LIVE_DAILY_METRICS_SQL
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_every_job_is_listed_and_documented(command):
    assert [line.split()[0] for line in command("jobs").splitlines()] == list(
        discover_jobs()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_run_writes_output_and_old_versions_become_superseded(
    spark, command, odd_dir, tmp_path
):
    for _ in range(3):
        command("run", "churn_status", "--data", odd_dir, "--output", tmp_path)
        # Reset the tracked paths so each command behaves like a separate run.
        versions._WRITTEN_PATHS.clear()
    path = tmp_path / "churn_status"
    assert_same_rows(
        read_current(spark, str(path)), run_duckdb_query(CHURN_STATUS_SQL, odd_dir)
    )
    assert command("superseded", path).splitlines() == [str(min(path.glob("0*")))]


def test_run_filters_by_game_and_writes_csv(spark, command, odd_dir, tmp_path):
    options = ("--game", "007", "--format", "csv", "--output", tmp_path)
    command("run", "churn_status", "--data", odd_dir, *options)
    result_df = read_csv(
        spark, str(tmp_path / "churn_status"), churn_status(spark, odd_dir).schema
    )
    assert_same_rows(
        result_df,
        run_duckdb_query(f"FROM ({CHURN_STATUS_SQL}) WHERE game_id = '007'", odd_dir),
    )


def test_game_and_date_filters_apply_to_written_and_printed_output(
    spark, command, odd_dir, tmp_path
):
    options = ("--data", odd_dir, "--output", tmp_path, "--game", "007")
    date_options = ("--date-from", "2026-01-10", "--date-to", "2026-01-12")
    for job, extra_options in (
        ("churn_overview", ()),
        ("cohort_day1_retention", date_options),
    ):
        printed_row_count = command("run", job, *options, *extra_options).count("007|")
        assert (
            printed_row_count
            == read_current(spark, str(tmp_path / job)).count()
            == (3 if extra_options else 1)
        )
    with pytest.raises(SystemExit, match="takes no period"):
        command("run", "churn_overview", *options, *date_options)


def test_first_upsert_creates_table(spark, command, odd_dir, tmp_path):
    assert "inserted" in command("upsert", "--data", odd_dir, "--store", tmp_path)
    stdout = command(
        "upsert", "--data", odd_dir, "--store", tmp_path, "--date-from", "2026-02-01"
    )
    assert "kept" in stdout and "replaced" in stdout and "inserted" not in stdout
    result_df = read_current(spark, str(tmp_path)).drop("action")
    assert_same_rows(result_df, run_duckdb_query(LIVE_DAILY_METRICS_SQL, odd_dir))


def test_refreshed_mart_can_be_exported_and_restored(spark, command, odd_dir, tmp_path):
    mart_dir = str(tmp_path / "mart")
    dump_dir = str(tmp_path / "dump")
    with pytest.raises(SystemExit, match="no full refresh"):
        command("export", "--mart", mart_dir, "--output", dump_dir)
    command("refresh", "--data", odd_dir, "--mart", mart_dir)
    assert_same_rows(
        Mart(spark, mart_dir).row_counts(), run_duckdb_query(MART_REFRESH_SQL, odd_dir)
    )
    stdout = command(
        "export", "--mart", mart_dir, "--output", dump_dir, "--preset", "segment"
    )
    assert (
        VersionedFolder(spark, dump_dir).current() in stdout
        and "segment_cross" in stdout
    )
    command("export", "--mart", mart_dir, "--output", tmp_path / "full")
    script_paths = [
        VersionedFolder(spark, path).current()
        for path in (f"{tmp_path}/full", dump_dir)
    ]
    command("restore", *script_paths, "--mart", tmp_path / "restored")
    assert_same_rows(
        Mart(spark, f"{tmp_path}/restored").row_counts(),
        Mart(spark, mart_dir).row_counts(),
    )


def test_stream_ingests_files_from_landing_directory(spark, command, odd_dir, tmp_path):
    landing_dir = tmp_path / "player_daily"
    store_dir = str(tmp_path / "store")
    landing_dir.mkdir()
    shutil.copy(Path(odd_dir, "player_daily.parquet"), landing_dir)
    command("stream", "churn", "--feeds", tmp_path, "--store", store_dir, "--compact")
    churned_players_sql = (
        f"SELECT game_id, player_id FROM ({CHURN_STATUS_SQL}) WHERE is_churned"
    )
    result_df = LiveChurn(spark, store_dir).read().select("game_id", "player_id")
    assert_same_rows(result_df, run_duckdb_query(churned_players_sql, odd_dir))
