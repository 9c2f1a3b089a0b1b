"""Tests for data mart refreshes, dashboard queries and SQL script exports."""

import json
import shutil
import sqlite3
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from reeltally import cli
from reeltally.plans import dashboard, exports, refresh, refresh_sql
from reeltally.plans.common_sql import with_source_ctes
from reeltally.plans.dashboard_sql import GET_CHURN_SQL
from reeltally.sources import sql_script
from reeltally.sources.inputs import Sources, read_table
from reeltally.sources.mart import STORED_TABLES, DuplicateKeyError, Mart
from reeltally.sources.schemas import DASHBOARD_REQUESTS, MART_TABLES
from reeltally.sources.scratch import empty_dataframe
from reeltally.sources.versions import VersionedFolder
from tests.comparison import assert_same_rows, to_records, run_duckdb_query


@pytest.fixture(scope="module")
def sources(spark, odd_dir):
    return Sources.read(spark, odd_dir)


@pytest.fixture(scope="module")
def mart(spark, sources, tmp_path_factory):
    data_mart = Mart(spark, str(tmp_path_factory.mktemp("mart")))
    refresh.refresh(data_mart, sources)
    return data_mart


def compute_expected_table(table_name: str, data_dir: str):
    return run_duckdb_query(with_source_ctes(refresh_sql.TABLES[table_name]), data_dir)


def domains(spark, *rows):
    return [
        lambda: {
            "domains": spark.createDataFrame(list(rows), MART_TABLES["domains"].schema)
        }
    ]


def execute_sql_scripts(conn: sqlite3.Connection, spark, path) -> None:
    for file in sorted(
        Path(VersionedFolder(spark, str(path)).current()).glob("part-*")
    ):
        conn.executescript(file.read_bytes().decode("utf-8"))


@pytest.mark.parametrize("name", MART_TABLES)
def test_mart_table_matches_reference_sql(mart, odd_dir, name):
    assert_same_rows(mart.table(name), compute_expected_table(name, odd_dir))


def test_incremental_refresh_matches_full_refresh(spark, sources, odd_dir, tmp_path):
    watermark = datetime(2026, 3, 25, tzinfo=UTC)
    is_before_watermark = col("loaded_at") < lit(watermark)
    initial_sources = Sources.of(
        sources.mechanism_stats.filter(is_before_watermark),
        sources.player_daily.filter(is_before_watermark),
        sources.cohort_base,
    )
    mart = Mart(spark, str(tmp_path))
    refresh.refresh(mart, initial_sources)
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }

    report = refresh.refresh_changed_games(mart, sources, watermark).collect()
    assert {row.refreshed for row in report} == {True, False}
    for name, df in mart.tables().items():
        assert_same_rows(df, compute_expected_table(name, odd_dir))
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )


def test_stale_games_are_detected_from_mart_metadata(spark, sources, odd_dir, tmp_path):
    game_id_col = col("game_id")
    removed_game_df = sources.player_daily.filter(game_id_col == "400").withColumn(
        "game_id", lit("old")
    )
    initial_sources = Sources.of(
        sources.mechanism_stats.filter(game_id_col != "100"),
        sources.player_daily.union(removed_game_df),
        sources.cohort_base.filter((game_id_col != "200") | (col("day_index") != 3)),
    )
    mart = Mart(spark, str(tmp_path))
    refresh.refresh(mart, initial_sources)

    report = refresh.refresh_stale_games(mart, sources).collect()
    assert {row.game_id for row in report if row.refreshed} == {"100", "200"}
    for name, df in mart.tables().items():
        assert_same_rows(df, compute_expected_table(name, odd_dir))
    refresh.refresh_stale_games(mart, sources)
    assert len(mart.folder.live()) == 2


def test_patches_are_compacted_at_max_patches(spark, mart, tmp_path):
    mart_copy = Mart(
        spark, str(shutil.copytree(mart.folder.path, tmp_path / "mart")), max_patches=1
    )
    empty_tables = {
        name: empty_dataframe(spark, table.schema)
        for name, table in STORED_TABLES.items()
    }
    for game_id in ("007", "100"):
        mart_copy.publish(
            [lambda: empty_tables], games=spark.sql("SELECT ? AS game_id", [game_id])
        )
    assert [(v.number, v.is_patch) for v in mart_copy.folder.live()] == [
        (3, False),
        (4, True),
    ]
    expected_df = mart.table("dau_daily").filter("game_id NOT IN ('007', '100')")
    assert_same_rows(mart_copy.table("dau_daily"), expected_df)


def test_patch_requires_prior_full_refresh(spark, tmp_path):
    games_df = spark.sql("SELECT 'a' AS game_id")
    with pytest.raises(FileNotFoundError, match="no full refresh"):
        Mart(spark, str(tmp_path)).publish(domains(spark, ("a", "x")), games_df)


def test_patch_removes_deleted_rows_and_is_idempotent(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))
    mart.publish(domains(spark, ("a", "x"), ("b", "x"), ("c", "x")))
    changed_games_df = spark.createDataFrame([("a",), ("b",)], "game_id string")
    for _ in range(2):
        mart.publish(domains(spark, ("a", "y")), games=changed_games_df)
        assert sorted(map(tuple, mart.table("domains").collect())) == [
            ("a", "y"),
            ("c", "x"),
        ]
    mart.publish(domains(spark, ("d", "z")))
    assert [tuple(row) for row in mart.table("domains").collect()] == [("d", "z")]


def test_failed_refresh_is_not_published(spark, tmp_path):
    def raise_error():
        raise RuntimeError("stopped midway")

    mart = Mart(spark, str(tmp_path))
    mart.publish(domains(spark, ("a", None), ("a", "")))
    with pytest.raises(RuntimeError):
        mart.publish([*domains(spark, ("b", "x")), raise_error])
    with pytest.raises(DuplicateKeyError):
        mart.publish(domains(spark, ("b", None), ("b", None)))
    assert [row.game_id for row in mart.table("domains").collect()] == ["a", "a"]


def test_full_export_script_recreates_all_tables(
    spark, mart, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sql_script, "STATEMENTS_PER_FILE", 100)
    insert_counts = exports.export_script(spark, mart.tables(), str(tmp_path)).collect()
    conn = sqlite3.connect(":memory:")
    execute_sql_scripts(conn, spark, tmp_path)
    execute_sql_scripts(conn, spark, tmp_path)

    def normalize_row(row) -> tuple:
        return tuple(
            (
                f"{v:.14g}"
                if isinstance(v, float)
                else repr(str(v) if isinstance(v, date) else v)
            )
            for v in row
        )

    for name, df in mart.tables().items():
        sqlite_rows = conn.execute(f"SELECT * FROM {name}").fetchall()
        assert sorted(map(normalize_row, sqlite_rows)) == sorted(
            map(normalize_row, df.collect())
        )
        primary_key = conn.execute(
            f"SELECT name FROM pragma_table_info('{name}') WHERE pk ORDER BY pk"
        )
        assert tuple(column for (column,) in primary_key) == MART_TABLES[name].key
        assert (name, len(sqlite_rows)) in [
            (row.table_name, row.insert_count) for row in insert_counts
        ]


def test_export_replaces_previous_script(spark, mart, tmp_path):
    for preset in ("segment", "fdr"):
        exports.export_script(
            spark, mart.tables(*sql_script.PRESETS[preset]), str(tmp_path)
        )
    conn = sqlite3.connect(":memory:")
    execute_sql_scripts(conn, spark, tmp_path)
    created_tables = conn.execute(
        "SELECT name FROM sqlite_master WHERE type = 'table'"
    ).fetchall()
    assert created_tables == [("fdr_overview",), ("fdr_segments",)]


def test_logged_requests_are_served_from_mart(spark, mart, odd_dir):
    requests_df = read_table(spark, odd_dir, DASHBOARD_REQUESTS)
    assert_same_rows(
        dashboard.answer(mart, "churn", requests_df),
        run_duckdb_query(GET_CHURN_SQL, odd_dir),
    )


def test_single_request_returns_filtered_and_sorted_rows(mart):
    rows = to_records(
        dashboard.ask(mart, "dau", "007", "AA", "2026-01-10", "2026-01-20")
    )
    dates = [row["date"] for row in rows]
    assert dates == sorted(dates) and (dates[0].day, dates[-1].day) == (10, 20)
    assert {row["domain"] for row in rows} == {"AA"}


def test_unknown_game_returns_empty_nested_response(mart):
    assert to_records(dashboard.ask(mart, "first_day", "unknown")) == [
        {"overview": None, "spin_segments": [], "rtp_segments": []}
    ]


@pytest.mark.parametrize(
    "call, reason",
    [
        ({"endpoint": "players"}, "not_found"),
        ({"endpoint": "dau"}, "game_id_required"),
        ({"endpoint": "cohort", "game_id": "007", "max_day": 70}, "bad_max_day"),
    ],
)
def test_invalid_requests_are_rejected(mart, call, reason):
    with pytest.raises(dashboard.InvalidRequestError, match=reason):
        dashboard.ask(mart, **call)


def test_cli_outputs_json_lines(spark, mart, settings, capsys):
    settings({"spark.sql.session.timeZone": "UTC"})
    cli.main(["ask", "games", "--mart", mart.folder.path])
    games = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [game["game_id"] for game in games] == [
        "007",
        "100",
        "200",
        "300",
        "400",
        "5'0",
        "demo",
    ]
    with pytest.raises(SystemExit, match="game_id_required"):
        cli.main(["ask", "dau", "--mart", mart.folder.path])
