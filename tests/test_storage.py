"""Test lossless round trips of stored outputs and storage state after a job failure."""

import csv
import json
import os
import shutil
import sqlite3
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, lit, raise_error

from reeltally.functions.sql_text import insert_statement
from reeltally.keys import GAME_KEY
from reeltally.operators import merges
from reeltally.operators.activity import daily_metrics
from reeltally.plans import first_day, quality
from reeltally.plans.activity import upsert_daily_metrics
from reeltally.plans.churn import churn_overview
from reeltally.plans.refresh import refresh, refresh_stale_games
from reeltally.plans.studies import single_game_studies
from reeltally.sources import reports, scratch, versions
from reeltally.sources.extracts import (
    UPSTREAM_COLUMN_MAPPING,
    UpstreamExports,
    build_inventory,
    load_extracts,
)
from reeltally.sources.filesystem import OwnedPath
from reeltally.sources.inputs import nan_to_null, read_normal_play, read_table
from reeltally.sources.mart import Mart
from reeltally.sources.schemas import (
    COHORT_BASE,
    GAME_SOURCES,
    MECHANISM_STATS,
    PLAYER_DAILY,
)
from reeltally.sources.versions import (
    VersionedFolder,
    read_current,
    replace_table,
    update_table,
)
from tests.comparison import assert_same_rows, to_records
from tests.sample_tables import EDGE_CASE_STRINGS, day

EXPORTS = {
    "MechanismStats": MECHANISM_STATS,
    "VariableX": PLAYER_DAILY,
    "CohortBase": COHORT_BASE,
}


def list_current_files(spark, path, pattern: str) -> list[Path]:
    return sorted(Path(VersionedFolder(spark, str(path)).current()).glob(pattern))


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path)
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped midway"):
        update_table(
            spark, path, lambda df: df.filter(raise_error("stopped midway").isNull())
        )
    assert_same_rows(read_current(spark, path), spark.range(3))
    update_table(spark, path, lambda df: df.filter("id > 0"))
    assert_same_rows(read_current(spark, path), spark.range(1, 3))


@pytest.mark.parametrize("one_run", [True, False])
def test_run_deletes_own_superseded_versions_and_only_lists_others(
    spark, tmp_path, one_run
):
    folder = VersionedFolder(spark, str(tmp_path))
    written_paths = []
    for is_patch in (False, True, False, False, True):
        with folder.publish(patch=is_patch) as path:
            Path(path).mkdir()
        written_paths.append(path)
        if not one_run:
            versions._WRITTEN_PATHS.pop(folder.path)
    assert [version.path for version in folder.live()] == written_paths[3:]
    assert folder.superseded() == ([] if one_run else written_paths[:3])
    assert sorted(map(str, tmp_path.glob("0*"))) == (
        written_paths[3:] if one_run else written_paths
    )


def test_scopes_delete_only_their_own_intermediate_tables(spark, tmp_path):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    existing_file = get_first_input_file(scratch.materialize(spark.range(5)))
    with scratch.scratch_scope():
        with scratch.Workspace(spark) as workspace:
            intermediate_df = workspace.store(spark.range(5))
            result_df = scratch.materialize(intermediate_df)
        assert (
            not get_first_input_file(intermediate_df).exists()
            and result_df.count() == 5
        )
    assert not get_first_input_file(result_df).exists() and existing_file.exists()
    with pytest.raises(FileExistsError):
        OwnedPath(spark, str(tmp_path))


def test_read_current_raises_without_published_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path / "nothing"))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(5).coalesce(1)).inputFiles()
    assert urlparse(file).path.startswith(
        urlparse(scratch.get_checkpoint_dir(spark)).path
    )


def test_cluster_requires_checkpoint_dir():
    def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_cluster_session({}))


def test_csv_round_trip_preserves_edge_case_strings_and_precision(spark, tmp_path):
    rows = [(text, i, 0.1 + i * 1e7) for i, text in enumerate(EDGE_CASE_STRINGS)]
    df = spark.createDataFrame(rows, "text string, n long, x double").repartition(2)
    reports.write_csv(df, str(tmp_path))
    assert_same_rows(reports.read_csv(spark, str(tmp_path), df.schema), df, tolerance=0)

    actual_strings = []
    for file in list_current_files(spark, tmp_path, "*.csv"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbftext,n,x")
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            actual_strings += [row["text"] for row in csv.DictReader(csv_file)]
    assert sorted(actual_strings) == sorted(text or "" for text in EDGE_CASE_STRINGS)


def test_sql_literals_round_trip(spark):
    numbers = [None, 0.1, -2.5e-9, 12596902.0, float("inf"), -float("inf"), 1e22, 1 / 3]
    rows = [
        (text, -(2**63), numbers[i % 8], day(1))
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = spark.createDataFrame(rows, "text string, n long, x double, d date")
    db = sqlite3.connect(":memory:")
    db.execute("CREATE TABLE t (text TEXT, n INTEGER, x REAL, d TEXT)")
    for (statement,) in df.select(insert_statement("t", df.schema)).collect():
        db.execute(statement)
    assert db.execute("SELECT * FROM t").fetchall() == [
        (*row[:3], "2026-01-01") for row in rows
    ]


def test_summary_reuses_saved_studies_only_if_both_exist(
    spark, odd_dir, empty_dir, tmp_path
):
    output_dir = str(tmp_path)
    first_day.first_day_spin_csv(spark, empty_dir, output_dir)
    summary = first_day.first_day_summary_json(spark, odd_dir, output_dir).toArrow()
    assert summary.num_rows > 0
    assert_same_rows(
        first_day.first_day_summary_json(spark, empty_dir, output_dir), summary
    )

    (study_file,) = list_current_files(spark, tmp_path / "first_day_rtp", "*.csv")
    assert study_file.read_text("utf-8-sig").startswith(
        "game_id,rtp_seg,group,count,pct\n"
    )
    assert "留下(D+1)" in study_file.read_text("utf-8-sig")
    files = list_current_files(spark, tmp_path / "first_day_summary", "*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(documents, key=str) == sorted(to_records(summary), key=str)


def test_quality_gate_accepts_or_quarantines_every_row_unchanged(
    spark, odd_dir, tmp_path
):
    quality.source_quality_gate(spark, odd_dir, str(tmp_path))
    version_dir = VersionedFolder(spark, str(tmp_path / "checked_daily")).current()
    accepted_df = spark.read.parquet(f"{version_dir}/zone=accepted/verdict=ok")
    quarantined_df = spark.read.parquet(f"{version_dir}/zone=quarantine")
    combined_df = accepted_df.union(quarantined_df.drop("verdict"))
    assert_same_rows(combined_df, read_table(spark, odd_dir, PLAYER_DAILY), tolerance=0)
    assert quarantined_df.filter("verdict = 'ok'").isEmpty()
    assert (
        accepted_df.groupBy(GAME_KEY, "player_id", "date")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_upsert_replaces_whole_rows_and_matches_null_keys(spark):
    schema = "key string, x double"
    target_df = spark.createDataFrame([(None, 1.0), ("", 2.0), ("a", 3.0)], schema)
    source_df = spark.createDataFrame([(None, None), ("b", 4.0)], schema)
    assert {
        tuple(row) for row in merges.upsert(target_df, source_df, ["key"]).collect()
    } == {
        (None, None, "replaced"),
        ("", 2.0, "kept"),
        ("a", 3.0, "kept"),
        ("b", 4.0, "inserted"),
    }


def test_insert_ignore_preserves_existing_rows_and_is_idempotent(spark):
    schema = "key string, origin string"
    target_df = spark.createDataFrame([(None, "old")], schema)
    source_df = spark.createDataFrame([(None, "new"), ("", "new"), ("", "new")], schema)
    merged_df = merges.insert_ignore(target_df, source_df, ["key"])
    assert_same_rows(
        merged_df, spark.createDataFrame([(None, "old"), ("", "new")], schema)
    )
    assert_same_rows(merges.insert_ignore(merged_df, source_df, ["key"]), merged_df)


def test_merge_catalog_is_commutative_and_idempotent(spark):
    schema = (
        "game_id string, date_from date, date_to date, has_wide int, has_cohort int"
    )
    create_catalog = partial(spark.createDataFrame, schema=schema)
    wide_df = create_catalog([("a", day(5), day(9), 1, 0), ("b", None, None, 1, 0)])
    cohort_df = create_catalog(
        [("a", day(7), day(12), 0, 1), ("b", day(1), day(2), 0, 1)]
    )
    expected_df = create_catalog(
        [("a", day(5), day(12), 1, 1), ("b", day(1), day(2), 1, 1)]
    )
    merged_df = merges.merge_catalog(wide_df, cohort_df)
    swapped_df = merges.merge_catalog(cohort_df, wide_df)
    remerged_df = merges.merge_catalog(merged_df, cohort_df)
    for result_df in (merged_df, swapped_df, remerged_df):
        assert_same_rows(result_df.drop("action"), expected_df)


def test_upsert_daily_metrics_is_idempotent(spark, odd_dir, tmp_path):
    play_df = read_normal_play(spark, odd_dir)
    path = str(tmp_path)
    replace_table(daily_metrics(play_df.filter(col("date") < day(40))), path)
    for _ in range(2):
        merged_df = upsert_daily_metrics(play_df.filter(col("date") >= day(30)), path)
        assert_same_rows(merged_df.drop("action"), daily_metrics(play_df))


def test_load_extracts_reads_only_registered_extracts_and_preserves_rows(
    spark, odd_dir, tmp_path
):
    source_kinds = {
        MECHANISM_STATS.name: "wide",
        PLAYER_DAILY.name: "cohort",
        COHORT_BASE.name: "cohort",
    }
    tables = {
        table.name: read_table(spark, odd_dir, table)
        for table in (MECHANISM_STATS, PLAYER_DAILY, COHORT_BASE)
    }
    for name, df in tables.items():
        extract_df = df.withColumns({"game": col(GAME_KEY), "table": lit(name)})
        extract_df = (
            extract_df if source_kinds[name] == "wide" else extract_df.drop(GAME_KEY)
        )
        extract_df.write.partitionBy("game", "table").parquet(
            str(tmp_path / source_kinds[name]), "append"
        )
    # Add a deliberately corrupt file to an unregistered extract to verify it is never read.
    (tmp_path / "wide/game=300/table=mechanism_stats/broken.parquet").write_text(
        "not parquet"
    )

    registry_df = read_table(spark, odd_dir, GAME_SOURCES)
    extracts = load_extracts(spark, str(tmp_path), registry_df)
    for name, df in tables.items():
        registered_games = [
            row.game_id
            for row in registry_df.collect()
            if row.source_kind == source_kinds[name]
        ]
        assert_same_rows(
            extracts.table(name),
            df.filter(col(GAME_KEY).isin(registered_games)),
            tolerance=0,
        )
    empty_game_df = (
        build_inventory(extracts, registry_df)
        .filter("game_id = '600'")
        .drop(GAME_KEY, "table_name")
    )
    assert [tuple(row) for row in empty_game_df.collect()] == [(0, 0, None, None)] * 3


def test_missing_extract_folders_load_as_empty_tables(spark, odd_dir, tmp_path):
    extracts = load_extracts(
        spark, str(tmp_path), read_table(spark, odd_dir, GAME_SOURCES)
    )
    assert (
        extracts.cohort_base.isEmpty()
        and extracts.cohort_base.columns == COHORT_BASE.schema.names
    )


def create_source_registry(spark, rows):
    return spark.createDataFrame(
        [(game_id, kind, str(path)) for game_id, kind, path in rows],
        GAME_SOURCES.schema,
    )


def write_export(spark, data_dir, export_dir: Path, game_id: str) -> None:
    upstream_names = {
        internal: upstream for upstream, internal in UPSTREAM_COLUMN_MAPPING.items()
    }
    for name, table in EXPORTS.items():
        df = read_table(spark, data_dir, table).drop("loaded_at")
        df = (
            df
            if table is MECHANISM_STATS
            else df.filter(col(GAME_KEY) == game_id).drop(GAME_KEY)
        )
        df.withColumnsRenamed(upstream_names).write.parquet(
            f"{export_dir}/{name}.parquet"
        )


def test_600_exports_load_in_one_scan_with_columns_renamed_and_cast(
    spark, plans, tmp_path
):
    export_table = spark.sql(
        "SELECT 5 AS PlayerID, TIMESTAMP_NTZ '2026-01-01 23:00:00' AS CohortDay, 3L AS DayIndex"
    ).toArrow()
    registry_rows = [
        (f"{i:03d}", "cohort", tmp_path / f"game {i} 100%館") for i in range(600)
    ]
    for _, _, export_dir in registry_rows:
        export_dir.mkdir()
        pyarrow.parquet.write_table(export_table, export_dir / "CohortBase.parquet")
    loaded_rows = UpstreamExports(
        create_source_registry(spark, registry_rows)
    ).cohort_base.collect()
    assert sorted(map(tuple, loaded_rows)) == [
        (game_id, 5, day(1), 3) for game_id, _, _ in registry_rows
    ]
    assert plans[-1].count("FileScan") == 1


def test_upstream_exports_are_read_from_registered_paths(spark, odd_dir, tmp_path):
    write_export(spark, odd_dir, tmp_path, "007")
    exports = UpstreamExports(
        create_source_registry(
            spark, [("007", kind, tmp_path) for kind in ("wide", "cohort", "archive")]
        )
    )
    for table in EXPORTS.values():
        expected_df = nan_to_null(read_table(spark, odd_dir, table)).filter(
            "game_id = '007'"
        )
        assert_same_rows(
            *(df.drop("loaded_at") for df in (exports.table(table.name), expected_df)),
            tolerance=0,
        )


def test_only_games_with_modified_exports_are_refreshed(spark, odd_dir, tmp_path):
    for game_id in ("007", "300"):
        write_export(spark, odd_dir, tmp_path / game_id, game_id)
    registry_df = create_source_registry(
        spark, [(game_id, "cohort", tmp_path / game_id) for game_id in ("007", "300")]
    )
    mart = Mart(spark, str(tmp_path / "mart"))
    refresh(mart, UpstreamExports(registry_df))

    def run_incremental_refresh() -> set[str]:
        return {
            row.game_id
            for row in refresh_stale_games(mart, UpstreamExports(registry_df)).collect()
            if row.refreshed
        }

    assert run_incremental_refresh() == set()
    for file in (tmp_path / "300/VariableX.parquet").glob("*.parquet"):
        os.utime(file)
    assert run_incremental_refresh() == {"300"}


def test_rerun_overwrites_studies_only_for_selected_game(spark, odd_dir, tmp_path):
    first_run, other_game_run, rerun = (
        single_game_studies(spark, odd_dir, str(tmp_path), game_id).toArrow()
        for game_id in ("007", "5'0", "007")
    )
    assert_same_rows(rerun, first_run)
    assert (
        first_run["games"].to_pylist() == other_game_run["games"].to_pylist() == [1] * 9
    )
    other_game_dir = VersionedFolder(spark, f"{tmp_path}/studies/game-5%270").current()
    assert (
        spark.read.parquet(f"{other_game_dir}/churn_overview").first().game_id == "5'0"
    )


def test_job_requires_only_its_input_tables(spark, odd_dir, tmp_path):
    shutil.copy(Path(odd_dir, "player_daily.parquet"), tmp_path)
    assert_same_rows(
        churn_overview(spark, str(tmp_path)), churn_overview(spark, odd_dir)
    )
