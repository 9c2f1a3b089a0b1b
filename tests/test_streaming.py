"""Test that streaming tables converge to the batch result despite failures and late data."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, xxhash64

from reeltally.sources import change_log
from reeltally.sources.schemas import MECHANISM_STATS, PLAYER_DAILY
from reeltally.streaming import players, players_sql, summaries, summaries_sql
from reeltally.streaming.base import STATE_SETTINGS, read_parquet_stream
from tests import sample_tables
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.sample_tables import day

REFERENCE_SQL_BY_JOB = {
    summaries.LiveDailyMetrics: summaries_sql.LIVE_DAILY_METRICS_SQL,
    summaries.LiveCohortMatrix: summaries_sql.LIVE_COHORT_MATRIX_SQL,
    summaries.LiveEntryRetention: summaries_sql.LIVE_ENTRY_RETENTION_SQL,
    summaries.LiveSourceMatch: summaries_sql.LIVE_SOURCE_MATCH_SQL,
    players.LiveChurn: players_sql.LIVE_CHURN_SQL,
    players.LivePlaySpells: players_sql.LIVE_PLAY_SPELLS_SQL,
    players.LivePlayerDaily: players_sql.LIVE_PLAYER_DAILY_SQL,
}


def write_input_batch(input_dir: Path, table, rows: list[dict]) -> None:
    table_dir = input_dir / table.name
    table_dir.mkdir(exist_ok=True)
    file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pyarrow.parquet.write_table(sample_tables.create_arrow_table(table, rows), file)


def catch_up(job, input_dir: Path):
    return job.catch_up(
        *(
            read_parquet_stream(job.spark, str(input_dir / t.name), t, 1)
            for t in job.feeds
        )
    )


def played(day_number: int, **overrides) -> dict:
    return {
        "game_id": "g",
        "player_id": 1,
        "date": day(day_number),
        "mode": "Normal",
        **overrides,
    }


@pytest.mark.parametrize(
    "kind", REFERENCE_SQL_BY_JOB, ids=lambda job_class: job_class.__name__
)
def test_restarted_stream_matches_batch_result(spark, odd_dir, tmp_path, kind):
    class FailAfterWriteJob(kind):
        """Simulate a failure after a batch is written but before Spark commits it."""

        def store_batch(self, batch_df, batch_id):
            super().store_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

    for table in kind.feeds:
        rows = sample_tables.generate_edge_case_rows()[table.name]
        random.Random(table.name).shuffle(rows)
        for offset in range(3):
            write_input_batch(tmp_path, table, rows[offset::3])

    store_path = str(tmp_path / "store")
    with pytest.raises(StreamingQueryException, match="stopped"):
        catch_up(FailAfterWriteJob(spark, store_path), tmp_path)
    job = kind(spark, store_path)
    expected = run_duckdb_query(REFERENCE_SQL_BY_JOB[kind], odd_dir)
    assert_same_rows(catch_up(job, tmp_path), expected)
    if kind.max_parts > 1:
        job.stored.compact()
        assert len(job.stored.folder.live()) == 1
        assert_same_rows(job.read(), expected)


def test_late_row_retracts_entry(spark, tmp_path):
    job = summaries.LiveEntryRetention(spark, str(tmp_path / "store"))
    assert job.read().isEmpty()
    write_input_batch(tmp_path, MECHANISM_STATS, [played(1), played(8)])
    before = catch_up(job, tmp_path).drop("game_id").collect()
    assert sorted(map(tuple, before)) == [(day(1), 1, 1, 0), (day(8), 1, 0, None)]
    write_input_batch(tmp_path, MECHANISM_STATS, [played(2)])
    after = catch_up(job, tmp_path).drop("game_id").collect()
    assert [tuple(row) for row in after] == [(day(1), 1, 1, 1)]


def test_duplicate_player_days_do_not_update_state(spark, tmp_path):
    for _ in range(5):
        write_input_batch(tmp_path, MECHANISM_STATS, [played(1)] * 3)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / MECHANISM_STATS.name), MECHANISM_STATS, 1
    )
    query = summaries.LiveEntryRetention(spark, str(tmp_path / "store")).start(
        stream_df
    )
    query.awaitTermination()
    update_counts = [
        [state.numRowsUpdated for state in progress.stateOperators]
        for progress in query.recentProgress
    ]
    assert update_counts == [[1, 1]] + [[0, 0]] * 4


@pytest.mark.parametrize(
    "kind", [players.LivePlayerDaily, players.LiveChurn, players.LivePlaySpells]
)
def test_small_batches_do_not_rewrite_or_shuffle_large_base(
    spark, plans, tmp_path, kind
):
    (table,) = kind.feeds
    job = kind(spark, str(tmp_path))

    def create_batch(n_players: int, day_number: int):
        row = sample_tables.create_dataframe(spark, table, [played(day_number)]).first()
        literal_cols = (
            lit(row[field.name]).cast(field.dataType).alias(field.name)
            for field in table.schema
        )
        df = spark.range(n_players, numPartitions=1).select("id", *literal_cols)
        return job.changes(df.withColumn("player_id", xxhash64("id")))

    job.store_batch(create_batch(100_000, 0), 0)
    [base_version] = job.stored.folder.live()
    for batch_id in range(1, 21):
        job.store_batch(create_batch(5, batch_id), batch_id)
    assert not any(base_version.path in plan for plan in plans)
    assert (
        job.stored.folder.live()[0] == base_version
        and len(job.stored.folder.live()) < 10
    )

    merge_input_counts = []
    instrumented_log = replace(
        job.stored,
        merge=lambda df: merge_input_counts.append(df.count()) or job.merge(df),
    )
    assert instrumented_log.read().count() == job.merge(job.stored.unmerged()).count()
    assert sum(merge_input_counts) <= 5 * 21


def test_patches_reaching_base_size_are_compacted_into_base(
    spark, monkeypatch, tmp_path
):
    log = replace(players.LivePlayerDaily(spark, str(tmp_path)).stored, max_parts=3)
    for batch_id in range(5):
        batch_df = sample_tables.create_dataframe(
            spark, PLAYER_DAILY, [played(batch_id), played(9, spin_count=batch_id)]
        )
        log.apply(batch_df.select(*log.schema.names), batch_id)
    assert [(version.since, version.number) for version in log.folder.live()] == [
        (0, 3),
        (4, 4),
    ]
    incremental_merge_df = log.read()
    monkeypatch.setattr(change_log, "MAX_TOUCHED_KEYS", 1)
    assert_same_rows(log.read(), incremental_merge_df)
    assert [
        row.spin_count for row in incremental_merge_df.orderBy("date").collect()
    ] == [None] * 5 + [4]


def test_late_row_merges_two_play_spells_across_compaction(spark, tmp_path):
    class FrequentCompactionJob(players.LivePlaySpells):
        max_parts = 2

    for day_number in (1, 12, 6, 6):
        write_input_batch(
            tmp_path, MECHANISM_STATS, [played(day_number, daily_spin_cnt=10)]
        )
    job = FrequentCompactionJob(spark, str(tmp_path / "store"))
    spells = catch_up(job, tmp_path).collect()
    assert [tuple(row) for row in spells] == [("g", 1, day(1), day(12), 3, 40)]
    assert [version.is_patch for version in job.stored.folder.live()] == [False, True]


def test_returning_player_is_removed_from_churn_table(spark, tmp_path):
    job = players.LiveChurn(spark, str(tmp_path / "store"))
    write_input_batch(
        tmp_path, PLAYER_DAILY, [played(1, exit_balance=5.0), played(9, player_id=2)]
    )
    assert [tuple(row) for row in catch_up(job, tmp_path).collect()] == [
        ("g", 1, day(1), 8, 5.0)
    ]
    write_input_batch(tmp_path, PLAYER_DAILY, [played(2)])
    assert catch_up(job, tmp_path).isEmpty()


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    write_input_batch(tmp_path, MECHANISM_STATS, [played(1)])
    stream_df = read_parquet_stream(
        spark, str(tmp_path / MECHANISM_STATS.name), MECHANISM_STATS
    )
    query = summaries.LiveDailyMetrics(spark, str(tmp_path / "store")).start(stream_df)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)
