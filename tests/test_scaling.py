"""Test code paths for large or skewed data by lowering the thresholds that trigger them."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from reeltally.operators import (
    audits,
    churn,
    entries,
    inspection,
    lookups,
    quantiles,
    segments,
    skew,
)
from reeltally.plans import first_day, quality
from reeltally.plans.catalog import discover_jobs
from reeltally.plans.segments_sql import BET_CONCENTRATION_SQL
from reeltally.sources.inputs import read_normal_play, read_player_daily, read_table
from reeltally.sources.schemas import MECHANISM_STATS
from reeltally.sources.scratch import materialize
from tests.comparison import assert_same_rows, run_duckdb_query

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}
PLAIN_SHUFFLE_JOIN_CONF = {
    **MANY_PARTITIONS_CONF,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "limit", [0, 100, 10**6], ids=["split_to_the_end", "ranked", "builtin"]
)
def test_percentiles_are_exact_for_each_strategy(spark, settings, limit):
    settings(MANY_PARTITIONS_CONF)
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(3, 4, 3000) * rng.choice([-1, 1], 3000),
        "narrow": 1e6 + rng.random(2000) * 1e-6,
        "mostly_ties": np.concatenate([np.zeros(1500), rng.random(500)]),
        "two": np.array([1.0, 2.0]),
        "one": np.array([5.0]),
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    df = spark.createDataFrame(
        [*rows, ("two", None), ("none", None)], "name string, x double"
    )
    fractions = {
        "p0": 0.0,
        "p10": 0.1,
        "p50": 0.5,
        "p75": 0.75,
        "p99": 0.99,
        "p100": 1.0,
    }
    summary_df = quantiles.summarize(
        df,
        ["name"],
        [count("x").alias("n")],
        {name: ("x", fraction) for name, fraction in fractions.items()},
        max_rows_in_one_task=limit,
    )
    actual = {row[0]: list(row[1:]) for row in summary_df.collect()}
    assert actual.pop("none") == [0] + [None] * len(fractions)
    for name, values in groups.items():
        expected = [len(values), *np.quantile(values, [*fractions.values()])]
        assert actual[name] == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize("limit", [0, 10**6], ids=["ranked", "builtin"])
def test_weighted_percentiles_match_repeated_rows(spark, limit):
    values = [-np.inf, -0.0, 0.0, 5.0, 5.001, 9.0, np.inf]
    weights = [1, 2, 1, 6, 3, 6, 1]
    df = spark.createDataFrame(
        [("g", *pair) for pair in zip(values, weights)], ["g", "x", "n"]
    )
    percentiles = {f"p{pct}": ("x", pct / 100) for pct in (0, 10, 50, 65, 100)}
    summary = quantiles.summarize(
        df, ["g"], [F.sum("n")], percentiles, "n", limit
    ).first()
    interior_quantiles = np.quantile(np.repeat(values, weights), [0.1, 0.5, 0.65])
    assert list(summary[1:]) == pytest.approx(
        [20, -np.inf, *interior_quantiles, np.inf], rel=1e-14
    )


def test_bet_concentration_is_exact_across_partitions(spark, settings, odd_dir):
    settings(MANY_PARTITIONS_CONF)
    concentration_df = segments.bet_concentration(read_normal_play(spark, odd_dir))
    assert_same_rows(concentration_df, run_duckdb_query(BET_CONCENTRATION_SQL, odd_dir))


def test_lookup_is_broadcast_only_within_row_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            lookups.materialize_lookup(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


@pytest.mark.parametrize("keep", [True, False])
def test_game_filter_falls_back_to_equivalent_join(spark, odd_dir, keep):
    daily_df = read_player_daily(spark, odd_dir)
    games_df = daily_df.filter("game_id < '3'").select("game_id").distinct()
    filtered_df, joined_df = (
        daily_df.transform(lookups.of_games(games_df, keep, limit)) for limit in (10, 1)
    )
    assert "Join" not in get_executed_plan(filtered_df) and "Join" in get_executed_plan(
        joined_df
    )
    assert_same_rows(joined_df, filtered_df)


@pytest.mark.parametrize(
    "operator",
    [
        entries.entries_by_login_count,
        churn.last_day_snapshot,
        churn.final_day_rows,
        audits.with_verdicts,
    ],
)
def test_raw_row_joins_salt_skewed_player_day(
    spark, settings, monkeypatch, odd_dir, operator
):
    settings(PLAIN_SHUFFLE_JOIN_CONF)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    daily_df = read_player_daily(spark, odd_dir)
    hot_key_row = {
        **daily_df.filter("login_count_d7 = 1").first().asDict(),
        "player_id": 999,
    }
    duplicates_df = spark.range(0, 160_000, numPartitions=16).select(
        *(
            lit(hot_key_row[field.name]).cast(field.dataType)
            for field in daily_df.schema
        )
    )
    salted_df = operator(daily_df.union(duplicates_df))
    hot_key_df = salted_df.withColumn("task", spark_partition_id()).filter(
        "player_id = 999"
    )
    partition_sizes = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 160_000 and max(partition_sizes) < 80_000

    monkeypatch.setattr(skew, "MAX_SALTED_PLAYERS", 0)
    unsalted_df = operator(daily_df.union(duplicates_df))
    assert_same_rows(
        *(df.groupBy(*df.columns).count() for df in (salted_df, unsalted_df))
    )


def test_facts_are_broadcast_only_within_size_limit(
    spark, settings, monkeypatch, odd_dir
):
    settings(PLAIN_SHUFFLE_JOIN_CONF)
    daily_df = read_player_daily(spark, odd_dir)
    broadcast_join_df = audits.with_verdicts(daily_df)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    shuffle_join_df = audits.with_verdicts(daily_df)
    assert "hashpartitioning" not in get_executed_plan(broadcast_join_df)
    assert "Broadcast" not in get_executed_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_duplicate_memberships_are_numbered_across_partitions(spark):
    members_df = spark.range(1000).selectExpr(
        "'g' AS game_id",
        "1L AS player_id",
        "DATE '2026-01-01' AS cohort_day",
        "int(id >= 995) AS day_index",
    )
    # Materialize so Spark cannot constant-fold the literal keys and drop the join condition.
    members_df = materialize(members_df)
    history_df = inspection.player_histories(
        members_df, members_df.limit(2), copies_per_chunk=64
    )
    rows = (
        history_df.withColumn("task", spark_partition_id())
        .orderBy("position")
        .collect()
    )
    assert [(row.position, row.day_index) for row in rows] == [
        (n, n > 995) for n in range(1, 1001)
    ]
    assert (
        len({row.task for row in rows}) > 1
        or spark.sparkContext.defaultParallelism == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_executed_plan(first_day.retention_by_gap(spark, odd_dir))
    assert "EqualTo(mode,Normal)" in plan
    assert "struct<game_id:string,player_id:bigint,date:date,mode:string>" in plan


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        ("entries_by_login_count", {"player_daily": 2}),
        ("last_day_snapshot", {"player_daily": 2}),
        ("churn_overview", {"player_daily": 1}),
        ("fdr_segments", {"player_daily": 2, "mechanism_stats": 2}),
        ("daily_metrics", {"player_daily": 2, "mechanism_stats": 2}),
        ("mart_refresh", {"player_daily": 5, "mechanism_stats": 4, "cohort_base": 1}),
    ],
)
def test_jobs_stay_within_source_scan_limits(spark, plans, odd_dir, job, most_scans):
    discover_jobs()[job](spark, odd_dir).collect()
    scan_counts = {
        table: "".join(plans).count(f"{odd_dir}/{table}.parquet")
        for table in most_scans
    }
    assert all(
        0 < scan_counts[table] <= limit for table, limit in most_scans.items()
    ), scan_counts


def test_day1_retention_pushes_down_filters_and_rtp_study_prunes_columns(
    spark, plans, odd_dir
):
    discover_jobs()["period_day1_retention"](spark, odd_dir).collect()
    assert "In(day_index, [0,1])" in plans[-1]
    assert "LessThanOrEqual(cohort_day,2025-05-08)" in plans[-1]
    first_day.first_day_rtp_csv(spark, odd_dir)
    assert not any("daily_spin_cnt" in plan for plan in plans)


def test_catalog_table_bucketed_by_player_avoids_shuffle(spark, odd_dir):
    spark.sql("CREATE DATABASE by_player")
    writer = read_table(spark, odd_dir, MECHANISM_STATS).write.bucketBy(4, "player_id")
    writer.saveAsTable("by_player.mechanism_stats")
    actual_df = first_day.entries_by_gap(spark, "catalog:by_player")
    assert "hashpartitioning" not in get_executed_plan(actual_df)
    assert_same_rows(actual_df, first_day.entries_by_gap(spark, odd_dir))


def test_sample_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(quality.populated_retention_rows(spark, odd_dir))
    assert "row_number(), 10, Partial" in plan
