"""Tests for the error bounds of approximate aggregations and for table profiling."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from reeltally.operators import activity, inspection, sketches
from reeltally.plans import churn, cohorts, quality
from reeltally.plans.activity import approx_active_players
from reeltally.plans.churn_sql import FINAL_BALANCES_SQL
from reeltally.plans.cohorts_sql import EXACT_LONG_MATRIX_SQL
from reeltally.sources.inputs import read_normal_play
from tests.comparison import to_records, run_duckdb_query


def assert_close_counts(count_pairs: list[tuple[int, int]]) -> None:
    errors = [(abs(estimate - exact), exact) for estimate, exact in count_pairs]
    assert (
        sum(error <= max(0.05 * exact, 2) for error, exact in errors)
        >= 0.99 * len(errors)
        > 0
    )
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)


def assert_close_windows(estimates_df, play_df) -> None:
    exact_rows = (
        activity.count_rolling_active_players(play_df).filter("dau > 0").collect()
    )
    estimates_by_key = {(row.game_id, row.date): row for row in estimates_df.collect()}
    assert len(estimates_by_key) == len(exact_rows)
    count_pairs = [
        (estimates_by_key[row.game_id, row.date][metric], row[metric])
        for row in exact_rows
        for metric in activity.ACTIVE_WINDOWS
    ]
    assert_close_counts(count_pairs)


def test_active_players_from_stored_sketches(spark, odd_dir):
    assert_close_windows(
        approx_active_players(spark, odd_dir), read_normal_play(spark, odd_dir)
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    play_df = spark.range(600_000).selectExpr(
        "'g' AS game_id",
        "pmod(xxhash64(id), 200000) AS player_id",
        "date_add(DATE '2026-01-01', int(id % 40)) AS date",
        "if(id % 3 = 0, NULL, 'AA') AS domain",
    )
    sketches_df = sketches.player_sketches(play_df)
    assert (
        sketches_df.agg(F.max(length("players"))).first()[0]
        < 2**sketches.HLL_PRECISION + 100
    )
    assert_close_windows(sketches.estimate_active_players(sketches_df), play_df)


@pytest.mark.parametrize("folder", ["odd_dir", "given_dir"])
def test_approximate_cohort_matrix(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sizes = {
        tuple(row.values())[:3]: row["cohort_size"]
        for row in to_records(run_duckdb_query(EXACT_LONG_MATRIX_SQL, data_dir))
    }
    approx_cells = {
        tuple(row[:3]): row
        for row in cohorts.approx_cohort_matrix(spark, data_dir).collect()
    }
    assert approx_cells.keys() == exact_sizes.keys()
    assert_close_counts(
        [(cell.cohort_size, exact_sizes[key]) for key, cell in approx_cells.items()]
    )
    for (game_id, cohort_day, _), cell in approx_cells.items():
        assert (
            cell.retention_rate
            == cell.cohort_size / approx_cells[game_id, cohort_day, 0].cohort_size
        )


@pytest.mark.parametrize("folder", ["odd_dir", "given_dir"])
def test_approximate_balance_percentiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values_by_group = {
        tuple(row.values())[:3]: row["sorted_values"]
        for row in to_records(run_duckdb_query(FINAL_BALANCES_SQL, data_dir))
    }
    rows = churn.approx_balance_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(values_by_group)
    for row in rows:
        values = values_by_group[tuple(row[:3])]
        quantile = row.pct / 100
        assert row.n == len(values) and values[0] <= row.estimate <= values[-1]
        assert bisect_left(values, row.estimate) <= (quantile + 0.005) * row.n + 1
        assert bisect_right(values, row.estimate) >= (quantile - 0.005) * row.n - 1


def test_profile_samples_single_row_and_handles_empty_table(spark):
    df = spark.createDataFrame(
        [(1, "one"), (2, "two"), (3, None)], "n long, `odd.name` string"
    )
    profile_df = inspection.profile_tables({"full": df, "empty": df.limit(0)})
    profile_rows = sorted(
        map(tuple, profile_df.collect()), key=lambda row: (row[0], row[2])
    )
    assert profile_rows[:2] == [
        ("empty", "n", 1, "bigint", None),
        ("empty", "odd.name", 2, "string", None),
    ]
    assert tuple(row[4] for row in profile_rows[2:]) in {
        ("1", "one"),
        ("2", "two"),
        ("3", None),
    }


def test_profile_covers_all_source_columns(spark, odd_dir):
    column_counts = (
        quality.profile_tables(spark, odd_dir).groupBy("table_name").count().collect()
    )
    assert dict(column_counts) == {
        "mechanism_stats": 10,
        "player_daily": 15,
        "cohort_base": 4,
        "retention_flags": 5,
    }
