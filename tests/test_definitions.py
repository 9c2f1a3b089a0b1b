"""Unit tests for error-prone metric definitions, using a small hand-verifiable dataset."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from reeltally.functions.bins import RTP_BINS, SPIN_BINS, Bins, exit_type
from reeltally.functions.numbers import percent, round_half_even, round_half_up
from reeltally.operators import (
    activity,
    churn,
    cohorts,
    entries,
    first_day,
    returns,
    segments,
)
from reeltally.operators.calendars import get_active_days
from reeltally.sources.schemas import PLAYER_DAILY
from tests.sample_tables import day, create_dataframe

# One game that ends on day 20, so its churn cutoff is day 13.
FIELDS = (
    "player_id",
    "day",
    "spin_count",
    "rtp",
    "avg_bet",
    "win_ratio",
    "login_count_d7",
)
ROWS = [
    (1, 1, 100, 0.5, 1.0, 0.5, 1),  # spin count and RTP are both on bin edges
    (1, 2, 101, 0.8, 1.0, 0.1, 2),  # win ratio 0.1 is heavy_loss, not busted
    (2, 1, 500, 1.0, 2.0, 1.0, 1),  # 1.0 does not count as a loss
    (2, 7, 1, 0.0, 2.0, 0.75, 2),  # a 6-day gap does not count as an entry
    (2, 14, 2000, 1.25, 2.0, 2.0, 1),  # a 7-day gap counts as an entry
    (3, 1, 0, 0.0, 1.0, 0.0, 1),  # outside all spin bins
    (4, 13, 10001, 1.5, 1.0, 1.5, 1),  # last active on the cutoff date
    (5, 12, 50, 0.9, 1.0, None, 1),  # null win ratio, so the exit type is unknown
    (6, 19, 600, 0.95, 1.0, 1.0, 1),  # returns on the last date
    (6, 20, 10, 1.1, 1.0, 1.25, 2),
    (7, 20, 20, 0.25, 1.0, 0.25, 1),  # entry with a censored next-day outcome
]


@pytest.fixture(scope="module")
def daily(spark):
    rows = [dict(zip(FIELDS, row)) for row in ROWS]
    for row in rows:
        balance = None if row["win_ratio"] is None else 100 * row["win_ratio"]
        row.update(game_id="g", date=day(row.pop("day")), exit_balance=balance)
    return create_dataframe(spark, PLAYER_DAILY, rows)


@pytest.fixture(scope="module")
def play(daily):
    return activity.daily_to_play_schema(daily)


def table(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def evaluate_expression(spark, expression, values):
    column = explode(array(*(lit(value).cast("double") for value in values)))
    return [
        row[0]
        for row in spark.range(1).select(column.alias("x")).select(expression).collect()
    ]


def test_bins_are_right_inclusive(spark):
    values = [0, 1, 100, 100.5, 99999999, 1e8, None, float("nan")]
    assert evaluate_expression(spark, SPIN_BINS.order("x"), values) == [
        None,
        0,
        0,
        1,
        4,
        None,
        None,
        None,
    ]
    labels = evaluate_expression(
        spark, RTP_BINS.label(RTP_BINS.order("x")), [-0.001, 0, 0.5, 1, 1.01]
    )
    assert labels == [None, "<50%", "<50%", "95-100%", "100-110%"]


@pytest.mark.parametrize(
    "edges, labels", [((0, 1), ("a", "b")), ((0, 2, 2), ("a", "b"))]
)
def test_invalid_bins_raise_value_error(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, labels)


def test_exit_type_ranges_are_left_inclusive(spark):
    labels = evaluate_expression(spark, exit_type("x"), [-1, 0.1, 0.5, 1, None])
    assert labels == ["busted", "heavy_loss", "light_loss", "profit", "unknown"]


def test_tie_rounding_ignores_floating_point_error(spark):
    ties = [0.125, 0.135, 0.12500000000000003, 0.12499999999999999, -0.125, -0.001]
    assert evaluate_expression(spark, round_half_even("x", 2), ties) == [
        0.12,
        0.14,
        0.12,
        0.12,
        -0.12,
        0,
    ]
    assert evaluate_expression(spark, round_half_up("x", 2), ties) == [
        0.13,
        0.14,
        0.13,
        0.13,
        -0.13,
        0,
    ]
    assert evaluate_expression(spark, percent(lit(1), "x", 1), [16, 0]) == [6.2, None]


def test_rounding_preserves_extreme_values(spark):
    values = [1e305, -1e305, float("inf"), None]
    assert evaluate_expression(spark, round_half_even("x", 4), values) == values


def test_player_last_seen_on_cutoff_date_is_active(daily):
    overview_df = churn.churn_overview(churn.churn_status(daily)).drop("game_id")
    assert table(overview_df, "*") == [(7, 3, 4, 3 / 7, day(13))]


def test_inactivity_threshold_is_configurable(daily):
    churned_df = churn.churn_status(daily, inactive_days=3).filter("is_churned")
    assert table(churned_df, "player_id") == [(1,), (2,), (3,), (4,), (5,)]


def test_inactivity_threshold_comparison_matches_churn_status(daily):
    comparison_df = churn.compare_inactivity_thresholds(
        daily, waits=(3, 7), follow_up=2
    )
    counts = table(
        comparison_df, "inactive_days", "churned_players", "judged", "came_back"
    )
    assert counts == [(3, 5, 7, 1), (7, 3, 2, 0)]


def test_exit_types_include_reactivated_players_unless_filtered(daily):
    summary_df = churn.exit_summary(daily)
    assert table(churn.exit_types(summary_df), "exit_type", "player_count", "pct") == [
        ("busted", 1, 25.0),
        ("heavy_loss", 1, 25.0),
        ("light_loss", 1, 25.0),
        ("profit", 0, 0.0),
    ]
    churned_only_df = churn.exit_types(summary_df.filter("NOT came_back")).filter(
        "player_count > 0"
    )
    assert table(churned_only_df, "exit_type", "pct") == [
        ("busted", 33.33),
        ("heavy_loss", 33.33),
    ]


def test_last_days_trend(daily):
    trend_df = churn.last_days_trend(churn.exit_summary(daily)).drop("game_id")
    assert table(trend_df, "*") == [
        (1, 4, 0.2833, 28.33, 75.0),
        (2, 2, 0.75, 75.0, 50.0),
    ]


def test_duplicate_rows_share_rank_and_skip_next_rank(daily):
    with_duplicates_df = daily.union(daily.filter(col("date") == day(7)))
    trend_df = churn.last_days_trend(churn.exit_summary(with_duplicates_df))
    assert table(trend_df, "day_rank", "n_players") == [(1, 5), (2, 1), (3, 1)]


def test_entries_by_gap_match_entries_by_login_count(daily, play):
    columns = ("player_id", "date", "returned_next_day")
    gap_entries_df = entries.censor_last_date_outcomes(entries.wide_entries(play), play)
    assert table(gap_entries_df, *columns) == table(
        entries.entries_by_login_count(daily), *columns
    )


def test_first_day_overview_excludes_last_date(daily):
    overview_df = first_day.overview(entries.cohort_source_outcomes(daily)).drop(
        "game_id"
    )
    assert table(overview_df, "*") == [
        (7, 2, 5, 28.57, 350.0, 2510.2, 350.0, 500.0, 0.725, 0.93)
    ]


def test_retention_studies_count_last_date_entries_as_not_returned(play):
    retention_df = returns.retention_by_player_type(
        entries.entries_by_gap(get_active_days(play))
    )
    counts = table(retention_df, "player_type", "entries", "retained")
    assert counts == [("new", 7, 2), ("returning", 1, 0)]


def test_retention_by_spin_bin(daily):
    spin_bins_df = first_day.segments(entries.cohort_source_outcomes(daily)).filter(
        "seg_type = 'spin'"
    )
    assert table(
        spin_bins_df, "seg_order", "seg_label", "retained", "not_retained"
    ) == [
        (0, "1-100", 1, 1),
        (1, "101-500", 0, 1),
        (2, "501-2000", 1, 1),
        (4, "10000+", 0, 1),
    ]


def test_cohort_includes_all_players_active_on_cohort_day(daily):
    first_cohort_df = cohorts.cohort_matrix(cohorts.derive_memberships(daily)).filter(
        col("cohort_day") == day(1)
    )
    assert table(first_cohort_df, "day_index", "cohort_size") == [
        (0, 3),
        (1, 1),
        (6, 1),
        (13, 1),
    ]


def test_retention_curve_includes_empty_cells_and_excludes_immature_cohorts(daily):
    curve_df = cohorts.compute_retention_curve(
        cohorts.cohort_matrix(cohorts.derive_memberships(daily)), horizon=2
    )
    points = table(curve_df, "day_index", "cohorts", "members", "returned")
    assert points == [(0, 8, 11, 11), (1, 7, 9, 2), (2, 6, 8, 0)]


def test_totals_include_unbinned_players(play):
    crosstab_df = segments.segment_cross(segments.player_totals(play))
    assert table(crosstab_df.agg(count("*"), F.sum("player_count")), "*") == [(5, 6)]
    lowest_segment_df = crosstab_df.filter("day_seg = '1天' AND spin_seg = '1-100'")
    assert table(lowest_segment_df, "player_count", "player_pct") == [(2, 28.57)]


def test_seven_day_gap_starts_new_spell(play):
    spells_df = entries.summarize_spells(
        entries.merge_spells(entries.to_single_day_spells(play))
    )
    assert table(
        spells_df.filter("player_id = 2").drop("game_id", "player_id"), "*"
    ) == [
        (day(1), day(7), 2, 501),
        (day(14), day(14), 1, 2000),
    ]
