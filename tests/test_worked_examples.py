"""Test jobs end to end on one small game dataset against hand-calculated results."""

from datetime import UTC, datetime, time

import pytest

from reeltally.plans.catalog import discover_jobs
from tests import sample_tables
from tests.sample_tables import day

JOBS = discover_jobs()

# Bets total 1000. Player 4 has no spins and is therefore excluded from all segments.
# Columns: player, day, domain, spins, bet, RTP, ingestion delay in days.
PLAY_ROWS = [
    (1, 1, "a", 50, 100.0, 0.5, 1),
    (1, 2, "a", 100, 100.0, 1.0, 1),
    (2, 1, "b", 20, 50.0, 2.0, 4),
    (2, 12, "a", 10, 0.0, None, 1),
    (3, 2, "a", 600, 745.0, 1.0, 1),
    (3, 3, "b", 0, 0.0, None, 1),
    (4, 2, "b", 0, 5.0, 0.0, 1),
    (7, 2, "a", 5, 0.0, None, 1),
]
# The last day is 12, so the cutoff is day 5 and players 1 and 5 have churned.
# Columns: player, day, domain, spins, average bet, RTP, login count.
PLAYER_DAILY_ROWS = [
    (1, 1, "a", 50, 2.0, 0.5, 1),
    (1, 2, "a", 90, 1.0, 2.0, 2),
    (2, 1, "b", 20, 1.0, 0.0, 1),
    (2, 12, "b", 10, 1.0, None, 2),
    (5, 2, "a", 0, None, None, 1),
    (6, 2, "a", 7, None, None, 1),
    (6, 7, "a", 7, None, None, 2),
]
# (player, day) pairs for a second game.
OTHER_GAME_PLAYER_DAYS = [(1, 3), (5, 1), (5, 4)]
# (player, day index) pairs by cohort day. Players 8 and 9 have no matching activity rows.
COHORT_MEMBERS = {
    1: [(1, 0), (1, 0), (1, 1), (2, 0), (8, 0)],
    2: [(1, 0), (1, 1), (5, 0), (6, 0), (6, 5), (9, 1)],
    3: [(9, 2)],
}
# Columns: player, day, reported D1 and D7 retention flags.
RETENTION_FLAG_ROWS = [(1, 1, 1, None), (2, 1, 1, 0), (2, 12, None, None)]

# Expected rows per job for the first game, excluding the game_id column.
EXPECTED = {
    "new_player_day1_retention": [
        (day(1), 2, 1, 50, 41.6, 5),
        (day(2), 3, 1, 33.3, 41.6, 5),
    ],
    "cohort_day1_retention": [(day(1), 3, 1, 33.3, 50, 6), (day(2), 3, 2, 66.7, 50, 6)],
    "active_day1_retention": [
        ("cohort", day(1), 2, 1, 50, 12.5, 7),
        ("cohort", day(2), 3, 0, 0, 12.5, 7),
        ("cohort", day(7), 1, 0, 0, 12.5, 7),
        ("cohort", day(12), 1, 0, 0, 12.5, 7),
        ("wide", day(1), 2, 1, 50, 18.8, 8),
        ("wide", day(2), 4, 1, 25, 18.8, 8),
        ("wide", day(3), 1, 0, 0, 18.8, 8),
        ("wide", day(12), 1, 0, 0, 18.8, 8),
    ],
    "compare_retention": [
        (day(1), 2, 1, 50, 3, 1, 33.3, 1.5),
        (day(2), 3, 1, 33.3, 3, 2, 66.7, 1),
    ],
    "compare_retention_summary": [(2, 5, 6, 41.6, 50, 41.6, 50, 1.25)],
    "compare_dau": [
        (day(1), 2, 1, 50, 2, 1, 50, 0, 1, 0),
        (day(2), 4, 1, 25, 3, 0, 0, -1, 0.75, -33.3),
        (day(3), 1, 0, 0, 0, 0, None, -1, 0, None),
        (day(7), 0, 0, None, 1, 0, 0, 1, None, 100),
        (day(12), 1, 0, 0, 1, 0, 0, 0, 1, 0),
    ],
    "login_count_audit": [(2, 1, 1), (2, 2, 1)],
    "retention_flag_audit": [
        (1, None, None, 1),
        (1, 1, 0, 1),
        (1, 1, 1, 1),
        (7, None, None, 1),
        (7, None, 0, 1),
        (7, 0, 0, 1),
    ],
    "cohort_base_audit": [
        (day(1), 3, 1, 1, 1),
        (day(2), 4, 0, 2, 0),
        (day(3), 0, 0, 1, 0),
        (day(7), 0, 1, 0, 0),
        (day(12), 0, 1, 0, 0),
    ],
    "player_day_reconciliation": [
        (day(1), "equal_spins", 2, 70, 70),
        (day(2), "daily_only", 1, 0, 7),
        (day(2), "daily_only_no_spins", 1, 0, 0),
        (day(2), "different_spins", 1, 100, 90),
        (day(2), "wide_only", 3, 605, 0),
        (day(3), "wide_only", 1, 0, 0),
        (day(7), "daily_only", 1, 0, 7),
        (day(12), "equal_spins", 1, 10, 10),
    ],
    "segment_crosstab": [
        ("bet_pct", "1天", 0, 0, 0, 0, 0, 0),
        ("bet_pct", "2-3天", 5, 20, 74.5, 0, 0, 99.5),
        ("bet_pct", "All", 5, 20, 74.5, 0, 0, 99.5),
        ("bet_per_player", "1天", 0, None, None, None, None, None),
        ("bet_per_player", "2-3天", 50, 200, 745, None, None, None),
        ("player_pct", "1天", 20, 0, 0, 0, 0, 20),
        ("player_pct", "2-3天", 20, 20, 20, 0, 0, 60),
        ("player_pct", "All", 40, 20, 20, 0, 0, 80),
        ("players", "1天", 1, 0, 0, 0, 0, 1),
        ("players", "2-3天", 1, 1, 1, 0, 0, 3),
        ("players", "All", 2, 1, 1, 0, 0, 4),
    ],
    "key_segments": [
        ("2-3天", "1-100", 1, 1, 20, 5),
        ("2-3天", "101-500", 2, 1, 20, 20),
        ("2-3天", "501-2000", 3, 1, 20, 74.5),
    ],
    "segment_churn": [
        ("2-3天", "1-100", 1, 0, 0, 50, 0),
        ("2-3天", "101-500", 1, 1, 1, 200, 200),
    ],
    "bet_concentration": [
        *((pct, 1, 745, 745, 0.745) for pct in (1, 5, 10)),
        (50, 2, 945, 200, 0.945),
    ],
    "weighted_rtp_rollup": [
        ("domain", "a", 2, 945, 895, 895 / 945, 2.5 / 3),
        ("domain", "b", 2, 55, 100, 100 / 55, 1),
        ("game", None, 4, 1000, 995, 0.995, 0.9),
        ("game_domain", "a", 2, 945, 895, 895 / 945, 2.5 / 3),
        ("game_domain", "b", 2, 55, 100, 100 / 55, 1),
        ("total", None, 4, 1000, 995, 0.995, 0.9),
    ],
    "late_row_restatement": [(day(1), 1, 4, 1, 2, 50, 70)],
    "churn_migration": [("g", "h", 2, 1, 2, 1)],
    "player_survival": [
        (0, 4, 1, 0, 0.75),
        (1, 3, 1, 0, 0.5),
        (5, 2, 0, 1, 0.5),
        (11, 1, 0, 1, 0.5),
    ],
    "new_player_cohort_matrix": [
        (day(1), 0, 2, 2, 2, 1, 1),
        (day(1), 1, 2, 1, 2, 0.5, 1),
        *((day(1), day_index, 2, 0, 1, 0, 0.5) for day_index in range(2, 11)),
        (day(1), 11, 2, 1, 1, 0.5, 0.5),
        (day(2), 0, 2, 2, 2, 1, 1),
        *((day(2), day_index, 2, 0, 1, 0, 0.5) for day_index in range(1, 5)),
        (day(2), 5, 2, 1, 1, 0.5, 0.5),
        *((day(2), day_index, 2, 0, 0, 0, 0) for day_index in range(6, 11)),
    ],
    "fdr_by_domain": [
        ("a", 3, 1, 33.33, 6.15, 79.23, 25),
        ("b", 1, 0, 0, 0, 79.35, 25),
    ],
    "daily_player_flows": [
        (day(1), 2, 0, 2, 0, 0),
        (day(2), 4, 0, 2, 0, 0),
        *((day(day_number), 4, 0, 0, 0, 0) for day_number in range(3, 9)),
        (day(9), 3, 1, 0, 0, 1),
        (day(10), 1, 3, 0, 0, 2),
        (day(11), 1, 3, 0, 0, 0),
        (day(12), 2, 2, 0, 1, 0),
    ],
    "cohort_lifetime_value": [
        (day(1), 0, 2, 120, 70, 35),
        *((day(1), day_index, 2, 210, -20, -10) for day_index in range(1, 12)),
        *((day(2), day_index, 2, 0, 0, 0) for day_index in range(11)),
    ],
}


def row(
    player_id: int, day_number: int, column_names: str = "", *values, game: str = "g"
) -> dict:
    keys = {
        "game_id": game,
        "player_id": player_id,
        "date": day(day_number),
        "cohort_day": day(day_number),
    }
    return {**keys, "mode": "Normal", **dict(zip(column_names.split(), values))}


def write_example_tables(data_dir) -> str:
    column_names = "domain daily_spin_cnt daily_total_bet daily_rtp loaded_at"
    wide_rows = [
        row(
            player_id,
            day_number,
            column_names,
            *values,
            datetime.combine(day(day_number + delay_days), time(), UTC),
        )
        for player_id, day_number, *values, delay_days in PLAY_ROWS
    ]
    daily_rows = [
        row(*record[:2], "domain spin_count avg_bet rtp login_count_d7", *record[2:])
        for record in PLAYER_DAILY_ROWS
    ]
    return sample_tables.write(
        data_dir,
        {
            "mechanism_stats": [
                *wide_rows,
                {**wide_rows[0], "player_id": 5, "mode": "Demo"},
            ],
            "player_daily": daily_rows
            + [row(*record, game="h") for record in OTHER_GAME_PLAYER_DAYS],
            "cohort_base": [
                row(player_id, day_number, "day_index", day_index)
                for day_number, members in COHORT_MEMBERS.items()
                for player_id, day_index in members
            ],
            "retention_flags": [
                row(*record[:2], "d1 d7", *record[2:]) for record in RETENTION_FLAG_ROWS
            ],
        },
    )


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_example_tables(tmp_path_factory.mktemp("example"))


def assert_first_game_rows(result_df, expected: list[tuple]) -> None:
    if "game_id" in result_df.columns:
        result_df = result_df.filter("game_id IS DISTINCT FROM 'h'").drop("game_id")
    actual = [
        tuple(record) for record in result_df.orderBy(*result_df.columns).collect()
    ]
    assert actual == [pytest.approx(record) for record in expected]


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_result(spark, example_dir, job):
    assert_first_game_rows(JOBS[job](spark, example_dir), EXPECTED[job])


def test_period_retention_aggregates_within_period_but_uses_adjacent_days(
    spark, example_dir
):
    # Player 1 was active the day before, so is not new. Player 3's next-day return still counts.
    result_df = JOBS["period_day1_retention"](
        spark, example_dir, day(2), day(2), game_id="g"
    )
    expected = [
        ("cohort", day(2), 3, 2, 66.7, 3, 66.7),
        ("wide", day(2), 3, 1, 33.3, 3, 33.3),
    ]
    assert_first_game_rows(result_df, expected)


def test_missing_day_triggers_alert_once_baseline_exists(spark, tmp_path):
    # Player counts alternate between 10 and 12: the median is 11 and each absolute deviation is 1.
    player_counts = {
        day_number: 10 + 2 * (day_number % 2)
        for day_number in range(1, 17)
        if day_number != 15
    }
    rows = [
        row(player_id, day_number)
        for day_number, count in player_counts.items()
        for player_id in range(count)
    ]
    alerts_df = JOBS["daily_metric_alerts"](
        spark, sample_tables.write(tmp_path, {"player_daily": rows})
    )
    expected = [
        (day(14), 10, None, None, "unknown"),
        (day(15), 0, 11, 1, "low"),
        (day(16), 10, 10, 2, "ok"),
    ]
    recent_alerts_df = alerts_df.filter(
        f"metric = 'player_count' AND date >= '{day(14)}'"
    )
    assert_first_game_rows(recent_alerts_df.drop("metric"), expected)


@pytest.mark.parametrize(
    "job",
    [
        "segment_cross",
        "key_segments",
        "spin_cut_points",
        "first_day_spin_csv",
        "fdr_segments",
    ],
)
def test_player_with_spin_count_overflow_is_excluded_from_bins(
    spark, tmp_path_factory, job
):
    def run_job_with_spins(spin_count: int):
        play_rows = [
            row(i, i, "daily_spin_cnt daily_total_bet", 5, 1.0) for i in (1, 2)
        ]
        play_rows += [row(99, 1, "daily_spin_cnt daily_total_bet", spin_count, 1.0)] * 2
        data_dir = sample_tables.write(
            tmp_path_factory.mktemp("spins"), {"mechanism_stats": play_rows}
        )
        return JOBS[job](spark, data_dir).collect()

    assert run_job_with_spins(5 * 10**18) == run_job_with_spins(0) != []
