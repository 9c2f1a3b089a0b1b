"""Validate models using brute-force implementations, known synthetic effects and holdout metrics."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, datediff, isnull, lit, when

from reeltally.models import classifiers, clusters, effects, forecast
from reeltally.operators.lookups import game_end_dates
from reeltally.plans import models
from reeltally.plans.common_sql import exit_type_expr, with_source_ctes
from reeltally.plans.first_day_sql import LOGIN_OUTCOMES
from reeltally.plans.segments_sql import TOTALS
from reeltally.sources.inputs import read_player_daily
from reeltally.sources.schemas import MECHANISM_STATS, PLAYER_DAILY
from tests.comparison import assert_same_rows, to_records, run_duckdb_query
from tests.sample_tables import day, create_dataframe


def query_as_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_duckdb_query(with_source_ctes(query), data_dir).to_pandas()


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives


def perturb_recent_measures(daily_df, days_before_end: int):
    """Overwrite the measures in each game's last days with a constant, preserving players and dates."""
    is_recent = datediff("game_end", "date") < days_before_end
    perturbed_columns = {
        name: when(is_recent, lit(7)).otherwise(col(name))
        for name in ("spin_count", "rtp", "win_ratio", "avg_bet", "exit_balance")
    }
    return (
        daily_df.join(game_end_dates(daily_df), "game_id")
        .withColumns(perturbed_columns)
        .drop("game_end", "stay")
    )


def test_return_odds_minimize_regularized_loss(spark, odd_dir):
    entries_pdf = query_as_pandas(
        f"FROM ({LOGIN_OUTCOMES}) WHERE spins BETWEEN 1 AND 99999999 AND rtp BETWEEN 0 AND 9999",
        odd_dir,
    )
    fits_by_game = {
        row["game_id"]: row
        for row in to_records(models.next_day_return_odds(spark, odd_dir))
    }
    assert set(fits_by_game) == set(entries_pdf.game_id)
    for game_id, game_pdf in entries_pdf.groupby("game_id"):
        x = np.column_stack(
            [np.ones(len(game_pdf)), np.log2(game_pdf.spins / 100), game_pdf.rtp > 1]
        )
        beta = np.log([fits_by_game[game_id][name] for name in effects.ODDS_COLUMNS])
        gradient = x.T @ (1 / (1 + np.exp(-x @ beta)) - game_pdf.back.to_numpy()) + beta
        assert fits_by_game[game_id]["entries"] == len(game_pdf)
        assert np.abs(gradient).max() < 1e-7


def test_return_odds_converge_on_perfectly_separated_entries(spark):
    entries_df = spark.range(20_000).selectExpr(
        "'g' AS game_id",
        "if(id % 2 = 0, 99999999, 1) AS spins",
        "2D AS rtp",
        "int(id % 2 = 0) AS returned_next_day",
    )
    fit = effects.fit_return_odds(entries_df).first()
    x = np.array([[1, math.log2(999999.99), 1], [1, math.log2(0.01), 1]])
    beta = np.log([fit[name] for name in effects.ODDS_COLUMNS])
    assert (
        np.abs(10_000 * x.T @ (1 / (1 + np.exp(-x @ beta)) - [1, 0]) + beta).max()
        < 1e-6
    )


def brute_force_cut_points(totals_pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for game_id, players_pdf in totals_pdf.groupby("game_id"):
        spins = players_pdf.total_spins.to_numpy(dtype="int64")
        log_spins = np.log(spins)
        centroids = np.log([50, 300, 1250, 6000, 20000])
        for _ in range(20):
            assignments = np.abs(log_spins[:, None] - centroids).argmin(axis=1)
            for segment in np.unique(assignments):
                centroids[segment] = log_spins[assignments == segment].mean()
        for segment in np.unique(assignments):
            segment_spins = spins[assignments == segment]
            rows.append(
                (
                    game_id,
                    segment,
                    len(segment_spins),
                    segment_spins.min(),
                    segment_spins.max(),
                    np.exp(centroids[segment]),
                )
            )
    return rows


@pytest.mark.parametrize("folder", ["odd_dir", "given_dir"])
def test_spin_cut_points_match_reference_k_means(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals_pdf = query_as_pandas(
        f"FROM ({TOTALS}) WHERE total_spins BETWEEN 1 AND 99999999", data_dir
    )
    expected = brute_force_cut_points(totals_pdf)
    actual = sorted(map(tuple, models.spin_cut_points(spark, data_dir).collect()))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


def test_expected_play_days_match_reference_value_iteration(spark, odd_dir):
    player_days_pdf = query_as_pandas(
        f"""SELECT game_id, player_id, date, date < cutoff AS counts,
                   {exit_type_expr("min(win_ratio)")} AS kind
            FROM daily JOIN daily_ends USING (game_id)
            GROUP BY game_id, player_id, date, cutoff ORDER BY date""",
        odd_dir,
    )
    transitions_by_game = defaultdict(lambda: defaultdict(Counter))
    for (game_id, _), history_pdf in player_days_pdf.groupby(["game_id", "player_id"]):
        states = list(history_pdf.kind)
        for state, next_state, is_before_cutoff in zip(
            states, [*states[1:], None], history_pdf.counts
        ):
            if is_before_cutoff:
                transitions_by_game[game_id][state][next_state] += 1

    expected = {}
    for game_id, transitions in transitions_by_game.items():
        state_values = {}
        for _ in range(50):
            state_values = {
                state: sum(
                    n * (1 + state_values.get(next_state, 0))
                    for next_state, n in counts.items()
                    if next_state
                )
                / counts.total()
                for state, counts in transitions.items()
            }
        for state, counts in transitions.items():
            churn_rate = counts[None] / counts.total()
            expected[game_id, state] = pytest.approx(
                (counts.total(), churn_rate, state_values[state])
            )
    actual = models.expected_play_days(spark, odd_dir).collect()
    assert {tuple(row[:2]): tuple(row[2:]) for row in actual} == expected


def test_return_model_beats_base_rate_and_meets_spin_baseline_auc(spark, given_dir):
    examples_pdf = query_as_pandas(
        """SELECT game_id, player_id, date, game_end - date <= 14 AS held_out,
                  coalesce(max(spin_count), 0) AS spins,
                  ((game_id, player_id, date + 1) IN (FROM daily_days))::INT AS back
           FROM daily JOIN daily_ends USING (game_id) WHERE date < game_end
           GROUP BY game_id, player_id, date, game_end HAVING bool_or(login_count_d7 = 1)""",
        given_dir,
    )
    predictions_pdf = (
        models.next_day_return_model(spark, given_dir).toArrow().to_pandas()
    )
    eval_pdf = predictions_pdf.merge(
        examples_pdf[examples_pdf.held_out], validate="1:1"
    )
    assert len(eval_pdf) == len(predictions_pdf) == examples_pdf.held_out.sum() > 1000
    assert (eval_pdf.returned_next_day == eval_pdf.back).all()
    assert (
        compute_auc(eval_pdf.back, eval_pdf.probability)
        >= compute_auc(eval_pdf.back, eval_pdf.spins) - 0.02
    )
    base_rate = examples_pdf[~examples_pdf.held_out].back.mean()
    brier_score = ((eval_pdf.probability - eval_pdf.back) ** 2).mean()
    assert brier_score <= 0.96 * ((base_rate - eval_pdf.back) ** 2).mean()


def test_return_model_has_no_future_data_leakage(spark, odd_dir):
    daily_df = read_player_daily(spark, odd_dir)
    baseline_scores_df, perturbed_scores_df = (
        classifiers.predict_next_day_return(df).join(
            game_end_dates(daily_df), "game_id"
        )
        for df in (daily_df, perturb_recent_measures(daily_df, 5))
    )
    is_unperturbed = datediff("game_end", "date") >= 5
    assert_same_rows(
        perturbed_scores_df.where(is_unperturbed),
        baseline_scores_df.where(is_unperturbed),
        tolerance=1e-6,
    )
    assert baseline_scores_df.where(
        ~col("probability").between(0, 1) | isnull("probability")
    ).isEmpty()


def test_churn_model_beats_base_rate_and_meets_recency_baseline_auc(spark, given_dir):
    players_pdf = query_as_pandas(
        """SELECT game_id, player_id, game_end - 8 AS as_of,
                  min(game_end - 8 - date) FILTER (date <= game_end - 8) AS away,
                  (max(date) <= game_end - 8)::INT AS gone
           FROM daily JOIN daily_ends USING (game_id)
           GROUP BY game_id, player_id, game_end HAVING away < 28""",
        given_dir,
    )
    predictions_pdf = models.churn_risk_model(spark, given_dir).toArrow().to_pandas()
    eval_pdf = predictions_pdf.merge(players_pdf, validate="1:1")
    assert len(eval_pdf) == len(predictions_pdf) == len(players_pdf) > 1000
    assert (eval_pdf.churned == eval_pdf.gone).all()
    assert (
        compute_auc(eval_pdf.gone, eval_pdf.risk)
        >= compute_auc(eval_pdf.gone, eval_pdf.away) - 0.02
    )
    assert ((eval_pdf.risk - eval_pdf.gone) ** 2).mean() <= 0.9 * eval_pdf.gone.var(
        ddof=0
    )


def test_churn_model_has_no_future_data_leakage(spark, odd_dir):
    daily_df = read_player_daily(spark, odd_dir)
    is_future = datediff("game_end", "date") < 8
    masked_player_id = when(is_future, lit(999)).otherwise(col("player_id"))
    all_churned_df = (
        daily_df.join(game_end_dates(daily_df), "game_id")
        .withColumn("player_id", masked_player_id)
        .drop("game_end")
    )
    baseline_scores_df, perturbed_scores_df = (
        classifiers.predict_churn_risk(df).drop("churned")
        for df in (daily_df, all_churned_df)
    )
    assert_same_rows(perturbed_scores_df, baseline_scores_df, tolerance=1e-6)


def test_return_model_handles_empty_training_set(spark):
    rows = [
        {"game_id": "g", "player_id": 1, "date": day(n), "login_count_d7": 1}
        for n in (1, 9)
    ]
    predictions_df = classifiers.predict_next_day_return(
        create_dataframe(spark, PLAYER_DAILY, rows)
    )
    assert [tuple(row) for row in predictions_df.collect()] == [
        ("g", 1, day(1), 0, 0.5)
    ]


def test_clusters_have_lower_inertia_than_spin_segments(spark, given_dir):
    players_pdf = models.player_clusters(spark, given_dir).toArrow().to_pandas()
    log_features = np.log1p(players_pdf[list(clusters.MEASURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(players_pdf.segment).mean()
    assignments = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_bet.is_monotonic_increasing
    )
    assert (assignments == players_pdf.segment).mean() >= 0.95
    spin_segments = np.searchsorted([100, 500, 2000, 10000], players_pdf.total_spins)
    assert compute_inertia(players_pdf.segment) <= 0.8 * compute_inertia(spin_segments)


@pytest.mark.parametrize(
    "spins, segments", [([5, 5, None], [1, 1, 0]), ([5, 5], [0, 0])]
)
def test_identical_players_share_cluster_in_small_dataset(spark, spins, segments):
    rows = [
        {
            "game_id": "g",
            "player_id": i,
            "date": day(1),
            "daily_spin_cnt": n,
            "daily_total_bet": n,
        }
        for i, n in enumerate(spins)
    ]
    clustered_df = clusters.cluster_players(
        create_dataframe(spark, MECHANISM_STATS, rows)
    ).orderBy("player_id")
    assert [row.segment for row in clustered_df.collect()] == segments


def test_forecast_beats_seasonal_naive_baseline(spark, given_dir):
    dau_pdf = query_as_pandas(
        "SELECT game_id, date, count(*) AS n FROM daily_days GROUP BY ALL", given_dir
    )
    observed_dau = {(row.game_id, row.date): row.n for row in dau_pdf.itertuples()}
    span_days = dau_pdf.groupby("game_id").date.agg(
        lambda dates: (dates.max() - dates.min()).days
    )
    forecast_rows = models.dau_forecast(spark, given_dir).collect()
    one_week = day(8) - day(1)
    assert len(forecast_rows) == 7 * (span_days >= 34).sum()
    assert all(
        row.actual == observed_dau.get((row.game_id, row.date), 0)
        for row in forecast_rows
    )
    naive_error = sum(
        abs(row.actual - observed_dau.get((row.game_id, row.date - one_week), 0))
        for row in forecast_rows
    )
    assert sum(abs(row.actual - row.forecast) for row in forecast_rows) < naive_error


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark):
    def get_player_count(day_number: int) -> int:
        if day_number == 30:
            return 0
        return 1 if day_number > 42 else 20 + 10 * (day_number % 7 == 0)

    rows = [
        {"game_id": "g", "player_id": player_id, "date": day(day_number)}
        for day_number in range(1, 50)
        for player_id in range(get_player_count(day_number))
    ]
    forecast_rows = (
        forecast.forecast_dau(create_dataframe(spark, PLAYER_DAILY, rows))
        .orderBy("date")
        .collect()
    )
    assert [row.actual for row in forecast_rows] == [1] * 7
    assert [row.forecast for row in forecast_rows] == pytest.approx(
        [20] * 6 + [30], rel=0.03
    )


@pytest.mark.parametrize("size", [6, 8, 800])
def test_forecast_with_inactive_weekdays_is_scale_invariant(spark, size):
    rows = [
        {"game_id": "g", "player_id": player_id, "date": day(day_number)}
        for day_number in range(1, 50)
        for player_id in range(size)
        if day_number % 7 not in (2, 3) and day_number != 20
    ]
    forecast_rows = (
        forecast.forecast_dau(create_dataframe(spark, PLAYER_DAILY, rows))
        .orderBy("date")
        .collect()
    )
    assert [row.forecast / size for row in forecast_rows] == pytest.approx(
        [1, 0, 0, 1, 1, 1, 1], abs=0.01
    )


def test_last_win_ratio_preserves_precision_at_busted_threshold(spark):
    rows = [
        {
            "game_id": "g",
            "player_id": day_number,
            "date": day(day_number - lag_days),
            "win_ratio": ratio,
        }
        for day_number in range(13, 49)
        for lag_days, ratio in ((0, 0.1), (1, 1.5))
    ]
    scoring_df = classifiers.build_churn_examples(
        create_dataframe(spark, PLAYER_DAILY, rows)
    ).where("is_scored")
    assert [
        row.last_win_ratio for row in scoring_df.where("player_id <= 40").collect()
    ] == [0.1] * 28


def test_adjusted_rtp_estimate_recovers_true_effect_under_confounding(spark):
    rng = random.Random(3)
    true_effect = 0.02
    rows = []
    for player_id in range(30_000):
        is_engaged = rng.random() < 0.5
        rtp = rng.uniform(0, 1) + 0.6 * is_engaged
        entry = {
            "game_id": "g",
            "player_id": player_id,
            "date": day(1),
            "login_count_d7": 1,
        }
        avg_bet = float(2 ** rng.randrange(12))
        rows.append(
            {
                **entry,
                "spin_count": 900 if is_engaged else 30,
                "rtp": rtp,
                "avg_bet": avg_bet,
            }
        )
        if rng.random() < 0.1 + 0.4 * is_engaged + true_effect * rtp / effects.RTP_STEP:
            rows.append({**entry, "date": day(2), "login_count_d7": 2})
    estimates_df = effects.estimate_rtp_effect(
        classifiers.build_entry_examples(create_dataframe(spark, PLAYER_DAILY, rows))
    )
    pooled_row, game_row = estimates_df.orderBy("game_id").collect()
    assert pooled_row.game_id is None and pooled_row[1:] == pytest.approx(game_row[1:])
    assert (
        game_row.ci_low < true_effect < game_row.ci_high < 0.025
        and game_row.raw_effect > 0.04
    )


@pytest.mark.parametrize(
    "job", [models.rtp_effect_on_return, models.player_clusters, models.dau_forecast]
)
def test_edge_case_rows_yield_finite_estimates(spark, odd_dir, job):
    values = [value for row in job(spark, odd_dir).collect() for value in row]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )
