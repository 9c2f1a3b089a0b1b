"""Compare each job with its DuckDB reference SQL on realistic, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow
import pytest

from reeltally.operators import churn, quantiles
from reeltally.plans.catalog import discover_jobs
from reeltally.sources.inputs import OneGame
from tests.comparison import assert_same_rows, run_duckdb_query

JOBS = discover_jobs()
MODELS_MODULE = "reeltally.plans.models"
# These have no SQL equivalent, so other tests check them against error bounds or hand-computed values.
WITHOUT_SQL = {
    name for name, job in JOBS.items() if job.__module__ == MODELS_MODULE
} | {
    "approx_active_players",
    "approx_balance_quantiles",
    "approx_cohort_matrix",
    "profile_tables",
}


def get_reference_sql(job_name: str) -> str:
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"),
        f"{job_name.upper()}_SQL",
    )


@pytest.fixture(scope="module", params=["given_dir", "odd_dir", "empty_dir"])
def outcomes(request, spark):
    """Yield the data directory and a job result getter. Jobs run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    futures = {}

    def run_job(name: str) -> pyarrow.Table:
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:

        def get_result(name: str) -> pyarrow.Table:
            if not futures:
                selected_jobs = {
                    item.callspec.params["name"]
                    for item in request.session.items
                    if "outcomes" in item.fixturenames
                }
                for job_name in (
                    job_name for job_name in JOBS if job_name in selected_jobs
                ):
                    futures[job_name] = pool.submit(run_job, job_name)
            return futures[name].result()

        yield data_dir, get_result


@pytest.mark.parametrize("name", [name for name in JOBS if name not in WITHOUT_SQL])
def test_job_matches_reference_sql(outcomes, name):
    data_dir, get_result = outcomes
    assert_same_rows(
        get_result(name), run_duckdb_query(get_reference_sql(name), data_dir)
    )


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL - {"profile_tables"}))
def test_estimation_jobs_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        "bet_concentration",
        "churn_balance_study",
        "churned_only_balance_study",
        "engagement_profile",
        "fdr_outcome_profile",
        "fdr_overview",
        "fdr_report_json",
        "first_day_outcome_profile",
    ],
)
def test_distributed_percentiles_for_large_groups_match_reference_sql(
    spark, monkeypatch, plans, odd_dir, job
):
    monkeypatch.setattr(quantiles.summarize, "__defaults__", (None, 5))
    monkeypatch.setattr(quantiles.ranked_cells, "__defaults__", (5,))
    assert_same_rows(
        JOBS[job](spark, odd_dir), run_duckdb_query(get_reference_sql(job), odd_dir)
    )
    assert not any("percentile(" in plan for plan in plans)


@pytest.mark.parametrize("job", ["churn_overview", "fdr_segments", "compare_retention"])
def test_game_filter_is_pushed_down_to_all_scans_and_preserves_results(
    spark, plans, odd_dir, job
):
    expected = run_duckdb_query(
        f"FROM ({get_reference_sql(job)}) WHERE game_id = '007'", odd_dir
    )
    assert_same_rows(JOBS[job](spark, OneGame(odd_dir, "007")), expected)
    scans = [line for plan in plans for line in plan.splitlines() if odd_dir in line]
    assert scans and all("EqualTo(game_id,007)" in scan for scan in scans)


def test_plan_check_detects_cross_join_in_materialized_job(spark, monkeypatch, odd_dir):
    original_last_seen = churn.last_seen
    monkeypatch.setattr(
        churn,
        "last_seen",
        lambda daily_df: original_last_seen(daily_df).crossJoin(spark.range(2)),
    )
    with pytest.raises(AssertionError, match="does not scale"):
        JOBS["churn_overview"](spark, odd_dir)


def test_all_jobs_have_docstrings():
    assert all(job.__doc__ for job in JOBS.values())
