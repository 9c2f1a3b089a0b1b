"""Queries for the dashboard's endpoints.

:func:`answer` and :func:`ask` serve requests from an already refreshed mart. The jobs below them
build and store only the tables of one endpoint, then serve all of its logged requests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltally.keys import GAME_KEY
from reeltally.operators import dashboard
from reeltally.plans.refresh import store_tables
from reeltally.sources.inputs import Location, Sources, read_table
from reeltally.sources.mart import Mart
from reeltally.sources.schemas import DASHBOARD_REQUESTS

# Maps each endpoint to its query function and the mart tables that it requires.
READS = {
    "games": (dashboard.list_games, ["games"]),
    "domains": (dashboard.list_domains, ["domains"]),
    "dau": (dashboard.get_dau, ["dau_daily"]),
    "rtp": (dashboard.get_rtp, ["rtp_daily"]),
    "segment": (dashboard.get_segment, ["segment_cross"]),
    "churn": (
        dashboard.get_churn,
        ["churn_overview", "churn_exit_type", "churn_last_days"],
    ),
    "first_day": (dashboard.get_first_day, ["fdr_overview", "fdr_segments"]),
    "cohort": (dashboard.get_cohort, ["cohort_matrix"]),
}


class InvalidRequestError(ValueError):
    """Raised for an unknown endpoint, a missing ``game_id`` or an invalid ``max_day``."""


def answer(mart: Mart, endpoint: str, requests_df: DataFrame) -> DataFrame:
    """Serve all of an endpoint's requests in ``requests_df`` from the mart."""
    query_fn, table_names = READS[endpoint]
    return query_fn(requests_df, *mart.tables(*table_names).values())


def ask(
    mart: Mart,
    endpoint: str,
    game_id: str | None = None,
    domain: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
    max_day: int | str | None = None,
) -> DataFrame:
    """Return one request's ordered rows from the mart, or raise :class:`InvalidRequestError`."""
    values = (1, endpoint, game_id, domain, date_from, date_to, max_day)
    literals_df = mart.spark.range(1).select(*map(lit, values))
    request_df = DASHBOARD_REQUESTS.conform(
        literals_df.toDF(*DASHBOARD_REQUESTS.schema.names)
    )
    # Convert the literals to data so that Spark joins on the game key and avoids a nested loop join.
    request_df = mart.spark.createDataFrame(
        request_df.toArrow(), DASHBOARD_REQUESTS.schema
    )
    status = dashboard.with_validation_status(request_df).first().status
    if status != dashboard.STATUS_OK:
        raise InvalidRequestError(f"call refused: {status}")
    query_fn, table_names = READS[endpoint]
    tables = mart.tables(*table_names).values()
    if endpoint != "games":
        tables = [df.filter(col(GAME_KEY) == game_id) for df in tables]
    result_df = query_fn(request_df, *tables).drop("request_id")
    return (
        result_df.orderBy("position").drop("position")
        if "position" in result_df.columns
        else result_df
    )


def request_validation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each logged request's validation status: ``ok`` or the rejection reason."""
    requests_df = read_table(spark, data_dir, DASHBOARD_REQUESTS)
    return dashboard.with_validation_status(requests_df).select("request_id", "status")


def list_games(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for all games with their date ranges and feature flags."""
    return _build_and_query_endpoint(spark, data_dir, output_dir, "games")


def list_domains(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for a game's sorted domains."""
    return _build_and_query_endpoint(spark, data_dir, output_dir, "domains")


def get_dau(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for a game's daily active players, filtered by domain and date."""
    return _build_and_query_endpoint(spark, data_dir, output_dir, "dau")


def get_rtp(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for a game's daily RTP and bet metrics, filtered by domain and date."""
    return _build_and_query_endpoint(spark, data_dir, output_dir, "rtp")


def get_segment(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for a game's matrix of play-day and spin segments."""
    return _build_and_query_endpoint(spark, data_dir, output_dir, "segment")


def get_churn(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for a game's churn overview, exit types and last-days trend."""
    return _build_and_query_endpoint(spark, data_dir, output_dir, "churn")


def get_first_day(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for a game's first-day retention, overall and by spins and RTP."""
    return _build_and_query_endpoint(spark, data_dir, output_dir, "first_day")


def get_cohort(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for a game's cohort matrix up to the requested day."""
    return _build_and_query_endpoint(spark, data_dir, output_dir, "cohort")


def _build_and_query_endpoint(
    spark: SparkSession, data_dir: Location, output_dir: str | None, endpoint: str
) -> DataFrame:
    query_fn, table_names = READS[endpoint]
    tables = store_tables(
        spark, Sources.read(spark, data_dir), output_dir, *table_names
    )
    return query_fn(read_table(spark, data_dir, DASHBOARD_REQUESTS), *tables)
