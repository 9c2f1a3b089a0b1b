"""Batch implementations of the dashboard's eight read endpoints.

``requests`` follows the ``dashboard_requests`` schema, with parameters as raw strings. Invalid
requests produce no rows. In list responses, ``position`` orders the rows within each request.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_format,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    row_number,
    struct,
    when,
)

from reeltally.functions.nesting import list_or_empty, collect_sorted_structs
from reeltally.keys import GAME_KEY
from reeltally.operators import first_day
from reeltally.operators.cohorts import MAX_HORIZON, STORED_HORIZON

# Supported endpoints, and the domain parameter value that disables the domain filter.
ENDPOINTS = (
    "games",
    "domains",
    "dau",
    "rtp",
    "segment",
    "churn",
    "first_day",
    "cohort",
)
ALL_DOMAINS = "ALL"

STATUS_OK = "ok"


def with_validation_status(requests: DataFrame) -> DataFrame:
    """Add ``status``: the first validation error, or ``ok``. Parameters are not trimmed."""
    endpoint = col("endpoint")
    status = (
        when(~endpoint.isin(*ENDPOINTS), "not_found")
        .when(
            (endpoint != "games") & _null_if_empty(GAME_KEY).isNull(),
            "game_id_required",
        )
        .when((endpoint == "cohort") & _parse_max_day().isNull(), "bad_max_day")
        .otherwise(STATUS_OK)
    )
    return requests.withColumn("status", status)


def list_games(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Return the full catalog ordered by game ID. It is built once and reused for each request."""
    catalog = games.agg(collect_sorted_structs(games.columns, [GAME_KEY])).scalar()
    return (
        _get_accepted_requests(requests, "games")
        .select("request_id", catalog.alias("catalog"))
        .select("request_id", posexplode("catalog").alias("place", "game"))
        .select("request_id", (col("place") + 1).alias("position"), "game.*")
    )


def list_domains(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Return a game's domains in code point order, with nulls first."""
    return _with_position(
        _get_accepted_requests(requests, "domains").join(domains, GAME_KEY),
        ["domain"],
        [],
    )


def get_dau(requests: DataFrame, dau_daily: DataFrame) -> DataFrame:
    """Return active player counts by date and domain. Domains are not merged, even unfiltered."""
    filtered = _apply_request_filters(
        _get_accepted_requests(requests, "dau"), dau_daily
    )
    return _with_position(filtered, ["date", "domain"], ["player_count"])


def get_rtp(requests: DataFrame, rtp_daily: DataFrame) -> DataFrame:
    """Return RTP and betting metrics by date. Averages across domains are unweighted."""
    measures = {
        "avg_rtp": avg,
        "total_bet": F.sum,
        "avg_bet": avg,
        "total_spins": F.sum,
    }
    daily_metrics = (
        _apply_request_filters(_get_accepted_requests(requests, "rtp"), rtp_daily)
        .groupBy("request_id", "date")
        .agg(*(agg_func(name).alias(name) for name, agg_func in measures.items()))
    )
    return _with_position(daily_metrics, ["date"], list(measures))


def get_segment(requests: DataFrame, segment_cross: DataFrame) -> DataFrame:
    """Return a game's segments, sorted lexicographically by label rather than in bin order."""
    label_cols = ["day_seg", "spin_seg"]
    joined = _get_accepted_requests(requests, "segment").join(segment_cross, GAME_KEY)
    return _with_position(
        joined, label_cols, segment_cross.drop(GAME_KEY, *label_cols).columns
    )


def get_cohort(requests: DataFrame, cohort_matrix: DataFrame) -> DataFrame:
    """Return a game's stored cohort matrix up to the requested day index."""
    joined = _get_accepted_requests(requests, "cohort").join(cohort_matrix, GAME_KEY)
    return _with_position(
        joined.filter(col("day_index") <= col("max_day")),
        ["cohort_day", "day_index"],
        ["cohort_size", "retention_rate"],
    )


def get_churn(
    requests: DataFrame,
    overview: DataFrame,
    exit_types: DataFrame,
    last_days: DataFrame,
) -> DataFrame:
    """Return a game's churn report as a nested response, with the most common exit type first."""
    sorted_exit_types = collect_sorted_structs(
        exit_types.drop(GAME_KEY).columns, [-col("pct"), "exit_type"]
    )
    sorted_last_days = collect_sorted_structs(
        last_days.drop(GAME_KEY).columns, ["day_rank"]
    )
    reports = (
        overview.select(GAME_KEY, struct(*overview.columns).alias("overview"))
        .join(
            exit_types.groupBy(GAME_KEY).agg(sorted_exit_types.alias("exit_types")),
            GAME_KEY,
            "left",
        )
        .join(
            last_days.groupBy(GAME_KEY).agg(sorted_last_days.alias("last_days")),
            GAME_KEY,
            "left",
        )
    )
    return _build_nested_responses(
        _get_accepted_requests(requests, "churn"), reports, ["exit_types", "last_days"]
    )


def get_first_day(
    requests: DataFrame, overview: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return a game's first-day retention as a nested response, with segments in bin order."""
    reports = first_day.dashboard_report(overview, segments)
    return _build_nested_responses(
        _get_accepted_requests(requests, "first_day"),
        reports,
        ["spin_segments", "rtp_segments"],
    )


def _null_if_empty(col_name: str) -> Column:
    return nullif(col(col_name), lit(""))


def _parse_max_day() -> Column:
    """Parse the requested horizon, returning null unless it is all digits and within range."""
    raw_value = coalesce("max_day", lit(str(STORED_HORIZON)))
    max_day = regexp_extract(raw_value, r"\A0*([1-9][0-9]{0,8})\z", 1).try_cast("int")
    return when(max_day <= MAX_HORIZON, max_day)


def _get_accepted_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's valid requests, normalized so that a null parameter means no filter."""
    is_accepted = (col("endpoint") == endpoint) & (col("status") == STATUS_OK)
    return (
        with_validation_status(requests)
        .filter(is_accepted)
        .select(
            "request_id",
            GAME_KEY,
            nullif(_null_if_empty("domain"), lit(ALL_DOMAINS)).alias("only_domain"),
            _null_if_empty("date_from").alias("date_from"),
            _null_if_empty("date_to").alias("date_to"),
            _parse_max_day().alias("max_day"),
        )
    )


def _apply_request_filters(requests: DataFrame, daily_table: DataFrame) -> DataFrame:
    """Apply optional filters. Dates compare as strings so a malformed bound cannot fail the job."""
    date_str = date_format("date", "yyyy-MM-dd")
    return requests.join(daily_table, GAME_KEY).filter(
        (isnull("only_domain") | (col("domain") == col("only_domain")))
        & (isnull("date_from") | (date_str >= col("date_from")))
        & (isnull("date_to") | (date_str <= col("date_to")))
    )


def _with_position(
    df: DataFrame, order_by: list[str], value_cols: list[str]
) -> DataFrame:
    position = row_number().over(Window.partitionBy("request_id").orderBy(*order_by))
    return df.select("request_id", position.alias("position"), *order_by, *value_cols)


def _build_nested_responses(
    requests: DataFrame, reports: DataFrame, array_cols: list[str]
) -> DataFrame:
    """Return one row per request. Unknown games get a null overview and empty arrays."""
    return requests.join(reports, GAME_KEY, "left").select(
        "request_id", "overview", *(list_or_empty(name) for name in array_cols)
    )
