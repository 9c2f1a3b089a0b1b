"""DuckDB SQL for the dashboard's endpoints."""

from reeltally.plans import (
    activity_sql,
    churn_sql,
    cohorts_sql,
    first_day_sql,
    segments_sql,
)
from reeltally.plans.common_sql import with_source_ctes

REQUEST_VALIDATION_SQL = """
    SELECT request_id, CASE
        WHEN endpoint NOT IN ('games', 'domains', 'dau', 'rtp', 'segment', 'churn', 'first_day',
                              'cohort') THEN 'not_found'
        WHEN endpoint <> 'games' AND coalesce(game_id, '') = '' THEN 'game_id_required'
        WHEN endpoint = 'cohort' AND NOT regexp_full_match(max_day, '0*([1-9]|[1-6][0-9])')
            THEN 'bad_max_day'
        ELSE 'ok' END AS status
    FROM dashboard_requests"""


def build_requests_subquery(endpoint: str) -> str:
    return f"""(SELECT r.* FROM dashboard_requests r
                JOIN ({REQUEST_VALIDATION_SQL}) USING (request_id)
                WHERE endpoint = '{endpoint}' AND status = 'ok') r"""


def position(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY request_id ORDER BY {order_by})::INT AS position"


DOMAIN_DATE_FILTER = """
    (coalesce(r.domain, '') IN ('', 'ALL') OR t.domain = r.domain)
    AND (coalesce(date_from, '') = '' OR date::VARCHAR >= date_from)
    AND (coalesce(date_to, '') = '' OR date::VARCHAR <= date_to)"""

LIST_GAMES_SQL = with_source_ctes(f"""
    SELECT request_id, {position("t.game_id")}, t.*
    FROM {build_requests_subquery("games")}, ({activity_sql.GAMES}) t""")

LIST_DOMAINS_SQL = with_source_ctes(
    f"""
    SELECT request_id, {position("t.domain NULLS FIRST")}, t.domain
    FROM {build_requests_subquery("domains")} JOIN ({activity_sql.DOMAINS}) t USING (game_id)"""
)

GET_DAU_SQL = with_source_ctes(
    f"""
    SELECT request_id, {position("date, t.domain NULLS FIRST")}, date, t.domain, player_count
    FROM {build_requests_subquery("dau")} JOIN ({activity_sql.METRICS}) t USING (game_id) WHERE {DOMAIN_DATE_FILTER}"""
)

GET_RTP_SQL = with_source_ctes(f"""
    SELECT request_id, {position("date")}, date, avg(t.avg_rtp) AS avg_rtp,
           sum(t.total_bet) AS total_bet, avg(t.avg_bet) AS avg_bet,
           sum(t.total_spins)::BIGINT AS total_spins
    FROM {build_requests_subquery("rtp")} JOIN ({activity_sql.METRICS}) t USING (game_id) WHERE {DOMAIN_DATE_FILTER}
    GROUP BY request_id, date""")

GET_SEGMENT_SQL = with_source_ctes(
    f"""
    SELECT request_id, {position("day_seg, spin_seg")}, t.* EXCLUDE (game_id)
    FROM {build_requests_subquery("segment")} JOIN ({segments_sql.SEGMENT_MATRIX}) t USING (game_id)"""
)

GET_COHORT_SQL = with_source_ctes(f"""
    SELECT request_id, {position("cohort_day, day_index")}, t.* EXCLUDE (game_id)
    FROM {build_requests_subquery("cohort")} JOIN ({cohorts_sql.MATRIX}) t USING (game_id)
    WHERE day_index <= try_cast(coalesce(max_day, '30') AS INT)""")

GET_CHURN_SQL = with_source_ctes(f"""
    SELECT request_id, overview, coalesce(exits, []) AS exit_types, coalesce(trend, []) AS last_days
    FROM {build_requests_subquery("churn")}
    LEFT JOIN (SELECT game_id, o AS overview FROM ({churn_sql.OVERVIEW}) o) USING (game_id)
    LEFT JOIN (SELECT game_id, list(struct_pack(exit_type, label, player_count, pct)
                                    ORDER BY pct DESC, exit_type) AS exits
               FROM ({churn_sql.EXIT_TYPES}) GROUP BY game_id) USING (game_id)
    LEFT JOIN (SELECT game_id,
                      list(struct_pack(day_rank, n_players, avg_win_ratio, avg_exit_balance,
                                       pct_losing) ORDER BY day_rank) AS trend
               FROM ({churn_sql.LAST_DAYS}) GROUP BY game_id) USING (game_id)""")

FIRST_DAY_LISTS = first_day_sql.build_bin_lists_query(
    first_day_sql.SEGMENTS,
    "seg_label, retained, not_retained, retention_pct",
    "spins",
    "rtps",
)

GET_FIRST_DAY_SQL = with_source_ctes(f"""
    SELECT request_id, overview, coalesce(spins, []) AS spin_segments,
           coalesce(rtps, []) AS rtp_segments
    FROM {build_requests_subquery("first_day")}
    LEFT JOIN (SELECT game_id, o AS overview FROM ({first_day_sql.OVERVIEW}) o) USING (game_id)
    LEFT JOIN ({FIRST_DAY_LISTS}) USING (game_id)""")
