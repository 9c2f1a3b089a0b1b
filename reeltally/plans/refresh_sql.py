"""DuckDB SQL for the mart's tables and their row counts."""

from reeltally.plans import (
    activity_sql,
    churn_sql,
    cohorts_sql,
    first_day_sql,
    segments_sql,
)
from reeltally.plans.common_sql import with_source_ctes

TABLES = {
    "games": activity_sql.GAMES,
    "domains": activity_sql.DOMAINS,
    "dau_daily": f"SELECT date, game_id, domain, player_count FROM ({activity_sql.METRICS})",
    "rtp_daily": f"SELECT * EXCLUDE (player_count) FROM ({activity_sql.METRICS})",
    "cohort_matrix": cohorts_sql.MATRIX,
    "segment_cross": segments_sql.SEGMENT_MATRIX,
    "churn_overview": churn_sql.OVERVIEW,
    "churn_exit_type": churn_sql.EXIT_TYPES,
    "churn_last_days": churn_sql.LAST_DAYS,
    "fdr_overview": first_day_sql.OVERVIEW,
    "fdr_segments": first_day_sql.SEGMENTS,
}

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {order} AS table_order, count(*) AS row_count FROM ({query})"
    for order, (name, query) in enumerate(TABLES.items(), start=1)
)

MART_REFRESH_SQL = with_source_ctes(
    f"SELECT table_name, row_count FROM ({ROW_COUNTS})", registered_only=True
)
