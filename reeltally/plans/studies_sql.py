"""DuckDB SQL for single-game study control totals, filtered from the all-game queries."""

from reeltally.plans import churn_sql, first_day_sql, reconciliation_sql, segments_sql
from reeltally.plans.common_sql import with_source_ctes

FITTED_ENTRIES = with_source_ctes(f"""
    SELECT game_id, count(*) AS entries FROM ({first_day_sql.LOGIN_OUTCOMES})
    WHERE spins BETWEEN 1 AND 99999999 AND rtp BETWEEN 0 AND 9999 GROUP BY ALL""")

CONTROL_TOTAL_SPECS = (
    ("engagement_profile", segments_sql.ENGAGEMENT_PROFILE_SQL, "n"),
    ("segment_cross", segments_sql.SEGMENT_CROSS_SQL, "player_count"),
    ("churn_overview", churn_sql.CHURN_OVERVIEW_SQL, "churned_players"),
    ("churn_balance_study", churn_sql.CHURN_BALANCE_STUDY_SQL, "n_rows"),
    ("fdr_overview", first_day_sql.FDR_OVERVIEW_SQL, "retained"),
    (
        "retention_by_player_type",
        first_day_sql.RETENTION_BY_PLAYER_TYPE_SQL,
        "retained",
    ),
    ("compare_retention", reconciliation_sql.COMPARE_RETENTION_SQL, "wide_new_players"),
    ("compare_dau", reconciliation_sql.COMPARE_DAU_SQL, "daily_returned"),
    ("next_day_return_odds", FITTED_ENTRIES, "entries"),
)

SINGLE_GAME_STUDIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(DISTINCT game_id) AS games, count(*) AS row_count,
           coalesce(sum({control_col}), 0)::BIGINT AS control_sum
    FROM ({query}) WHERE game_id = '450243'"""
    for name, query, control_col in CONTROL_TOTAL_SPECS
)
