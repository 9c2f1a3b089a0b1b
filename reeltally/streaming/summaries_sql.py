"""DuckDB reference queries for the final state of the streaming aggregates."""

from reeltally.plans.activity_sql import build_metrics_query
from reeltally.plans.cohorts_sql import MATRIX
from reeltally.plans.common_sql import with_source_ctes
from reeltally.plans.first_day_sql import WIDE_ENTRIES

LIVE_DAILY_METRICS_SQL = with_source_ctes(build_metrics_query("FROM play"))
LIVE_COHORT_MATRIX_SQL = with_source_ctes(MATRIX)

LIVE_ENTRY_RETENTION_SQL = with_source_ctes(f"""
    SELECT game_id, date, count(*) AS entries, count(*) FILTER (gap IS NULL) AS new_entries,
           sum(back) FILTER (date < game_end)::BIGINT AS retained
    FROM ({WIDE_ENTRIES}) GROUP BY game_id, date""")

LIVE_SOURCE_MATCH_SQL = with_source_ctes("""
    SELECT game_id, date, count(*) AS matched_players
    FROM wide_days JOIN daily_days USING (game_id, player_id, date) GROUP BY ALL""")
