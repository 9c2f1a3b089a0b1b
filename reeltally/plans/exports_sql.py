"""DuckDB SQL for the statements and statement counts of the exports."""

from reeltally.plans.activity_sql import METRICS
from reeltally.plans.common_sql import with_source_ctes
from reeltally.plans.refresh_sql import ROW_COUNTS

SQL_DUMP_FULL_SQL = with_source_ctes(
    f"SELECT table_name, table_order, row_count AS insert_count FROM ({ROW_COUNTS})",
    registered_only=True,
)

SQL_DUMP_PRESETS_SQL = with_source_ctes(
    f"""
    SELECT preset, table_name, place AS table_order, row_count AS insert_count
    FROM (VALUES ('churn', 'churn_overview', 1), ('churn', 'churn_exit_type', 2),
                 ('churn', 'churn_last_days', 3), ('fdr', 'fdr_overview', 1),
                 ('fdr', 'fdr_segments', 2), ('games_fdr', 'games', 1),
                 ('games_fdr', 'fdr_overview', 2), ('games_fdr', 'fdr_segments', 3),
                 ('segment', 'segment_cross', 1)) p(preset, table_name, place)
    JOIN ({ROW_COUNTS}) USING (table_name)""",
    registered_only=True,
)

SQL_INSERT_STATEMENTS_SQL = with_source_ctes(f"""
    SELECT date, game_id, domain,
           printf('INSERT INTO dau_daily VALUES (''%s'', ''%s'', %s, %d);', date::VARCHAR,
                  replace(game_id, chr(39), chr(39) || chr(39)),
                  coalesce(chr(39) || replace(domain, chr(39), chr(39) || chr(39)) || chr(39),
                           'NULL'),
                  player_count) AS statement
    FROM ({METRICS})""")
