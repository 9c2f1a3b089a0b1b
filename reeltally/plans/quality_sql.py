"""DuckDB SQL for the audits and inspections."""

from reeltally.plans.cohorts_sql import build_memberships_query
from reeltally.plans.common_sql import with_source_ctes, pct
from reeltally.plans.first_day_sql import LOGIN_ENTRIES


def build_histories_query(players_query: str) -> str:
    return f"""
    SELECT game_id, player_id,
           row_number() OVER (PARTITION BY game_id, player_id ORDER BY cohort_day, day_index)::INT
               AS position,
           cohort_day, day_index
    FROM members SEMI JOIN ({players_query}) USING (game_id, player_id)"""


SOURCE_QUALITY_GATE_SQL = with_source_ctes("""
    WITH faults AS (
        SELECT *, CASE
            WHEN domain IS NULL OR domain = '' THEN 'missing_domain'
            WHEN spin_count + avg_bet + rtp + win_ratio + exit_balance + login_count_d7 IS NULL
                THEN 'missing_measure'
            WHEN spin_count NOT BETWEEN 0 AND 99999999 OR rtp NOT BETWEEN 0 AND 9999
                 OR login_count_d7 NOT BETWEEN 1 AND 7 OR avg_bet < 0 OR exit_balance < 0
                THEN 'out_of_range' END AS fault
        FROM daily)
    SELECT game_id, coalesce(fault, if(alike > 1, 'repeated_day', 'ok')) AS verdict,
           count(*) AS n_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY game_id, player_id, date, fault) AS alike
          FROM faults)
    GROUP BY ALL""")

STAY_CONFUSION_SQL = with_source_ctes(
    f"""
    SELECT *, {pct("n", "sum(n) OVER (PARTITION BY game_id, stay)", 1)} AS pct
    FROM (SELECT game_id, stay, back AS returned_next_day, count(*) AS n
          FROM ({LOGIN_ENTRIES}) WHERE stay IS NOT NULL AND date < game_end GROUP BY ALL)"""
)

STAY_SPOT_CHECK_SQL = with_source_ctes(
    f"""
    FROM (SELECT DISTINCT game_id, stay, player_id, date, if(back = 1, date + 1, NULL) AS next_date
          FROM ({LOGIN_ENTRIES}) WHERE stay IN (0, 1))
    QUALIFY row_number() OVER (PARTITION BY game_id, stay ORDER BY player_id, date) <= 5"""
)

LOGIN_STAY_CROSSTAB_SQL = with_source_ctes(f"""
    SELECT *, {pct("n", "sum(n) OVER (PARTITION BY game_id)", 1)} AS pct
    FROM (SELECT game_id, login_count_d7, stay, count(*) AS n
          FROM daily WHERE login_count_d7 <= 3 GROUP BY ALL)""")

LOGIN_COUNT_AUDIT_SQL = with_source_ctes("""
    SELECT game_id, login_count_d7, observed_count, count(*) AS n_rows
    FROM (SELECT *, (SELECT count(*) FROM daily_days d
                     WHERE d.game_id = r.game_id AND d.player_id = r.player_id
                       AND d.date BETWEEN r.date - 6 AND r.date)::INT AS observed_count
          FROM daily r
          WHERE date >= (SELECT min(date) + 6 FROM daily g WHERE g.game_id = r.game_id))
    GROUP BY ALL""")

RETENTION_FLAG_AUDIT_SQL = with_source_ctes("""
    SELECT game_id, horizon, flag,
           if(date + horizon <= game_end,
              ((game_id, player_id, date + horizon)
               IN (SELECT game_id, player_id, date FROM play))::INT, NULL) AS actual,
           count(*) AS n_rows
    FROM (SELECT *, unnest([1, 7]) AS horizon, unnest([d1, d7]) AS flag FROM retention_flags)
    LEFT JOIN wide_ends USING (game_id) GROUP BY 1, 2, 3, 4""")

COHORT_BASE_AUDIT_SQL = with_source_ctes(f"""
    SELECT game_id, cohort_day, count(*) FILTER (implied AND copies > 0) AS matched,
           count(*) FILTER (copies IS NULL) AS missing,
           count(*) FILTER (implied IS NULL) AS unexpected,
           coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows
    FROM (SELECT *, true AS implied FROM ({build_memberships_query("daily_days")}))
    FULL JOIN (SELECT *, count(*) AS copies FROM members WHERE day_index <= 30 GROUP BY ALL)
    USING (game_id, player_id, cohort_day, day_index)
    GROUP BY game_id, cohort_day""")

COLUMN_DISTRIBUTION_SQL = with_source_ctes(
    """
    SELECT game_id, column_name,
           rank() OVER (PARTITION BY game_id, column_name ORDER BY column_value NULLS LAST)::INT
               AS position,
           column_value, count(*) AS n
    FROM (SELECT game_id, 'login_count_d7' AS column_name, login_count_d7 AS column_value FROM daily
          UNION ALL SELECT game_id, 'stay', stay FROM daily
          UNION ALL SELECT game_id, 'day_index', day_index FROM members)
    GROUP BY game_id, column_name, column_value
    QUALIFY column_name = 'stay' OR position <= if(column_name = 'day_index', 30, 20)"""
)

PLAYER_HISTORY_SQL = with_source_ctes(build_histories_query("FROM traced_players"))

SPARSE_PLAYER_HISTORIES_SQL = with_source_ctes(build_histories_query("""
    SELECT game_id, player_id FROM members GROUP BY game_id, player_id
    HAVING count(*) BETWEEN 2 AND 5
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY player_id) <= 5"""))

POPULATED_RETENTION_ROWS_SQL = """
    FROM retention_flags WHERE coalesce(d1, d7) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id ORDER BY player_id, date, d1 NULLS FIRST, d7 NULLS FIRST) <= 10"""
