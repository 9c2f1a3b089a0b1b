"""DuckDB SQL for the jobs that compare the two sources."""

from reeltally.plans.common_sql import away, even, with_source_ctes, pct
from reeltally.plans.first_day_sql import NEW_PLAYERS, build_day_history_query


def build_date_overlap_query(other_dates_sql: str) -> str:
    return f"""
    SELECT game_id, greatest(a.lo, b.lo) AS lo, least(a.hi, b.hi) AS hi
    FROM (SELECT game_id, min(date) AS lo, max(date) AS hi FROM play GROUP BY ALL) a
    JOIN (SELECT game_id, min(date) AS lo, max(date) AS hi FROM ({other_dates_sql}) GROUP BY ALL) b
    USING (game_id)"""


def build_returns_query(days_table: str) -> str:
    return f"""
    SELECT game_id, date, count(*) AS players, sum(back)::BIGINT AS returned
    FROM ({build_day_history_query(days_table)}) GROUP BY ALL"""


def build_day1_rates_query(
    by_date_sql: str, keys: str = "game_id", rounding=even
) -> str:
    return f"""
    SELECT *, {even("avg(day1_pct) OVER w", 1)} AS mean_pct,
           (sum(players) OVER w)::BIGINT AS total_players
    FROM (SELECT *, {rounding("returned / players * 100", 1)} AS day1_pct FROM ({by_date_sql}))
    WINDOW w AS (PARTITION BY {keys})"""


COHORTS = """
    SELECT game_id, cohort_day AS date,
           count(DISTINCT player_id) FILTER (day_index = 0) AS started,
           count(DISTINCT player_id) FILTER (day_index = 1) AS came_back
    FROM members GROUP BY ALL HAVING started > 0"""

WIDE_DAY1 = (
    f"SELECT game_id, date, new_players AS players, returned FROM ({NEW_PLAYERS})"
)
COHORT_DAY1 = f"FROM ({COHORTS}) c(game_id, date, players, returned)"

NEW_PLAYER_DAY1_RETENTION_SQL = with_source_ctes(build_day1_rates_query(WIDE_DAY1))

COHORT_DAY1_RETENTION_SQL = with_source_ctes(
    build_day1_rates_query(COHORT_DAY1, rounding=away)
)


def build_study_period_query(source: str, by_date_sql: str, rounding) -> str:
    period_sql = (
        f"FROM ({by_date_sql}) WHERE date BETWEEN '2025-04-08' AND '2025-05-08'"
    )
    return f"""
    SELECT game_id, '{source}' AS source, date AS cohort_day, players, returned, day1_pct,
           total_players AS period_players, mean_pct AS period_mean_pct
    FROM ({build_day1_rates_query(period_sql, rounding=rounding)})"""


PERIOD_DAY1_RETENTION_SQL = with_source_ctes(
    build_study_period_query("wide", WIDE_DAY1, even)
    + " UNION ALL "
    + build_study_period_query("cohort", COHORT_DAY1, away)
)

ACTIVE_DAY1_RETENTION_SQL = with_source_ctes(
    build_day1_rates_query(
        f"""SELECT game_id, 'wide' AS source, * EXCLUDE (game_id) FROM ({build_returns_query("wide_days")})
            UNION ALL
            SELECT game_id, 'cohort', * EXCLUDE (game_id) FROM ({build_returns_query("daily_days")})""",
        keys="game_id, source",
    )
)

COMPARISON = f"""
    WITH cohorts AS ({COHORTS})
    SELECT game_id, date AS cohort_day, coalesce(new_players, 0) AS wide_new_players,
           coalesce(returned, 0) AS wide_returned, coalesce(day1_pct, 0) AS wide_day1_pct,
           coalesce(started, 0) AS cohort_players, coalesce(came_back, 0) AS cohort_returned,
           coalesce({away("came_back * 100 / started", 1)}, 0) AS cohort_day1_pct,
           {even("coalesce(started, 0) / new_players", 2)} AS ratio
    FROM (FROM ({NEW_PLAYERS}) FULL JOIN cohorts USING (game_id, date))
    JOIN ({build_date_overlap_query("SELECT game_id, cohort_day AS date FROM members")}) USING (game_id)
    WHERE date BETWEEN lo AND hi"""

COMPARE_RETENTION_SQL = with_source_ctes(COMPARISON)

COMPARE_RETENTION_SUMMARY_SQL = with_source_ctes(f"""
    SELECT game_id, count(*) AS days, sum(c.wide_new_players)::BIGINT AS wide_new_players,
           sum(c.cohort_players)::BIGINT AS cohort_players,
           {even("avg(wide_day1_pct)", 1)} AS avg_wide_pct,
           {even("avg(cohort_day1_pct)", 1)} AS avg_cohort_pct,
           {even("avg(wide_day1_pct) FILTER (c.wide_new_players > 0)", 1)} AS own_wide_pct,
           {even("avg(cohort_day1_pct) FILTER (c.cohort_players > 0)", 1)} AS own_cohort_pct,
           {even("avg(ratio)", 2)} AS avg_ratio
    FROM ({COMPARISON}) c GROUP BY game_id""")

COMPARE_DAU_SQL = with_source_ctes(f"""
    SELECT game_id, date,
           coalesce(w.players, 0) AS wide_players, coalesce(w.returned, 0) AS wide_returned,
           {pct("w.returned", "w.players", 1)} AS wide_day1_pct,
           coalesce(d.players, 0) AS daily_players, coalesce(d.returned, 0) AS daily_returned,
           {pct("d.returned", "d.players", 1)} AS daily_day1_pct,
           daily_players - wide_players AS difference,
           {even("daily_players / w.players", 2)} AS ratio,
           {pct("difference", "d.players", 1)} AS difference_pct
    FROM ({build_returns_query("wide_days")}) w
    FULL JOIN ({build_returns_query("daily_days")}) d USING (game_id, date)
    WHERE game_id IN (SELECT game_id FROM play INTERSECT SELECT game_id FROM daily)""")

COHORT_VS_DAU_SQL = with_source_ctes("""
    SELECT game_id, date, nullif(count(*) FILTER (is_member), 0) AS cohort_rows,
           nullif(count(*) FILTER (NOT is_member), 0) AS active_players
    FROM (SELECT game_id, cohort_day AS date, true AS is_member FROM members WHERE day_index = 0
          UNION ALL SELECT game_id, date, false FROM daily_days)
    GROUP BY ALL""")

PLAYER_DAY_RECONCILIATION_SQL = with_source_ctes(f"""
    WITH paired AS (
        FROM (SELECT game_id, player_id, date, coalesce(spins, 0) AS w FROM wide_days)
        FULL JOIN (SELECT game_id, player_id, date, coalesce(sum(spin_count), 0) AS d
                   FROM daily GROUP BY ALL) USING (game_id, player_id, date))
    SELECT game_id, date,
           CASE WHEN w = d THEN 'equal_spins' WHEN w <> d THEN 'different_spins'
                WHEN d = 0 THEN 'daily_only_no_spins' WHEN d <> 0 THEN 'daily_only'
                ELSE 'wide_only' END AS status,
           count(*) AS players, coalesce(sum(w), 0)::BIGINT AS wide_spins,
           coalesce(sum(d), 0)::BIGINT AS daily_spins
    FROM paired JOIN ({build_date_overlap_query("FROM daily")}) USING (game_id)
    WHERE date BETWEEN lo AND hi GROUP BY ALL""")
