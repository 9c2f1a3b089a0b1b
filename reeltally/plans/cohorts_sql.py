"""DuckDB SQL for the cohort jobs."""

from reeltally.plans.common_sql import with_source_ctes


def build_matrix_query(condition: str, members: str = "members") -> str:
    return f"""
    WITH cells AS (
        SELECT game_id, cohort_day, day_index, count(DISTINCT player_id) AS cohort_size
        FROM {members} WHERE {condition} GROUP BY ALL)
    SELECT c.*, c.cohort_size / start.cohort_size AS retention_rate
    FROM cells c JOIN cells start USING (game_id, cohort_day)
    WHERE start.day_index = 0"""


def build_memberships_query(player_days_table: str) -> str:
    return f"""
    SELECT game_id, player_id, a.date AS cohort_day, (b.date - a.date)::INT AS day_index
    FROM {player_days_table} a JOIN {player_days_table} b USING (game_id, player_id)
    WHERE b.date - a.date BETWEEN 0 AND 30"""


MATRIX = build_matrix_query("day_index <= 30")

COHORT_MATRIX_SQL = with_source_ctes(MATRIX)
COHORT_BASE_FROM_WIDE_SQL = with_source_ctes(build_memberships_query("wide_days"))
COHORT_MATRIX_FROM_WIDE_SQL = with_source_ctes(
    build_matrix_query("true", f"({build_memberships_query('wide_days')})")
)

RETENTION_CURVE_SQL = with_source_ctes(f"""
    WITH matrix AS ({MATRIX}),
    starts AS (
        SELECT game_id, cohort_day, cohort_size AS at_start,
               max(cohort_day) OVER (PARTITION BY game_id) AS last_cohort
        FROM matrix WHERE day_index = 0)
    SELECT game_id, day_index, count(*) AS cohorts, sum(at_start)::BIGINT AS members,
           coalesce(sum(cohort_size), 0)::BIGINT AS returned,
           returned / sum(at_start) AS retention_rate
    FROM (SELECT *, unnest(range(31))::INT AS day_index FROM starts)
    LEFT JOIN matrix USING (game_id, cohort_day, day_index)
    WHERE cohort_day + day_index <= last_cohort GROUP BY game_id, day_index""")

# Exact reference values for the approximate cohort matrix.
EXACT_LONG_MATRIX_SQL = with_source_ctes(
    build_matrix_query("day_index BETWEEN 0 AND 69")
)

NEW_PLAYER_COHORT_MATRIX_SQL = with_source_ctes("""
    WITH spans AS (
        SELECT game_id, player_id, min(date) AS cohort_day, max(date) AS last_date
        FROM daily GROUP BY ALL),
    grid AS (SELECT *, unnest(range(31))::INT AS day_index FROM spans)
    SELECT g.game_id, cohort_day, day_index, count(*) AS new_players,
           count(d.date) AS active_players,
           count(*) FILTER (last_date >= cohort_day + day_index) AS still_playing,
           active_players / new_players AS retention_rate,
           still_playing / new_players AS rolling_rate
    FROM grid g
    JOIN daily_ends e ON e.game_id = g.game_id AND cohort_day + day_index <= game_end
    LEFT JOIN daily_days d
        ON d.game_id = g.game_id AND d.player_id = g.player_id AND d.date = cohort_day + day_index
    GROUP BY g.game_id, cohort_day, day_index""")

COHORT_LIFETIME_VALUE_SQL = with_source_ctes("""
    WITH lives AS (
        SELECT *, min(date) OVER (PARTITION BY game_id, player_id) AS cohort_day,
               CASE WHEN spin_count BETWEEN 1 AND 99999999 AND isfinite(avg_bet) AND avg_bet > 0
                         AND rtp BETWEEN 0 AND 9999 THEN spin_count * avg_bet END AS bet
        FROM daily),
    ages AS (
        SELECT game_id, cohort_day, count(DISTINCT player_id) AS new_players,
               unnest(range(game_end - cohort_day + 1))::INT AS day_index
        FROM lives JOIN daily_ends USING (game_id) GROUP BY game_id, cohort_day, game_end)
    SELECT game_id, cohort_day, day_index, new_players, coalesce(sum(bet), 0) AS total_bet,
           coalesce(sum(bet * (1 - rtp)), 0) AS house_win,
           house_win / new_players AS value_per_player
    FROM ages JOIN lives USING (game_id, cohort_day) WHERE date <= cohort_day + day_index
    GROUP BY game_id, cohort_day, day_index, new_players""")
