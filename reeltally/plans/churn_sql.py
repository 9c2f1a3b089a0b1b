"""DuckDB SQL for the churn jobs."""

from reeltally.plans.common_sql import away, even, exit_type_expr, with_source_ctes, pct

STATUS = """
    SELECT game_id, player_id, cutoff, min(date) AS first_date, max(date) AS last_date,
           count(*) AS total_days, bool_and(date < cutoff) AS is_churned
    FROM daily_days JOIN daily_ends USING (game_id) GROUP BY game_id, player_id, cutoff"""

SNAPSHOT = """
    SELECT game_id, player_id, if(date < cutoff, 'pre_cutoff', 'active') AS side, date,
           entry_balance, exit_balance, win_ratio, spin_count, avg_bet, rtp, free_game_count,
           bonus_game_count
    FROM daily JOIN daily_ends USING (game_id)
    QUALIFY date = max(date) OVER (PARTITION BY game_id, player_id, side)"""

FINAL_ROWS = f"""
    SELECT *, if(is_churned, 'churned', 'active') AS side
    FROM daily JOIN ({STATUS}) USING (game_id, player_id) WHERE date = last_date"""

LAST_ROWS = f"""
    SELECT *, {exit_type_expr("win_ratio")} AS kind FROM ({SNAPSHOT}) WHERE side = 'pre_cutoff'"""

OVERVIEW = f"""
    SELECT game_id, count(*) AS total_players, count(*) FILTER (is_churned) AS churned_players,
           count(*) FILTER (NOT is_churned) AS active_players, avg(is_churned::INT) AS churn_rate,
           cutoff AS churn_cutoff
    FROM ({STATUS}) GROUP BY ALL"""

EXIT_TYPES = f"""
    SELECT game_id, exit_type, label, count(*) FILTER (kind = exit_type) AS player_count,
           {pct("player_count", "count(*)", 2)} AS pct
    FROM (SELECT *, unnest(['busted', 'heavy_loss', 'light_loss', 'profit']) AS exit_type,
                 unnest(['輸光 (WinRatio < 0.1)', '重損 (0.1 ~ 0.5)', '小輸 (0.5 ~ 1.0)',
                         '贏錢離場 (≥ 1.0)']) AS label
          FROM ({LAST_ROWS}))
    GROUP BY game_id, exit_type, label"""

LAST_DAYS = f"""
    WITH earlier AS (SELECT daily.* FROM daily JOIN daily_ends USING (game_id) WHERE date < cutoff)
    SELECT game_id, day_rank, count(*) AS n_players,
           {away("avg(win_ratio)", 4)} AS avg_win_ratio,
           {away("avg(exit_balance)", 2)} AS avg_exit_balance,
           {away("count(*) FILTER (win_ratio < 1) / count(*) * 100", 2)} AS pct_losing
    FROM (SELECT *, (SELECT 1 + count(*) FROM earlier l
                     WHERE l.game_id = e.game_id AND l.player_id = e.player_id
                       AND l.date > e.date)::INT AS day_rank
          FROM earlier e)
    WHERE day_rank <= 3 GROUP BY game_id, day_rank"""

CHURN_OVERVIEW_SQL = with_source_ctes(OVERVIEW)
CHURN_EXIT_TYPE_SQL = with_source_ctes(EXIT_TYPES)
CHURN_LAST_DAYS_SQL = with_source_ctes(LAST_DAYS)
LAST_DAY_SNAPSHOT_SQL = with_source_ctes(SNAPSHOT)
CHURN_STATUS_SQL = with_source_ctes(
    f"SELECT * EXCLUDE (cutoff, first_date) FROM ({STATUS})"
)

CHURNED_ONLY_EXIT_TYPES_SQL = with_source_ctes(
    f"""
    SELECT game_id, kind AS exit_type, count(*) FILTER (is_churned) AS churned_rows,
           count(*) FILTER (NOT is_churned) AS came_back_rows, avg(is_churned::INT) AS churn_rate,
           churned_rows / nullif(sum(churned_rows) OVER (PARTITION BY game_id), 0) AS churned_share
    FROM ({LAST_ROWS}) JOIN ({STATUS}) USING (game_id, player_id) GROUP BY game_id, kind"""
)


def build_balance_study_query(source_query: str) -> str:
    return f"""
    SELECT game_id, side, count(*) AS n_rows,
           {even("avg(entry_balance)", 1)} AS avg_entry_balance,
           {even("median(entry_balance)", 1)} AS med_entry_balance,
           {even("avg(exit_balance)", 1)} AS avg_exit_balance,
           {even("median(exit_balance)", 1)} AS med_exit_balance,
           {even("median(win_ratio)", 3)} AS med_win_ratio,
           {pct("count(*) FILTER (win_ratio >= 1)", "n_rows", 1)} AS pct_profit,
           {pct("count(*) FILTER (exit_balance = 0)", "n_rows", 1)} AS pct_zero,
           {pct("count(*) FILTER (exit_balance < 1)", "n_rows", 1)} AS pct_below_1,
           {pct("count(*) FILTER (exit_balance < 10)", "n_rows", 1)} AS pct_below_10
    FROM ({source_query}) GROUP BY game_id, side"""


CHURN_BALANCE_STUDY_SQL = with_source_ctes(build_balance_study_query(SNAPSHOT))
CHURNED_ONLY_BALANCE_STUDY_SQL = with_source_ctes(build_balance_study_query(FINAL_ROWS))

CHURN_WAIT_CHECK_SQL = with_source_ctes("""
    WITH calls AS (
        SELECT *, date + inactive_days + 1 AS called_on
        FROM (SELECT *, unnest([3, 7, 14, 21, 30]) AS inactive_days
              FROM daily_days JOIN daily_ends USING (game_id))),
    followed AS (
        SELECT *, (SELECT min(l.date) FROM daily_days l
                   WHERE l.game_id = c.game_id AND l.player_id = c.player_id
                     AND l.date > c.date) AS back_on
        FROM calls c)
    SELECT game_id, inactive_days,
           count(*) FILTER (back_on IS NULL AND called_on <= game_end) AS churned_players,
           churned_players / count(DISTINCT player_id) AS churn_rate,
           count(*) FILTER (is_judged) AS judged,
           count(*) FILTER (is_judged AND back_on <= called_on + 14) AS came_back,
           came_back / nullif(judged, 0) AS came_back_rate
    FROM (SELECT *, coalesce(back_on > called_on, true) AND called_on + 14 <= game_end AS is_judged
          FROM followed)
    GROUP BY game_id, inactive_days""")

CHURN_MIGRATION_SQL = with_source_ctes(f"""
    WITH status AS ({STATUS})
    SELECT gone.game_id AS from_game, other.game_id AS to_game, count(*) AS movers,
           count(*) FILTER (other.first_date > gone.last_date) AS first_timers,
           churned_players, movers / churned_players AS share
    FROM status gone
    JOIN status other ON other.player_id = gone.player_id AND other.last_date > gone.last_date
    JOIN ({OVERVIEW}) o ON o.game_id = gone.game_id
    WHERE gone.is_churned GROUP BY from_game, to_game, churned_players""")

PLAYER_SURVIVAL_SQL = with_source_ctes(f"""
    WITH lives AS (
        SELECT game_id, (last_date - first_date)::INT AS days, is_churned FROM ({STATUS}))
    SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY game_id ORDER BY lifetime_days)
              AS survival
    FROM (SELECT game_id, t.days AS lifetime_days, count(*) AS at_risk,
                 count(*) FILTER (l.days = t.days AND is_churned) AS churned,
                 count(*) FILTER (l.days = t.days AND NOT is_churned) AS censored
          FROM (SELECT DISTINCT game_id, days FROM lives) t JOIN lives l USING (game_id)
          WHERE l.days >= t.days GROUP BY ALL)""")

# The sorted values whose percentiles the approximate job estimates.
FINAL_BALANCES_SQL = with_source_ctes(f"""
    SELECT game_id, is_churned, measure, list(x ORDER BY x) AS sorted_values
    FROM (SELECT game_id, is_churned,
                 unnest(['entry_balance', 'exit_balance', 'win_ratio']) AS measure,
                 unnest([entry_balance, exit_balance, win_ratio]) AS x
          FROM ({FINAL_ROWS}))
    WHERE x IS NOT NULL GROUP BY ALL""")

DAILY_PLAYER_FLOWS_SQL = with_source_ctes("""
    WITH calendar AS (
        SELECT game_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
        FROM daily GROUP BY game_id),
    states AS (
        SELECT game_id, day, player_id, min(date) = day AS is_new, max(date) >= day - 7 AS active,
               max(date) FILTER (date < day) >= day - 8 AS was_active
        FROM calendar JOIN daily_days USING (game_id) WHERE date <= day
        GROUP BY game_id, day, player_id)
    SELECT game_id, day AS date, count(*) FILTER (active) AS active_players,
           count(*) FILTER (NOT active) AS churned_players, count(*) FILTER (is_new) AS new_players,
           count(*) FILTER (active AND NOT was_active) AS won_back,
           count(*) FILTER (was_active AND NOT active) AS newly_churned
    FROM states GROUP BY ALL""")
