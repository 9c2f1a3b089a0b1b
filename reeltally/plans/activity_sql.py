"""DuckDB SQL for the activity jobs."""

from reeltally.plans.common_sql import with_source_ctes

DAILY_AS_PLAY = """
    SELECT game_id, player_id, date, domain, spin_count AS daily_spin_cnt,
           spin_count * avg_bet AS daily_total_bet, avg_bet AS daily_avg_bet, rtp AS daily_rtp
    FROM daily"""

PLAY_OR_DAILY = f"""
    SELECT * EXCLUDE (mode, loaded_at) FROM play
    UNION ALL BY NAME
    ({DAILY_AS_PLAY} WHERE game_id NOT IN (SELECT game_id FROM play))"""


def build_metrics_query(source_query: str) -> str:
    return f"""
    SELECT date, game_id, domain, count(DISTINCT player_id) AS player_count,
           avg(daily_rtp) AS avg_rtp, sum(daily_total_bet) AS total_bet,
           avg(daily_avg_bet) AS avg_bet, sum(daily_spin_cnt)::BIGINT AS total_spins
    FROM ({source_query}) GROUP BY ALL"""


METRICS = build_metrics_query(PLAY_OR_DAILY)

DOMAINS = "SELECT game_id, domain FROM play UNION SELECT game_id, domain FROM daily"

GAMES = """
    WITH spanned AS (
        SELECT game_id, date FROM play
        UNION SELECT game_id, cohort_day FROM members WHERE day_index = 0),
    in_cohort AS (SELECT game_id FROM daily UNION SELECT game_id FROM members)
    SELECT game_id,
           (SELECT min(date) FROM spanned s WHERE s.game_id = g.game_id) AS date_from,
           (SELECT max(date) FROM spanned s WHERE s.game_id = g.game_id) AS date_to,
           (game_id IN (SELECT game_id FROM wide))::INT AS has_wide,
           (game_id IN (FROM in_cohort))::INT AS has_cohort,
           CASE WHEN game_id IN (SELECT game_id FROM daily)
                THEN game_id IN (SELECT game_id FROM daily JOIN daily_ends USING (game_id)
                                 WHERE login_count_d7 = 1 AND date < game_end)
                ELSE game_id IN (SELECT game_id FROM play GROUP BY ALL
                                 HAVING count(DISTINCT date) >= 2) END::INT AS has_fdr
    FROM (SELECT game_id FROM wide UNION FROM in_cohort) g"""

PLAYER_DAYS_SQL = with_source_ctes("FROM wide_days")
DAILY_METRICS_SQL = with_source_ctes(METRICS)
COHORT_SOURCE_DAILY_METRICS_SQL = with_source_ctes(build_metrics_query(DAILY_AS_PLAY))
DOMAIN_CATALOG_SQL = with_source_ctes(DOMAINS)
GAME_CATALOG_SQL = with_source_ctes(GAMES)

GAME_CATALOG_MERGE_SQL = with_source_ctes("""
    SELECT game_id, least(s.lo, u.lo) AS date_from, greatest(s.hi, u.hi) AS date_to,
           coalesce(s.found, 0) AS has_wide, coalesce(u.found, 0) AS has_cohort,
           CASE WHEN u.found IS NULL THEN 'kept' WHEN s.found IS NULL THEN 'inserted'
                ELSE 'merged' END AS action
    FROM (SELECT game_id, 1 AS found, min(date) FILTER (mode = 'Normal') AS lo,
                 max(date) FILTER (mode = 'Normal') AS hi FROM wide GROUP BY ALL) s
    FULL JOIN (SELECT game_id, 1 AS found, min(cohort_day) FILTER (day_index = 0) AS lo,
                      max(cohort_day) FILTER (day_index = 0) AS hi FROM members GROUP BY ALL) u
    USING (game_id)""")

DOMAIN_INSERT_IGNORE_SQL = with_source_ctes("""
    SELECT DISTINCT game_id, domain, 'wide' AS origin FROM play
    UNION ALL
    SELECT *, 'cohort'
    FROM (SELECT game_id, domain FROM daily EXCEPT SELECT game_id, domain FROM play)""")

ROLLING_ACTIVE_PLAYERS_SQL = with_source_ctes(f"""
    WITH active AS (SELECT DISTINCT game_id, player_id, date FROM ({PLAY_OR_DAILY})),
    calendar AS (
        SELECT game_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM active GROUP BY game_id)
    SELECT c.game_id, c.date,
           count(DISTINCT player_id) FILTER (a.date = c.date) AS dau,
           count(DISTINCT player_id) FILTER (a.date > c.date - 7) AS wau,
           count(DISTINCT player_id) AS mau,
           dau / nullif(mau, 0) AS stickiness
    FROM calendar c
    LEFT JOIN active a ON a.game_id = c.game_id AND a.date BETWEEN c.date - 29 AND c.date
    GROUP BY c.game_id, c.date""")

WEIGHTED_RTP_ROLLUP_SQL = with_source_ctes("""
    SELECT ['game_domain', 'game', 'domain', 'total'][grouping(game_id, domain) + 1] AS level,
           game_id, domain, count(DISTINCT player_id) AS players,
           sum(daily_total_bet) AS total_bet, sum(daily_total_bet * daily_rtp) AS total_win,
           total_win / total_bet AS weighted_rtp, avg(daily_rtp) AS plain_rtp
    FROM play WHERE daily_total_bet > 0 AND daily_rtp BETWEEN 0 AND 9999
    GROUP BY CUBE (game_id, domain) HAVING count(*) > 0""")

LATE_ROW_RESTATEMENT_SQL = with_source_ctes("""
    SELECT game_id, date, count(*) FILTER (delay > 1) AS late_rows,
           max(delay)::INT AS max_delay_days,
           count(DISTINCT player_id) FILTER (delay <= 1) AS published_players,
           count(DISTINCT player_id) AS final_players,
           coalesce(sum(daily_spin_cnt) FILTER (delay <= 1), 0)::BIGINT AS published_spins,
           coalesce(sum(daily_spin_cnt), 0)::BIGINT AS final_spins
    FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE - date AS delay FROM play)
    GROUP BY game_id, date HAVING late_rows > 0""")

DAILY_METRIC_ALERTS_SQL = with_source_ctes(f"""
    WITH days AS (
        {build_metrics_query(f"SELECT * REPLACE (NULL AS domain) FROM ({PLAY_OR_DAILY})")}),
    calendar AS (
        SELECT game_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM days GROUP BY game_id),
    series AS (
        SELECT game_id, date, unnest(['player_count', 'total_bet', 'avg_rtp']) AS metric,
               unnest([coalesce(player_count, 0)::DOUBLE, total_bet, avg_rtp]) AS value
        FROM calendar LEFT JOIN days USING (game_id, date)),
    earlier AS (
        SELECT game_id, a.date, metric, b.value AS past, median(b.value) OVER w AS baseline
        FROM series a JOIN series b USING (game_id, metric)
        WHERE a.date - b.date BETWEEN 1 AND 28
        WINDOW w AS (PARTITION BY game_id, a.date, metric) QUALIFY count(b.value) OVER w >= 14),
    norms AS (
        SELECT game_id, date, metric, baseline, median(abs(past - baseline)) AS spread
        FROM earlier GROUP BY game_id, date, metric, baseline)
    SELECT game_id, date, metric, value, baseline, spread,
           CASE WHEN value IS NULL OR baseline IS NULL THEN 'unknown'
                WHEN value - baseline > 5 * spread THEN 'high'
                WHEN baseline - value > 5 * spread THEN 'low' ELSE 'ok' END AS status
    FROM series LEFT JOIN norms USING (game_id, date, metric)""")
