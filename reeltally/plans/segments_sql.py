"""DuckDB SQL for the segment jobs."""

from reeltally.plans.common_sql import (
    DAY_SEGMENTS,
    SPIN_SEGMENTS,
    bins,
    even,
    with_source_ctes,
    pct,
)

TOTALS = """
    SELECT game_id, player_id, count(*) AS play_days, sum(spins)::BIGINT AS total_spins,
           sum(total_bet) AS total_bet
    FROM wide_days GROUP BY ALL"""


def build_segmented_players_query(
    max_days: int | None = None, max_spins: int | None = None
) -> str:
    return f"""
    SELECT t.*, d.label AS day_seg, s.label AS spin_seg,
           d.place AS day_place, s.place AS spin_place,
           count(*) OVER (PARTITION BY game_id) AS game_players,
           coalesce(sum(total_bet) OVER (PARTITION BY game_id), 0) AS game_bet
    FROM ({TOTALS}) t
    LEFT JOIN {bins(DAY_SEGMENTS, max_days)} d ON play_days > d.lo AND play_days <= d.hi
    LEFT JOIN {bins(SPIN_SEGMENTS, max_spins)} s ON total_spins > s.lo AND total_spins <= s.hi"""


def build_segment_totals_query(players_sql: str) -> str:
    return f"""
    SELECT game_id, day_seg, spin_seg, day_place, spin_place, n AS player_count,
           {pct("n", "game_players", 2)} AS player_pct, bet AS total_bet,
           {pct("bet", "game_bet", 2)} AS bet_pct, {even("bet / n", 0)} AS avg_bet_per_player
    FROM (SELECT game_id, day_seg, spin_seg, day_place, spin_place, game_players, game_bet,
                 count(*) AS n, coalesce(sum(total_bet), 0) AS bet
          FROM ({players_sql}) WHERE day_seg IS NOT NULL AND spin_seg IS NOT NULL GROUP BY ALL)"""


SEGMENT_MATRIX = f"SELECT * EXCLUDE (day_place, spin_place) FROM ({build_segment_totals_query(build_segmented_players_query())})"
STUDY_PLAYERS = build_segmented_players_query(999, 9999999)

SEGMENT_CROSS_SQL = with_source_ctes(SEGMENT_MATRIX)

PLAYER_TOTALS_SQL = with_source_ctes(
    f"SELECT * EXCLUDE (day_place, spin_place, game_players, game_bet) FROM ({build_segmented_players_query()})"
)

KEY_SEGMENTS_SQL = with_source_ctes(f"""
    SELECT game_id, day_seg, spin_seg,
           row_number() OVER (PARTITION BY game_id ORDER BY day_place, spin_place)::INT AS position,
           player_count, player_pct, bet_pct
    FROM ({build_segment_totals_query(STUDY_PLAYERS)}) WHERE bet_pct > 1""")

SEGMENT_CROSSTAB_SQL = with_source_ctes(f"""
    WITH binned AS (FROM ({STUDY_PLAYERS}) WHERE day_seg IS NOT NULL AND spin_seg IS NOT NULL),
    lines AS (FROM binned UNION ALL SELECT * REPLACE ('All' AS day_seg) FROM binned),
    cells AS (
        SELECT game_id, day_seg, col, game_players, game_bet,
               count(*) FILTER (col IN (spin_place, 5)) AS n,
               coalesce(sum(total_bet) FILTER (col IN (spin_place, 5)), 0) AS bet
        FROM (SELECT *, unnest(range(6)) AS col FROM lines) GROUP BY ALL),
    figures AS (
        SELECT *, 'players' AS measure, n::DOUBLE AS figure FROM cells
        UNION ALL SELECT *, 'player_pct', {pct("n", "game_players", 2)} FROM cells
        UNION ALL SELECT *, 'bet_pct', {pct("bet", "game_bet", 2)} FROM cells
        UNION ALL SELECT *, 'bet_per_player', {even("bet / nullif(n, 0)", 0)} FROM cells
                  WHERE day_seg <> 'All' AND col < 5)
    SELECT game_id, measure, day_seg,
           max(figure) FILTER (col = 0) AS spins_1_100,
           max(figure) FILTER (col = 1) AS spins_101_500,
           max(figure) FILTER (col = 2) AS spins_501_2000,
           max(figure) FILTER (col = 3) AS spins_2001_10000,
           max(figure) FILTER (col = 4) AS spins_over_10000,
           max(figure) FILTER (col = 5) AS all_spins
    FROM figures GROUP BY ALL""")

PERCENTILES = ", ".join(
    f"quantile_cont(x, {p / 100}) AS p{p}" for p in (10, 25, 50, 75, 90, 95, 99)
)

ENGAGEMENT_PROFILE_SQL = with_source_ctes(f"""
    SELECT game_id, measure, count(*) AS total_players, coalesce(sum(bet), 0) AS total_bet,
           count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           {PERCENTILES},
           max(x) AS max_value
    FROM (SELECT game_id, total_bet AS bet, unnest(['play_days', 'total_spins']) AS measure,
                 unnest([play_days, total_spins])::DOUBLE AS x
          FROM ({TOTALS}))
    GROUP BY ALL""")

PLAY_DAYS_HISTOGRAM_SQL = with_source_ctes(f"""
    SELECT game_id, play_days, count(*) AS players FROM ({TOTALS}) GROUP BY game_id, play_days
    QUALIFY rank() OVER (PARTITION BY game_id ORDER BY play_days) <= 15""")

SEGMENT_CHURN_SQL = with_source_ctes(f"""
    WITH fates AS (
        SELECT game_id, player_id, bool_and(date < cutoff) AS gone
        FROM daily JOIN daily_ends USING (game_id) GROUP BY ALL)
    SELECT game_id, day_seg, spin_seg, count(*) AS players,
           count(*) FILTER (gone) AS churned_players, avg(gone::INT) AS churn_rate,
           coalesce(sum(p.total_bet), 0) AS total_bet,
           coalesce(sum(p.total_bet) FILTER (gone), 0) AS churned_bet
    FROM ({build_segmented_players_query()}) p JOIN fates USING (game_id, player_id)
    WHERE day_seg IS NOT NULL AND spin_seg IS NOT NULL GROUP BY ALL""")

BET_CONCENTRATION_SQL = with_source_ctes("""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY bet DESC) AS place,
               count(*) OVER (PARTITION BY game_id) AS players,
               sum(bet) OVER (PARTITION BY game_id) AS game_bet
        FROM (SELECT game_id, player_id, sum(daily_total_bet) AS bet
              FROM play WHERE daily_total_bet > 0 GROUP BY ALL))
    SELECT game_id, top_pct, count(*) AS top_players, sum(bet) AS top_bet, min(bet) AS min_bet,
           sum(bet) / max(game_bet) AS bet_share
    FROM (SELECT *, unnest([1, 5, 10, 50]) AS top_pct FROM ranked)
    WHERE (place - 1) * 100 < players * top_pct GROUP BY ALL""")
