"""DuckDB reference queries for the final state of the streaming per-player tables."""

from reeltally.plans.churn_sql import STATUS
from reeltally.plans.common_sql import with_source_ctes
from reeltally.plans.first_day_sql import WIDE_HISTORY

LIVE_CHURN_SQL = with_source_ctes(f"""
    SELECT game_id, player_id, last_date, (cutoff + 7 - last_date)::INT AS days_absent,
           min(exit_balance) AS exit_balance
    FROM ({STATUS}) JOIN daily USING (game_id, player_id)
    WHERE is_churned AND date = last_date GROUP BY ALL""")

LIVE_PLAY_SPELLS_SQL = with_source_ctes(f"""
    SELECT game_id, player_id, start_date, max(date) AS end_date, count(*) AS play_days,
           sum(spins)::BIGINT AS total_spins
    FROM (SELECT *, max(date) FILTER (is_entry)
                        OVER (PARTITION BY game_id, player_id ORDER BY date) AS start_date
          FROM ({WIDE_HISTORY}))
    GROUP BY ALL""")

LIVE_PLAYER_DAILY_SQL = with_source_ctes("""
    SELECT game_id, player_id, date, domain, spin_count, avg_bet, rtp, win_ratio, exit_balance,
           loaded_at
    FROM daily
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id, date, domain
        ORDER BY loaded_at DESC, spin_count DESC NULLS LAST, avg_bet DESC NULLS LAST,
                 rtp DESC NULLS LAST, win_ratio DESC NULLS LAST, exit_balance DESC NULLS LAST
    ) = 1""")
