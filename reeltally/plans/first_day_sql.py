"""DuckDB SQL for the first-day retention jobs."""

from reeltally.plans.common_sql import (
    GAP_SEGMENTS,
    RTP_SEGMENTS,
    SPIN_SEGMENTS,
    bins,
    even,
    with_source_ctes,
    pct,
)

OUTCOME = "if(back = 1, '留下(D+1)', '未留下')"


def build_day_history_query(days_table: str) -> str:
    """Build a query adding ``gap`` since the previous active day, ``is_entry`` and ``back``."""
    return f"""
    SELECT d.*, (d.date - before.date)::INT AS gap, coalesce(gap > 6, true) AS is_entry,
           (after.date IS NOT NULL)::INT AS back
    FROM {days_table} d
    ASOF LEFT JOIN {days_table} before
        ON before.game_id = d.game_id AND before.player_id = d.player_id AND before.date < d.date
    LEFT JOIN {days_table} after
        ON after.game_id = d.game_id AND after.player_id = d.player_id
           AND after.date = d.date + 1"""


WIDE_HISTORY = build_day_history_query("wide_days")
WIDE_ENTRIES = f"FROM ({WIDE_HISTORY}) JOIN wide_ends USING (game_id) WHERE is_entry"

LOGIN_ENTRIES = """
    SELECT *, spin_count AS spins,
           if(date < game_end, ((game_id, player_id, date + 1) IN (FROM daily_days))::INT, NULL)
               AS back
    FROM daily JOIN daily_ends USING (game_id) WHERE login_count_d7 = 1"""

LOGIN_OUTCOMES = (
    f"SELECT game_id, spins, rtp, back FROM ({LOGIN_ENTRIES}) WHERE date < game_end"
)

DASHBOARD_OUTCOMES = f"""
    {LOGIN_OUTCOMES}
    UNION ALL
    SELECT game_id, spins, rtp, back FROM ({WIDE_ENTRIES})
    WHERE date < game_end AND game_id NOT IN (SELECT game_id FROM daily)"""


def build_overview_query(outcomes_query: str) -> str:
    return f"""
    SELECT game_id, count(*) AS total_records, count(*) FILTER (back = 1) AS retained,
           count(*) FILTER (back = 0) AS not_retained,
           {pct("retained", "total_records", 2)} AS retention_pct,
           {even("avg(spins) FILTER (back = 1)", 2)} AS avg_spin_ret,
           {even("avg(spins) FILTER (back = 0)", 2)} AS avg_spin_not,
           {even("median(spins) FILTER (back = 1)", 2)} AS med_spin_ret,
           {even("median(spins) FILTER (back = 0)", 2)} AS med_spin_not,
           {even("avg(rtp) FILTER (back = 1)", 4)} AS avg_rtp_ret,
           {even("avg(rtp) FILTER (back = 0)", 4)} AS avg_rtp_not
    FROM ({outcomes_query}) GROUP BY game_id"""


def build_segments_query(
    outcomes_query: str, rtp_bin_filter: str = "spins IS NOT NULL"
) -> str:
    return f"""
    WITH outcomes AS ({outcomes_query}),
    binned AS (
        SELECT game_id, 'spin' AS seg_type, place, label, back, rtp
        FROM outcomes JOIN {bins(SPIN_SEGMENTS)} ON spins > lo AND spins <= hi
        UNION ALL
        SELECT game_id, 'rtp', place, label, back, NULL
        FROM outcomes JOIN {bins(RTP_SEGMENTS)} ON rtp > lo AND rtp <= hi WHERE {rtp_bin_filter})
    SELECT game_id, seg_type, place AS seg_order, label AS seg_label,
           count(*) FILTER (back = 1) AS retained, count(*) FILTER (back = 0) AS not_retained,
           {pct("retained", "count(*)", 2)} AS retention_pct,
           {even("avg(rtp) FILTER (back = 1)", 4)} AS avg_rtp_ret,
           {even("avg(rtp) FILTER (back = 0)", 4)} AS avg_rtp_not
    FROM binned GROUP BY game_id, seg_type, place, label"""


def build_bin_lists_query(
    segments_query: str, fields: str, spin_alias: str, rtp_alias: str
) -> str:
    """Build a query collecting each game's spin and RTP bins into two lists of ``fields`` structs."""
    return f"""
    SELECT game_id,
           coalesce(list(struct_pack({fields}, avg_rtp_ret, avg_rtp_not) ORDER BY seg_order)
                    FILTER (seg_type = 'spin'), []) AS {spin_alias},
           coalesce(list(struct_pack({fields}) ORDER BY seg_order)
                    FILTER (seg_type = 'rtp'), []) AS {rtp_alias}
    FROM ({segments_query}) GROUP BY game_id"""


OVERVIEW = build_overview_query(DASHBOARD_OUTCOMES)
SEGMENTS = build_segments_query(DASHBOARD_OUTCOMES)
STUDY_SEGMENTS = build_segments_query(WIDE_ENTRIES, "true")
REPORT_COUNTS = f"""retained, not_retained, total := retained + not_retained,
                    retention_pct := {pct("retained", "retained + not_retained", 1)}"""
PLAY_AGGREGATES = f"""{even("avg(spins)", 4)} AS avg_spin, {even("median(spins)", 4)} AS med_spin,
                   {even("avg(rtp)", 4)} AS avg_rtp, {even("median(rtp)", 4)} AS med_rtp"""

FDR_OVERVIEW_SQL = with_source_ctes(OVERVIEW)
FDR_SEGMENTS_SQL = with_source_ctes(SEGMENTS)

ENTRIES_BY_GAP_SQL = with_source_ctes(f"""
    SELECT game_id, player_id, date, spins, rtp, if(gap IS NULL, 'new', 'returning') AS player_type,
           gap AS gap_days, if(date < game_end, back, NULL) AS returned_next_day
    FROM ({WIDE_ENTRIES})""")

ENTRIES_UNCENSORED_SQL = with_source_ctes(f"""
    SELECT game_id, player_id, date, spins, rtp, total_bet, back AS returned_next_day
    FROM ({WIDE_ENTRIES})""")

ENTRIES_BY_LOGIN_COUNT_SQL = with_source_ctes(f"""
    SELECT game_id, player_id, date, spin_count, rtp, win_ratio, avg_bet, stay,
           back AS returned_next_day
    FROM ({LOGIN_ENTRIES})""")

FDR_COVERAGE_SQL = with_source_ctes(f"""
    SELECT game_id, count(*) AS entries, count(*) FILTER (date = game_end) AS censored,
           entries - censored AS computable, count(*) FILTER (back = 1) AS returned,
           computable - returned AS not_returned,
           {pct("returned", "computable", 1)} AS returned_pct,
           {pct("not_returned", "computable", 1)} AS not_returned_pct
    FROM ({LOGIN_ENTRIES}) GROUP BY game_id""")

FDR_OUTCOME_PROFILE_SQL = with_source_ctes(f"""
    SELECT game_id, {OUTCOME} AS outcome, count(*) AS entries, {PLAY_AGGREGATES},
           {even("avg(avg_bet)", 4)} AS avg_bet
    FROM ({LOGIN_ENTRIES}) WHERE date < game_end GROUP BY game_id, back""")

FDR_REPORT_JSON_SQL = with_source_ctes(f"""
    SELECT game_id,
           struct_pack(total_records, retained, not_retained, retention_pct, avg_spin_ret,
                       avg_spin_not, med_spin_ret, med_spin_not, avg_rtp_ret, avg_rtp_not)
               AS overview,
           coalesce(spin_list, []) AS spin_segments, coalesce(rtp_list, []) AS rtp_segments
    FROM ({build_overview_query(LOGIN_OUTCOMES)})
    LEFT JOIN ({build_bin_lists_query(build_segments_query(LOGIN_OUTCOMES), f"seg_label, seg_order, {REPORT_COUNTS}",
                          "spin_list", "rtp_list")})
    USING (game_id)""")

FIRST_DAY_OUTCOME_PROFILE_SQL = with_source_ctes(f"""
    SELECT game_id, {OUTCOME} AS outcome, count(*) AS player_days,
           {pct("count(*)", "any_value(game_entries)", 1)} AS pct,
           count(DISTINCT player_id) AS unique_players, {PLAY_AGGREGATES},
           {even("coalesce(sum(total_bet), 0)", 4)} AS total_bet
    FROM (SELECT *, count(*) OVER (PARTITION BY game_id) AS game_entries FROM ({WIDE_ENTRIES}))
    GROUP BY game_id, back""")

FIRST_DAY_SPIN_CSV_SQL = with_source_ctes(f"""
    SELECT *,
           {pct("entries", "sum(entries) OVER (PARTITION BY game_id, spin_seg)", 1)}
               AS pct_within_seg,
           {pct("entries", "sum(entries) OVER (PARTITION BY game_id, outcome)", 1)}
               AS pct_within_group
    FROM (SELECT game_id, label AS spin_seg, {OUTCOME} AS outcome, count(*) AS entries,
                 avg(rtp) AS avg_rtp
          FROM ({WIDE_ENTRIES}) JOIN {bins(SPIN_SEGMENTS)} ON spins > lo AND spins <= hi
          GROUP BY ALL)""")

FIRST_DAY_RTP_CSV_SQL = with_source_ctes(f"""
    SELECT *, {pct("entries", "sum(entries) OVER (PARTITION BY game_id, outcome)", 1)} AS pct
    FROM (SELECT game_id, label AS rtp_seg, {OUTCOME} AS outcome, count(*) AS entries
          FROM ({WIDE_ENTRIES}) JOIN {bins(RTP_SEGMENTS)} ON rtp > lo AND rtp <= hi
          GROUP BY ALL)""")

FIRST_DAY_OUTCOME_PIVOT_SQL = with_source_ctes(f"""
    SELECT game_id, seg_type, seg_order, seg_label, retained, not_retained,
           coalesce({pct("retained", "all_retained", 1)}, 0) AS share_ret,
           coalesce({pct("not_retained", "all_others", 1)}, 0) AS share_not,
           avg_rtp_ret, avg_rtp_not
    FROM (SELECT *, sum(retained) OVER w AS all_retained, sum(not_retained) OVER w AS all_others
          FROM ({STUDY_SEGMENTS}) WINDOW w AS (PARTITION BY game_id, seg_type))""")

FIRST_DAY_SUMMARY_JSON_SQL = with_source_ctes(
    build_bin_lists_query(
        STUDY_SEGMENTS,
        f"seg := seg_label, {REPORT_COUNTS}",
        "spin_retention",
        "rtp_retention",
    )
)

RETENTION_BY_PLAYER_TYPE_SQL = with_source_ctes(f"""
    SELECT game_id, player_type, entries,
           {pct("entries", "sum(entries) OVER (PARTITION BY game_id)", 1)} AS share_pct,
           retained, {pct("retained", "entries", 2)} AS retention_pct
    FROM (SELECT game_id, if(gap IS NULL, 'new', 'returning') AS player_type, count(*) AS entries,
                 sum(back)::BIGINT AS retained
          FROM ({WIDE_ENTRIES}) GROUP BY ALL)""")

RETENTION_BY_GAP_SQL = with_source_ctes(f"""
    SELECT game_id, label AS gap_seg, place AS seg_order, count(*) AS entries,
           sum(back)::BIGINT AS retained, {pct("retained", "entries", 2)} AS retention_pct
    FROM ({WIDE_HISTORY}) JOIN {bins(GAP_SEGMENTS)} ON gap > lo AND gap <= hi
    GROUP BY game_id, label, place""")

NEW_PLAYERS = f"""
    SELECT game_id, date, count(*) AS new_players, sum(back)::BIGINT AS returned,
           {pct("returned", "new_players", 1)} AS day1_pct
    FROM ({WIDE_HISTORY}) WHERE gap IS NULL GROUP BY game_id, date"""

NEW_PLAYER_DAILY_RETENTION_SQL = with_source_ctes(f"""
    SELECT *, min(day1_pct) OVER w AS min_pct, median(day1_pct) OVER w AS median_pct,
           max(day1_pct) OVER w AS max_pct
    FROM ({NEW_PLAYERS}) WINDOW w AS (PARTITION BY game_id)""")

RETENTION_DECOMPOSITION_SQL = with_source_ctes(f"""
    SELECT game_id, date, count(*) AS players, count(*) FILTER (is_entry) AS entry_players,
           count(*) FILTER (is_entry AND back = 1) AS entry_returned,
           count(*) FILTER (NOT is_entry) AS regular_players,
           count(*) FILTER (NOT is_entry AND back = 1) AS regular_returned,
           {pct("entry_players", "players", 1)} AS entry_share_pct,
           {pct("entry_returned", "entry_players", 1)} AS entry_pct,
           {pct("regular_returned", "regular_players", 1)} AS regular_pct
    FROM ({WIDE_HISTORY}) GROUP BY game_id, date""")

FDR_BY_DOMAIN_SQL = with_source_ctes(f"""
    WITH counts AS (
        SELECT game_id, domain, count(*) AS n,
               count(*) FILTER ((game_id, player_id, date + 1) IN (FROM daily_days)) AS back
        FROM daily JOIN daily_ends USING (game_id)
        WHERE login_count_d7 = 1 AND date < game_end GROUP BY game_id, domain),
    scored AS (
        SELECT *, back / n AS p, 1.959964::DOUBLE AS z, 1 + z * z / n AS shrink,
               (p + z * z / (2 * n)) / shrink AS centre,
               z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / shrink AS margin,
               sum(back) OVER (PARTITION BY game_id) AS game_back,
               sum(n) OVER (PARTITION BY game_id) AS game_n
        FROM counts)
    SELECT game_id, domain, n AS entries, back AS retained, {pct("back", "n", 2)} AS retention_pct,
           {even("(centre - margin) * 100", 2)} AS low_pct,
           {even("(centre + margin) * 100", 2)} AS high_pct,
           {pct("game_back", "game_n", 2)} AS game_pct
    FROM scored""")
