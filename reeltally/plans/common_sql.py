"""Shared helpers for the jobs' SQL, which DuckDB runs over views named after the tables.

The SQL computes each result as directly as possible, using joins and ``EXISTS`` over raw rows, and
defines its own constants, so that it shares no logic with the Spark code that it validates.
"""

DAY_SEGMENTS = ((0, 1, 3, 7, 14, 9999), ("1天", "2-3天", "4-7天", "8-14天", "15天+"))
SPIN_SEGMENTS = (
    (0, 100, 500, 2000, 10000, 99999999),
    ("1-100", "101-500", "501-2000", "2001-10000", "10000+"),
)
RTP_SEGMENTS = (
    (-0.001, 0.5, 0.8, 0.9, 0.95, 1, 1.1, 1.25, 9999),
    ("<50%", "50-80%", "80-90%", "90-95%", "95-100%", "100-110%", "110-125%", ">125%"),
)
GAP_SEGMENTS = (
    (6, 13, 20, 30, 60, 9999),
    ("7-13天", "14-20天", "21-30天", "31-60天", "60天+"),
)


def bins(segments: tuple[tuple, tuple], upper_bound: int | None = None) -> str:
    """Build a relation of ``place``, ``label``, ``lo`` and ``hi`` to join on ``lo < x <= hi``."""
    edges, labels = segments
    edges = (*edges[:-1], upper_bound or edges[-1])
    rows = ", ".join(
        f"({i}, '{label}', '{edges[i]}'::DOUBLE, '{edges[i + 1]}'::DOUBLE)"
        for i, label in enumerate(labels)
    )
    return f"(FROM (VALUES {rows}) b(place, label, lo, hi))"


def even(value: str, digits: int) -> str:
    return f"(round_even({_scale_for_rounding(value, digits)}, 0) / {10**digits} + 0.0)"


def away(value: str, digits: int) -> str:
    return f"(round({_scale_for_rounding(value, digits)}) / {10**digits} + 0.0)"


def _scale_for_rounding(value: str, digits: int) -> str:
    """Scale the value by ``10**digits`` and round off floating-point summation error."""
    return f"round(({value})::DOUBLE * {10**digits}, 6)"


def pct(numerator: str, denominator: str, digits: int) -> str:
    return even(f"({numerator}) / nullif({denominator}, 0) * 100", digits)


def exit_type_expr(ratio: str) -> str:
    return f"""CASE WHEN {ratio} < 0.1 THEN 'busted' WHEN {ratio} < 0.5 THEN 'heavy_loss'
                    WHEN {ratio} < 1 THEN 'light_loss' WHEN {ratio} >= 1 THEN 'profit'
                    ELSE 'unknown' END"""


def _nan_to_null(*column_names: str) -> str:
    return ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in column_names
    )


def with_source_ctes(body: str, registered_only: bool = False) -> str:
    """Build a complete query by prepending the shared source CTEs to ``body``."""

    def build_game_filter(source_kind: str) -> str:
        games_query = (
            f"SELECT game_id FROM game_sources WHERE source_kind = '{source_kind}'"
        )
        return f"WHERE game_id IN ({games_query})" if registered_only else ""

    return f"""
    WITH wide AS (
        SELECT * REPLACE ({_nan_to_null("daily_total_bet", "daily_avg_bet", "daily_rtp")})
        FROM mechanism_stats {build_game_filter("wide")}),
    daily AS (
        SELECT * REPLACE (
            {_nan_to_null("avg_bet", "rtp", "win_ratio", "entry_balance", "exit_balance")})
        FROM player_daily {build_game_filter("cohort")}),
    members AS (FROM cohort_base {build_game_filter("cohort")}),
    play AS (FROM wide WHERE mode = 'Normal'),
    wide_days AS (
        SELECT game_id, player_id, date, sum(daily_spin_cnt)::BIGINT AS spins,
               avg(daily_rtp) AS rtp, sum(daily_total_bet) AS total_bet
        FROM play GROUP BY ALL),
    daily_days AS (SELECT DISTINCT game_id, player_id, date FROM daily),
    wide_ends AS (SELECT game_id, max(date) AS game_end FROM play GROUP BY ALL),
    daily_ends AS (
        SELECT game_id, max(date) AS game_end, max(date) - 7 AS cutoff FROM daily GROUP BY ALL)
    SELECT * FROM ({body})"""
