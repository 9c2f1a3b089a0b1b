"""Player churn analysis and metrics for the last active days before churn.

A game's cutoff is ``inactive_days`` before its last date. A player whose last date is before the
cutoff is churned; a player seen on or after the cutoff is active. Any row counts as activity.

``game_ends`` is a lookup from :func:`~reeltally.operators.lookups.game_end_dates`. Where it is
optional, passing it avoids an extra scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    dense_rank,
    explode,
    inline,
    isnull,
    lag,
    least,
    lit,
    posexplode_outer,
    product,
    struct,
    try_divide,
    unix_date,
    when,
)

from reeltally.functions import bitsets
from reeltally.functions.bins import EXIT_TYPES, UNKNOWN_EXIT, exit_name, exit_order
from reeltally.functions.numbers import (
    clip,
    group_total,
    percent,
    round_half_even,
    round_half_up,
    sum_or_zero,
)
from reeltally.keys import (
    BY_PLAYER,
    GAME_KEY,
    GAME_DAY_KEYS,
    PLAYER_KEYS,
    PLAYER_DAY_KEYS,
)
from reeltally.operators.calendars import (
    ActivityCalendars,
    get_active_days,
    player_window,
    latest_date,
    fill_missing_dates,
)
from reeltally.operators.lookups import game_end_dates
from reeltally.operators.quantiles import summarize
from reeltally.operators.skew import skew_join_by_player

INACTIVE_DAYS = 7
TREND_DAYS = 3
COMPARED_WAITS = (3, 7, 14, 21, 30)
FOLLOW_UP_DAYS = 14
SNAPSHOT_MEASURES = [
    "entry_balance",
    "exit_balance",
    "win_ratio",
    "spin_count",
    "avg_bet",
    "rtp",
    "free_game_count",
    "bonus_game_count",
]


def with_cutoff(
    rows: DataFrame, game_ends: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Add the ``game_end`` and ``cutoff`` columns."""
    return rows.join(game_ends, GAME_KEY).withColumn(
        "cutoff", date_sub("game_end", inactive_days)
    )


def churn_status(daily: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Return each player's first and last date, active day count, cutoff and ``is_churned``."""
    return churn_status_from_calendars(ActivityCalendars(daily), inactive_days)


def churn_status_from_calendars(
    calendars: ActivityCalendars, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Compute :func:`churn_status` from activity calendars shared with other analyses."""
    first_day = F.min(bitsets.min_member(col("word"), col("bits")))
    activity_ranges = calendars.words.groupBy(*BY_PLAYER).agg(
        date_from_unix_date(first_day).alias("first_date"),
        latest_date().alias("last_date"),
        F.sum(bit_count("bits")).alias("total_days"),
    )
    return with_cutoff(activity_ranges, calendars.game_ends, inactive_days).withColumn(
        "is_churned", col("last_date") < col("cutoff")
    )


def last_seen(daily: DataFrame) -> DataFrame:
    """Return each player's latest active date as ``last_date``."""
    return daily.groupBy(*PLAYER_KEYS).agg(F.max("date").alias("last_date"))


def churn_overview(players: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Count churned and active players per game, given one row per player with ``last_date``."""
    game_end = F.max("last_date").over(Window.partitionBy(GAME_KEY))
    total = F.sum("n_rows")
    churned = _count_rows_where(col("last_date") < col("cutoff"))
    return (
        players.groupBy(GAME_KEY, "last_date")
        .agg(count("*").alias("n_rows"))
        .withColumn("cutoff", date_sub(game_end, inactive_days))
        .groupBy(GAME_KEY)
        .agg(
            total.alias("total_players"),
            churned.alias("churned_players"),
            (total - churned).alias("active_players"),
            (churned / total).alias("churn_rate"),
            F.max("cutoff").alias("churn_cutoff"),
        )
    )


def compute_player_flows(
    daily: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return daily active and churned totals, with new, reactivated and newly churned counts.

    A player churns on the day after ``inactive_days`` of inactivity and is reactivated by their
    next row. The totals are running sums of the flows, which avoids replicating player-days for
    every date.
    """
    churn_lag = inactive_days + 1
    running_window = Window.partitionBy(GAME_KEY).orderBy("date")
    will_churn = coalesce(datediff("next_date", "date") > churn_lag, lit(True))
    daily_flows = (
        get_active_days(daily)
        .groupBy(*GAME_DAY_KEYS)
        .agg(
            count_if(isnull("previous_date")).alias("new_players"),
            count_if(datediff("date", "previous_date") > churn_lag).alias("won_back"),
            count_if(will_churn).alias("leaving"),
        )
    )
    churned = F.sum(col("newly_churned") - col("won_back")).over(running_window)
    return (
        fill_missing_dates(daily_flows)
        .fillna(0)
        .withColumn("newly_churned", lag("leaving", churn_lag, 0).over(running_window))
        .select(
            *GAME_DAY_KEYS,
            (F.sum("new_players").over(running_window) - churned).alias(
                "active_players"
            ),
            churned.alias("churned_players"),
            "new_players",
            "won_back",
            "newly_churned",
        )
    )


def exit_summary(
    daily: DataFrame,
    days: int = TREND_DAYS,
    inactive_days: int = INACTIVE_DAYS,
    game_ends: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each player's last rows before the cutoff into counts and sums by ``exit_type``.

    ``day_rank`` is 1 plus the number of the player's later rows before the cutoff, so rows with
    the same date tie and leave a gap in the ranking. It is derived from row counts per player-day
    to avoid running a window over the raw rows. ``came_back`` flags players seen again on or after
    the cutoff. The dashboard includes them; filter them out to analyze only churned players.
    """
    aggregates = {
        "n_rows": count("*"),
        "win_ratio_sum": F.sum("win_ratio"),
        "balance_sum": F.sum("exit_balance"),
        "balance_count": count("exit_balance"),
    }
    before_cutoff = col("date") < col("cutoff")
    # Rows on or after the cutoff only determine came_back, so collapse them to one per player.
    collapsed_keys = {
        "date": least("date", "cutoff"),
        "exit_order": when(before_cutoff, exit_order("win_ratio")),
    }
    player_day_totals = (
        with_cutoff(daily, game_ends or game_end_dates(daily), inactive_days)
        .withColumns(collapsed_keys)
        .groupBy(*PLAYER_DAY_KEYS, "cutoff", "exit_order")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
    )
    latest_first = player_window(unix_date("date").desc())
    later_dates_window = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    later_row_count = F.sum(when(before_cutoff, col("n_rows"))).over(later_dates_window)
    return (
        # Filtering on a plain rank lets Spark drop most older days before the shuffle by player.
        player_day_totals.withColumn("nth_date", dense_rank().over(latest_first))
        .filter(col("nth_date") <= days + 1)
        .withColumns(
            {
                "day_rank": coalesce(later_row_count, lit(0)) + 1,
                "came_back": count_if(~before_cutoff).over(later_dates_window) > 0,
            }
        )
        .filter(before_cutoff & (col("day_rank") <= days))
        .groupBy(
            GAME_KEY,
            col("day_rank").cast("int").alias("day_rank"),
            "came_back",
            exit_name("exit_order").alias("exit_type"),
        )
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def exit_types(summary: DataFrame) -> DataFrame:
    """Count each game's last rows by the four exit types. A null win ratio matches no type."""
    exit_type_counts = [
        struct(
            lit(exit_type.name).alias("exit_type"),
            lit(exit_type.label).alias("label"),
            _count_rows_where(col("exit_type") == exit_type.name).alias("player_count"),
        )
        for exit_type in EXIT_TYPES
    ]
    return (
        summary.filter(col("day_rank") == 1)
        .groupBy(GAME_KEY)
        .agg(
            array(*exit_type_counts).alias("kinds"), F.sum("n_rows").alias("last_rows")
        )
        .select(GAME_KEY, inline("kinds"), "last_rows")
        .withColumn("pct", percent("player_count", "last_rows", 2))
        .drop("last_rows")
    )


def last_days_trend(summary: DataFrame) -> DataFrame:
    """Return mean win ratio, mean balance and percentage of losing rows per game and day rank."""
    classified_count = _count_rows_where(col("exit_type") != UNKNOWN_EXIT)
    losing_count = classified_count - _count_rows_where(
        col("exit_type") == EXIT_TYPES[-1].name
    )
    mean_balance = try_divide(F.sum("balance_sum"), F.sum("balance_count"))
    return summary.groupBy(GAME_KEY, "day_rank").agg(
        F.sum("n_rows").alias("n_players"),
        round_half_up(try_divide(F.sum("win_ratio_sum"), classified_count), 4).alias(
            "avg_win_ratio"
        ),
        round_half_up(mean_balance, 2).alias("avg_exit_balance"),
        round_half_up(losing_count / F.sum("n_rows") * 100, 2).alias("pct_losing"),
    )


def compare_exit_types_by_outcome(summary: DataFrame) -> DataFrame:
    """Compare the last-row counts of churned and returning players for each exit type."""
    came_back = col("came_back")
    churned = col("churned_rows")
    return (
        summary.filter(col("day_rank") == 1)
        .groupBy(GAME_KEY, "exit_type")
        .agg(
            _count_rows_where(~came_back).alias("churned_rows"),
            _count_rows_where(came_back).alias("came_back_rows"),
        )
        .withColumns(
            {
                "churn_rate": churned / (churned + col("came_back_rows")),
                "churned_share": try_divide(churned, group_total(churned, GAME_KEY)),
            }
        )
    )


def last_day_snapshot(
    daily: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return all rows from each player's last date before the cutoff and last on or after it."""
    calendars = ActivityCalendars(daily)
    date = col("date")
    word = col("word")
    bits = col("bits")
    cutoff = unix_date("cutoff")
    pre_cutoff_bits = when(word < bitsets.word_base(cutoff), bits).when(
        word == bitsets.word_base(cutoff), bitsets.bits_below(bits, cutoff)
    )
    last_dates = (
        with_cutoff(calendars.words, calendars.game_ends, inactive_days)
        .groupBy(*BY_PLAYER)
        .agg(latest_date(pre_cutoff_bits).alias("before"), latest_date().alias("last"))
    )
    side = when(date == col("before"), "pre_cutoff").when(date == col("last"), "active")
    return (
        skew_join_by_player(daily, last_dates, row_counts=calendars.words)
        .select(*PLAYER_KEYS, side.alias("side"), "date", *SNAPSHOT_MEASURES)
        .dropna(subset=["side"])
    )


def final_day_rows(daily: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Return all rows from each player's last active date, with ``is_churned`` added."""
    calendars = ActivityCalendars(daily)
    status = churn_status_from_calendars(calendars, inactive_days).select(
        *PLAYER_KEYS, "last_date", "is_churned"
    )
    return (
        skew_join_by_player(daily, status, row_counts=calendars.words)
        .filter(col("date") >= col("last_date"))
        .select(*daily.columns, "is_churned")
    )


def summarize_last_day_balances(snapshot: DataFrame) -> DataFrame:
    """Summarize last-day balances on each side of the cutoff, with zero and low balance rates."""
    balance = col("exit_balance")
    pct_conditions = {
        "pct_profit": col("win_ratio") >= 1,
        "pct_zero": balance == 0,
        "pct_below_1": balance < 1,
        "pct_below_10": balance < 10,
    }
    measures = ["entry_balance", "exit_balance", "win_ratio"]
    summary = summarize(
        snapshot.select(GAME_KEY, "side", *measures),
        [GAME_KEY, "side"],
        [
            count("*").alias("n_rows"),
            avg("entry_balance").alias("avg_entry_balance"),
            avg("exit_balance").alias("avg_exit_balance"),
            *(
                percent(count_if(cond), count("*"), 1).alias(name)
                for name, cond in pct_conditions.items()
            ),
        ],
        {f"med_{measure}": (measure, 0.5) for measure in measures},
    )
    decimal_places = {
        "avg_entry_balance": 1,
        "med_entry_balance": 1,
        "avg_exit_balance": 1,
        "med_exit_balance": 1,
        "med_win_ratio": 3,
    }
    rounded = [
        round_half_even(name, scale).alias(name)
        for name, scale in decimal_places.items()
    ]
    return summary.select(GAME_KEY, "side", "n_rows", *rounded, *pct_conditions)


def compare_inactivity_thresholds(
    daily: DataFrame,
    waits: tuple[int, ...] = COMPARED_WAITS,
    follow_up: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Compare churn and reactivation rates for each ``inactive_days`` threshold in ``waits``.

    ``churned_players`` is the count as of the game's last date. ``judged`` counts churn events at
    least ``follow_up`` days before that date, and ``came_back`` counts those after which the
    player returned within ``follow_up`` days.
    """
    # Cap gaps beyond the largest threshold plus follow-up to bound the number of groups.
    gap = clip(datediff("next_date", "date"), 0, max(waits) + follow_up + 2).alias(
        "gap"
    )
    threshold = col("inactive_days")
    follow_up_end = col("inactive_days") + 1 + follow_up
    is_last_day = isnull("gap")
    is_evaluable = (is_last_day | (col("gap") > threshold + 1)) & (
        col("age") >= follow_up_end
    )
    churned = _count_rows_where(is_last_day & (col("age") > threshold))
    reactivated = _count_rows_where(is_evaluable & (col("gap") <= follow_up_end))
    return (
        get_active_days(daily)
        .groupBy(*GAME_DAY_KEYS, gap)
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "age", datediff(F.max("date").over(Window.partitionBy(GAME_KEY)), "date")
        )
        .withColumn("inactive_days", explode(lit(list(waits))))
        .groupBy(GAME_KEY, "inactive_days")
        .agg(
            churned.alias("churned_players"),
            (churned / _count_rows_where(is_last_day)).alias("churn_rate"),
            _count_rows_where(is_evaluable).alias("judged"),
            reactivated.alias("came_back"),
            try_divide(reactivated, _count_rows_where(is_evaluable)).alias(
                "came_back_rate"
            ),
        )
    )


def churn_migration(status: DataFrame) -> DataFrame:
    """Count each game's churned players by the other games they played afterwards.

    A player has one status row per game, so the collected list of later games is bounded by the
    size of the game catalog, and every element is a valid migration.
    """
    later_games_window = (
        Window.partitionBy("player_id")
        .orderBy(unix_date("last_date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    migrations = (
        status.withColumn(
            "later",
            collect_list(struct(GAME_KEY, "first_date")).over(later_games_window),
        )
        .filter("is_churned")
        .select(GAME_KEY, "last_date", posexplode_outer("later").alias("place", "to"))
    )
    # Count each churned player once per game: on their first migration, or their null row if none.
    game_pairs = migrations.groupBy(
        col(GAME_KEY).alias("from_game"), col("to.game_id").alias("to_game")
    ).agg(
        count("*").alias("movers"),
        count_if(col("to.first_date") > col("last_date")).alias("first_timers"),
        count_if(coalesce("place", lit(0)) == 0).alias("leavers"),
    )
    return (
        game_pairs.withColumn("churned_players", group_total("leavers", "from_game"))
        .filter(col("to_game").isNotNull())
        .withColumn("share", col("movers") / col("churned_players"))
        .drop("leavers")
    )


def compute_survival_curve(status: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of player lifetimes, treating active players as censored."""
    by_lifetime = Window.partitionBy(GAME_KEY).orderBy("lifetime_days")
    removed = col("churned") + col("censored")
    at_risk = (
        group_total(removed, GAME_KEY) - F.sum(removed).over(by_lifetime) + removed
    )
    survival = product(1 - col("churned") / col("at_risk")).over(by_lifetime)
    return (
        status.groupBy(
            GAME_KEY, datediff("last_date", "first_date").alias("lifetime_days")
        )
        .agg(
            count_if("is_churned").alias("churned"),
            count_if(~col("is_churned")).alias("censored"),
        )
        .select(
            GAME_KEY, "lifetime_days", at_risk.alias("at_risk"), "churned", "censored"
        )
        .withColumn("survival", survival)
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("n_rows")))
