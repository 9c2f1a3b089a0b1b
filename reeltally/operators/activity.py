"""Player activity and betting aggregates: player-days, daily metrics and catalogs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from reeltally.functions.bins import RTP_BINS
from reeltally.functions.dates import utc_date
from reeltally.functions.numbers import sum_or_zero
from reeltally.keys import (
    BY_PLAYER_DAY,
    DOMAIN_DAY_KEYS,
    GAME_KEY,
    GAME_DAY_KEYS,
    PLAYER_DAY_KEYS,
)
from reeltally.operators.calendars import get_active_days, count_daily_players
from reeltally.operators.lookups import of_games
from reeltally.sources.inputs import NORMAL_MODE

# Window lengths, in days, for daily, weekly and monthly active player counts.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def spin_sum(exact: bool) -> Column:
    """Sum spin counts. An ``exact`` sum is a bigint and fails the job on overflow.

    Sums that are only binned or averaged use doubles, so extreme outliers cannot fail the job.
    Doubles remain exact far beyond the last bin edge.
    """
    return F.sum(col("daily_spin_cnt").cast("long" if exact else "double"))


def player_days(play: DataFrame, exact_spins: bool = False) -> DataFrame:
    """Aggregate each player-day across domains: total spins, total bet and unweighted mean RTP."""
    return play.groupBy(*PLAYER_DAY_KEYS).agg(
        spin_sum(exact_spins).alias("spins"),
        avg("daily_rtp").alias("rtp"),
        F.sum("daily_total_bet").alias("total_bet"),
    )


def daily_to_play_schema(daily: DataFrame, *extra_cols: str) -> DataFrame:
    """Map the cohort source to the wide source's schema. Total bet is spins times average bet."""
    return daily.select(
        *PLAYER_DAY_KEYS,
        "domain",
        col("spin_count").alias("daily_spin_cnt"),
        (col("spin_count") * col("avg_bet")).alias("daily_total_bet"),
        col("avg_bet").alias("daily_avg_bet"),
        col("rtp").alias("daily_rtp"),
        *extra_cols,
    )


def select_source_per_game(
    wide: DataFrame, cohort: DataFrame, games_with_play: DataFrame
) -> DataFrame:
    """Use the wide source, falling back to the cohort source for games without normal-mode play.

    ``games_with_play`` may be any DataFrame covering exactly the games with it; smaller is cheaper.
    """
    fallback = cohort.transform(
        of_games(games_with_play.select(GAME_KEY).distinct(), keep=False)
    )
    return wide.unionByName(fallback, allowMissingColumns=True)


def daily_players(play: DataFrame) -> DataFrame:
    """Count distinct players per date, game and domain."""
    return count_daily_players(play, "player_count", also_by=["domain"])


def betting_aggregates() -> list[Column]:
    """Return aggregate expressions for betting totals and unweighted means."""
    return [
        avg("daily_rtp").alias("avg_rtp"),
        F.sum("daily_total_bet").alias("total_bet"),
        avg("daily_avg_bet").alias("avg_bet"),
        F.sum("daily_spin_cnt").alias("total_spins"),
    ]


def daily_betting(play: DataFrame) -> DataFrame:
    """Aggregate betting metrics per date, game and domain."""
    return play.groupBy(*DOMAIN_DAY_KEYS).agg(*betting_aggregates())


def join_players_with_betting(players: DataFrame, betting: DataFrame) -> DataFrame:
    """Join daily player counts to betting metrics. The join is null-safe on domain."""
    keyed_dfs = [
        df.withColumn("key", struct(*DOMAIN_DAY_KEYS)) for df in (players, betting)
    ]
    return keyed_dfs[0].join(keyed_dfs[1].drop(*DOMAIN_DAY_KEYS), "key").drop("key")


def daily_metrics(play: DataFrame) -> DataFrame:
    """Compute distinct player counts and betting metrics per date, game and domain.

    Aggregating them separately keeps per-player sums out of the distinct count's shuffle.
    """
    return join_players_with_betting(daily_players(play), daily_betting(play))


def build_domain_catalog(play: DataFrame, daily: DataFrame) -> DataFrame:
    """List each game's distinct domains in either source, by exact match and including null."""
    return (
        play.select(GAME_KEY, "domain")
        .union(daily.select(GAME_KEY, "domain"))
        .distinct()
    )


def build_wide_catalog(mechanism_stats: DataFrame) -> DataFrame:
    """Build catalog rows for the wide source, spanning the dates with normal-mode play."""
    normal_play_date = when(col("mode") == NORMAL_MODE, col("date"))
    return mechanism_stats.groupBy(GAME_KEY).agg(
        F.min(normal_play_date).alias("date_from"),
        F.max(normal_play_date).alias("date_to"),
        lit(1).alias("has_wide"),
        lit(0).alias("has_cohort"),
    )


def build_cohort_catalog(cohort_base: DataFrame) -> DataFrame:
    """Build catalog rows for the cohort source, spanning the cohorts that have a day 0."""
    cohort_start = when(col("day_index") == 0, col("cohort_day"))
    return cohort_base.groupBy(GAME_KEY).agg(
        F.min(cohort_start).alias("date_from"),
        F.max(cohort_start).alias("date_to"),
        lit(0).alias("has_wide"),
        lit(1).alias("has_cohort"),
    )


def build_game_catalog(
    mechanism_stats: DataFrame, daily: DataFrame, cohort_base: DataFrame
) -> DataFrame:
    """List each game's date range, its sources, and whether first-day retention can be computed.

    Retention requires an entry day before the game's last date. ``daily`` takes precedence for the
    games it covers. In the wide source the first date is an entry day, so any two dates suffice.
    """
    wide_catalog = build_wide_catalog(mechanism_stats).withColumn(
        "wide_fdr", col("date_from") < col("date_to")
    )
    first_entry_date = F.min(when(col("login_count_d7") == 1, col("date")))
    daily_catalog = daily.groupBy(GAME_KEY).agg(
        lit(0).alias("has_wide"),
        lit(1).alias("has_cohort"),
        coalesce(first_entry_date < F.max("date"), lit(False)).alias("daily_fdr"),
    )
    has_fdr = coalesce(F.max("daily_fdr"), F.max("wide_fdr"), lit(False))
    return (
        wide_catalog.unionByName(
            build_cohort_catalog(cohort_base), allowMissingColumns=True
        )
        .unionByName(daily_catalog, allowMissingColumns=True)
        .groupBy(GAME_KEY)
        .agg(
            F.min("date_from").alias("date_from"),
            F.max("date_to").alias("date_to"),
            F.max("has_wide").alias("has_wide"),
            F.max("has_cohort").alias("has_cohort"),
            has_fdr.cast("int").alias("has_fdr"),
        )
    )


def count_rolling_active_players(df: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU for every date in each game's date range.

    Each active day starts an interval that ends after the window length or on the player's next
    active day, whichever is first. Emitting +1 at its start and -1 at its end makes each count a
    running sum, which avoids exploding player-days into one row per window day.
    """
    max_window_days = max(ACTIVE_WINDOWS.values())
    intervals = (
        get_active_days(df)
        .groupBy(
            *GAME_DAY_KEYS,
            least(datediff("next_date", "date"), lit(max_window_days)).alias("gap"),
        )
        .agg(count("*").alias("players"))
    )
    game_window = Window.partitionBy(GAME_KEY)
    deltas = [
        struct(lit(name).alias("window"), day.alias("date"), delta.alias("change"))
        for name, days in ACTIVE_WINDOWS.items()
        for day, delta in (
            (col("date"), col("players")),
            (date_add("date", least("gap", lit(days))), -col("players")),
        )
    ]
    running_window = game_window.orderBy("date")
    active_counts = (
        intervals.withColumn("game_end", F.max("date").over(game_window))
        .select(GAME_KEY, "game_end", inline(array(*deltas)))
        .filter(col("date") <= col("game_end"))
        .groupBy(GAME_KEY, "game_end", "date")
        .pivot("window", list(ACTIVE_WINDOWS))
        .agg(F.sum("change"))
        .select(
            *GAME_DAY_KEYS,
            coalesce(date_sub(lead("date").over(running_window), 1), "game_end").alias(
                "until"
            ),
            *(F.sum(name).over(running_window).alias(name) for name in ACTIVE_WINDOWS),
        )
    )
    return active_counts.select(
        GAME_KEY,
        explode(sequence("date", "until")).alias("date"),
        *ACTIVE_WINDOWS,
        try_divide("dau", "mau").alias("stickiness"),
    )


def weighted_rtp_rollup(play: DataFrame) -> DataFrame:
    """Compute bet-weighted and unweighted RTP by game and domain, by each alone, and overall.

    Only rows with a positive bet and an in-range RTP are included. At each grouping level, a player
    is counted only in their first (game, domain) pair per group. This makes distinct player counts
    additive, so the cube runs over pre-aggregated pairs instead of four copies of every player.
    """
    bet = col("daily_total_bet")
    rtp = col("daily_rtp")
    dimensions = [GAME_KEY, "domain"]
    measures = {
        "total_bet": bet,
        "total_win": bet * rtp,
        "rtp_sum": rtp,
        "n_rows": lit(1),
    }
    player_id_window = Window.partitionBy("player_id")
    previous_game = lag(GAME_KEY).over(player_id_window.orderBy(GAME_KEY))
    previous_domain = lag(struct("domain")).over(player_id_window.orderBy("domain"))
    # Levels must be listed in the order of the cube's grouping IDs.
    is_first = {
        "game_domain": lit(True),
        "game": ~previous_game.eqNullSafe(col(GAME_KEY)),
        "domain": ~previous_domain.eqNullSafe(struct("domain")),
        "total": previous_game.isNull(),
    }
    player_flags = {
        f"{level}_players": flag.cast("int") for level, flag in is_first.items()
    }
    pre_aggregated = (
        play.filter((bet > 0) & rtp.between(0, RTP_BINS.edges[-1]))
        .groupBy("player_id", *dimensions)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumns(player_flags)
        .groupBy(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in [*measures, *player_flags]))
    )
    grouping_id = F.grouping_id().cast("int")
    metrics = {
        "players": get(array(*map(F.sum, player_flags)), grouping_id),
        "total_bet": F.sum("total_bet"),
        "total_win": F.sum("total_win"),
        "weighted_rtp": F.sum("total_win") / F.sum("total_bet"),
        "plain_rtp": F.sum("rtp_sum") / F.sum("n_rows"),
    }
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            get(lit(list(is_first)), grouping_id).alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", *dimensions, *metrics)
    )


def late_row_restatement(play: DataFrame, allowed_delay_days: int = 1) -> DataFrame:
    """Compare originally published and current player and spin counts for dates with late data.

    A row is late if its UTC load date is more than ``allowed_delay_days`` after its event date.
    """
    delay = datediff(utc_date("loaded_at"), "date")
    is_on_time = delay <= allowed_delay_days
    per_player_day = play.groupBy(*PLAYER_DAY_KEYS).agg(
        count_if(~is_on_time).alias("late_rows"),
        F.max(delay).alias("delay"),
        bool_or(is_on_time).alias("published"),
        F.sum(when(is_on_time, col("daily_spin_cnt"))).alias("published_spins"),
        F.sum("daily_spin_cnt").alias("spins"),
    )
    return (
        per_player_day.groupBy(*GAME_DAY_KEYS)
        .agg(
            F.sum("late_rows").alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
            count_if("published").alias("published_players"),
            count("*").alias("final_players"),
            sum_or_zero("published_spins").alias("published_spins"),
            sum_or_zero("spins").alias("final_spins"),
        )
        .filter(col("late_rows") > 0)
    )


def get_latest_revisions(daily: DataFrame) -> DataFrame:
    """Keep the latest loaded row per player-day and domain, breaking ties by highest measures."""
    measures = ["spin_count", "avg_bet", "rtp", "win_ratio", "exit_balance"]
    return (
        daily.groupBy(*BY_PLAYER_DAY, "domain")
        .agg(F.max(struct("loaded_at", *measures)).alias("latest"))
        .select(
            *PLAYER_DAY_KEYS,
            "domain",
            *(f"latest.{name}" for name in [*measures, "loaded_at"]),
        )
    )
