"""Segment players by engagement, measured in play days and spin count."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from reeltally.functions.bins import (
    PLAY_DAY_BINS,
    SPIN_BINS,
    STUDY_PLAY_DAY_BINS,
    STUDY_SPIN_BINS,
    Bins,
)
from reeltally.functions.numbers import (
    group_total,
    percent,
    round_half_even,
    sum_or_zero,
)
from reeltally.keys import BY_PLAYER, GAME_KEY, PLAYER_KEYS
from reeltally.operators.activity import spin_sum
from reeltally.operators.calendars import build_day_bitsets
from reeltally.operators.quantiles import ranked_cells, summarize
from reeltally.sources.scratch import materialize

PROFILE_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)
TOP_PERCENTS = (1, 5, 10, 50)
MARGIN_LABEL = "All"


def player_totals(play: DataFrame, exact_spins: bool = False) -> DataFrame:
    """Aggregate distinct play days, total spins and total bet per game and player."""
    sums = {"total_spins": spin_sum(exact_spins), "total_bet": F.sum("daily_total_bet")}
    return (
        build_day_bitsets(play, *(expr.alias(name) for name, expr in sums.items()))
        .groupBy(*BY_PLAYER)
        .agg(
            F.sum(bit_count("bits")).alias("play_days"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .select(*PLAYER_KEYS, "play_days", *sums)
    )


def with_segments(
    totals: DataFrame, day_bins: Bins = PLAY_DAY_BINS, spin_bins: Bins = SPIN_BINS
) -> DataFrame:
    """Add play-day and spin segment labels, which are null for totals outside the bins."""
    return totals.withColumns(
        {
            "day_seg": day_bins.label(day_bins.order("play_days")),
            "spin_seg": spin_bins.label(spin_bins.order("total_spins")),
        }
    )


def segment_cross(
    totals: DataFrame, day_bins: Bins = PLAY_DAY_BINS, spin_bins: Bins = SPIN_BINS
) -> DataFrame:
    """Return each non-empty segment with its share of the game's players and total bet."""
    return _aggregate_segments(totals, day_bins, spin_bins).select(
        GAME_KEY,
        day_bins.label("day_order").alias("day_seg"),
        spin_bins.label("spin_order").alias("spin_seg"),
        col("players").alias("player_count"),
        percent("players", "game_players", 2).alias("player_pct"),
        col("bet").alias("total_bet"),
        percent("bet", "game_bet", 2).alias("bet_pct"),
        round_half_even(col("bet") / col("players"), 0).alias("avg_bet_per_player"),
    )


def key_segments(
    totals: DataFrame,
    min_bet_pct: float = 1,
    day_bins: Bins = STUDY_PLAY_DAY_BINS,
    spin_bins: Bins = STUDY_SPIN_BINS,
) -> DataFrame:
    """Return segments whose rounded bet share exceeds ``min_bet_pct``, numbered in bin order."""
    bin_order_window = Window.partitionBy(GAME_KEY).orderBy(
        day_bins.order_of_label("day_seg"), spin_bins.order_of_label("spin_seg")
    )
    return (
        segment_cross(totals, day_bins, spin_bins)
        .filter(col("bet_pct") > min_bet_pct)
        .withColumn("position", row_number().over(bin_order_window))
        .select(
            GAME_KEY,
            "day_seg",
            "spin_seg",
            "position",
            "player_count",
            "player_pct",
            "bet_pct",
        )
    )


def segment_crosstab(
    totals: DataFrame,
    day_bins: Bins = STUDY_PLAY_DAY_BINS,
    spin_bins: Bins = STUDY_SPIN_BINS,
) -> DataFrame:
    """Build four crosstabs, one per ``measure``, with a column for each spin bin.

    Player count, player share and bet share include marginal totals and fill empty cells with 0.
    Bet per player has no marginal totals and leaves empty cells null.
    """
    spin_columns = [
        f"spins_{low + 1}_{high}" for low, high in pairwise(spin_bins.edges[:-1])
    ]
    spin_columns.append(f"spins_over_{spin_bins.edges[-2]}")
    pivot_conditions = {
        name: col("spin_order") == i for i, name in enumerate(spin_columns)
    }
    pivot_conditions["all_spins"] = lit(True)

    game_columns = [GAME_KEY, "game_players", "game_bet"]
    pivoted = (
        _aggregate_segments(totals, day_bins, spin_bins)
        .groupingSets(
            [[*game_columns, "day_order"], game_columns], *game_columns, "day_order"
        )
        .agg(
            *(
                sum_or_zero(when(condition, col(metric))).alias(f"{metric}_{name}")
                for name, condition in pivot_conditions.items()
                for metric in ("players", "bet")
            )
        )
    )

    def bet_per_player(name: str) -> Column:
        if name not in spin_columns:
            return lit(None).cast("double")
        return round_half_even(try_divide(f"bet_{name}", f"players_{name}"), 0)

    measures = {
        "players": lambda name: col(f"players_{name}").cast("double"),
        "player_pct": lambda name: percent(f"players_{name}", "game_players", 2),
        "bet_pct": lambda name: percent(f"bet_{name}", "game_bet", 2),
        "bet_per_player": bet_per_player,
    }
    day_seg = coalesce(day_bins.label("day_order"), lit(MARGIN_LABEL)).alias("day_seg")
    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            day_seg,
            *(build_expr(name).alias(name) for name in pivot_conditions),
        )
        for measure, build_expr in measures.items()
    ]
    return pivoted.select(GAME_KEY, inline(array(*measure_structs))).filter(
        (col("measure") != "bet_per_player") | (col("day_seg") != MARGIN_LABEL)
    )


def engagement_profile(
    totals: DataFrame, percentiles: tuple[int, ...] = PROFILE_PERCENTILES
) -> DataFrame:
    """Compute summary statistics and exact percentiles of players' play days and spins per game."""
    unpivoted = totals.unpivot(
        [GAME_KEY, "total_bet"], ["play_days", "total_spins"], "measure", "value"
    )
    quantile_specs = {f"p{pct}": ("value", pct / 100) for pct in percentiles}
    base_stats = {
        "total_players": count("*"),
        "total_bet": sum_or_zero("total_bet"),
        "n": count("value"),
        "mean_value": avg("value"),
        "std_value": stddev_samp("value"),
        "min_value": F.min("value").cast("double"),
    }
    aggregates = [column.alias(name) for name, column in base_stats.items()]
    aggregates.append(F.max("value").cast("double").alias("max_value"))
    return summarize(
        unpivoted, [GAME_KEY, "measure"], aggregates, quantile_specs
    ).select(GAME_KEY, "measure", *base_stats, *quantile_specs, "max_value")


def play_days_histogram(totals: DataFrame, max_bins: int = 15) -> DataFrame:
    """Count players by number of play days, keeping the lowest ``max_bins`` values per game."""
    bin_rank = row_number().over(Window.partitionBy(GAME_KEY).orderBy("play_days"))
    return (
        totals.groupBy(GAME_KEY, "play_days")
        .agg(count("*").alias("players"))
        .withColumn("place", bin_rank)
        .filter(col("place") <= max_bins)
        .drop("place")
    )


def segment_churn(totals: DataFrame, churn_status: DataFrame) -> DataFrame:
    """Aggregate churned players and their total bet per segment, for players in both inputs."""
    is_churned = col("is_churned")
    return (
        with_segments(totals)
        .dropna(subset=["day_seg", "spin_seg"])
        .join(churn_status.select(*PLAYER_KEYS, "is_churned"), BY_PLAYER)
        .groupBy(GAME_KEY, "day_seg", "spin_seg")
        .agg(
            count("*").alias("players"),
            count_if(is_churned).alias("churned_players"),
            (count_if(is_churned) / count("*")).alias("churn_rate"),
            sum_or_zero("total_bet").alias("total_bet"),
            sum_or_zero(when(is_churned, col("total_bet"))).alias("churned_bet"),
        )
    )


def bet_concentration(
    play: DataFrame, top_percents: tuple[int, ...] = TOP_PERCENTS
) -> DataFrame:
    """Compute the bet share of each game's top N% of players, counting positive bets only.

    Each top group holds N% of the players, rounded up; ties do not enlarge it.
    """
    # Floating-point sums are nondeterministic in the last digit, so materialize the totals
    # before ranking them in multiple passes.
    bets = materialize(
        play.filter(col("daily_total_bet") > 0)
        .groupBy(*PLAYER_KEYS)
        .agg(F.sum("daily_total_bet").alias("value"))
        .drop("player_id")
    )
    total, weight = col("total"), col("weight")

    def count_top_players(pct: Column | int) -> Column:
        return call_function("div", total * pct + 99, lit(100))

    cutoff_ranks = [total - count_top_players(pct) for pct in top_percents]
    n_above = total - col("below") - weight
    n_included = least(weight, col("top_players") - n_above)
    top_bet = F.sum(
        when(n_included == weight, col("amount")).when(
            n_included > 0, n_included * col("low")
        )
    )
    return (
        ranked_cells(bets.withColumn("weight", lit(1)), [GAME_KEY], cutoff_ranks)
        .withColumn("top_pct", explode(lit(list(top_percents))))
        .withColumn("top_players", count_top_players(col("top_pct")))
        .groupBy(GAME_KEY, "top_pct", "top_players")
        .agg(
            top_bet.alias("top_bet"),
            F.min(when(n_included > 0, col("low"))).alias("min_bet"),
            (top_bet / F.sum("amount")).alias("bet_share"),
        )
    )


def _aggregate_segments(
    totals: DataFrame, day_bins: Bins, spin_bins: Bins
) -> DataFrame:
    """Aggregate players and bet per segment. Players outside the bins count only in game totals."""
    return (
        totals.groupBy(
            GAME_KEY,
            day_bins.order("play_days").alias("day_order"),
            spin_bins.order("total_spins").alias("spin_order"),
        )
        .agg(count("*").alias("players"), sum_or_zero("total_bet").alias("bet"))
        .withColumns(
            {
                "game_players": group_total("players", GAME_KEY),
                "game_bet": group_total("bet", GAME_KEY),
            }
        )
        .dropna(subset=["day_order", "spin_order"])
    )
