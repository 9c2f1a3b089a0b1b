"""Cohort retention: the share of players active on a given day who are active N days later.

A cohort includes every player active on its day, not only new players. A membership at index N
means the player was active exactly N days later, so rates can rise from one index to the next.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    unix_date,
    when,
)

from reeltally.functions import bitsets
from reeltally.functions.bins import RTP_BINS, SPIN_BINS
from reeltally.functions.numbers import group_total, sum_or_zero
from reeltally.keys import (
    COHORT_KEYS,
    COHORT_CELL_KEYS,
    GAME_KEY,
    PLAYER_KEYS,
    PLAYER_DAY_KEYS,
)
from reeltally.operators.calendars import (
    get_active_days,
    collect_active_dates,
    player_window,
    fill_missing_dates,
)

# Days covered by the stored matrix, and the maximum horizon allowed in a dashboard request.
STORED_HORIZON = 30
MAX_HORIZON = 69


def with_retention_rates(cells: DataFrame) -> DataFrame:
    """Add ``retention_rate`` as ``cohort_size`` relative to day 0. Drop cohorts with no day 0."""
    day0_size = group_total(
        when(col("day_index") == 0, col("cohort_size")), *COHORT_KEYS
    )
    with_rates = cells.withColumn("retention_rate", col("cohort_size") / day0_size)
    return with_rates.filter(col("retention_rate").isNotNull())


def deduplicate_memberships(memberships: DataFrame, **conditions: Column) -> DataFrame:
    """Deduplicate memberships, adding a flag per condition that is true if any duplicate meets it.

    One active day puts a player in many cohorts, and those rows are adjacent in the input. Packing
    them into one bitset word per player-day lets them be shuffled as a single row.
    """
    day_index = col("day_index")
    flag_bitsets = (
        bitsets.bitset_agg(when(cond, day_index)).alias(name)
        for name, cond in conditions.items()
    )
    flags = (bitsets.has_bit(name, day_index).alias(name) for name in conditions)
    return _deduplicate_with_bitsets(memberships, *flag_bitsets).select(
        *PLAYER_KEYS, "cohort_day", day_index, *flags
    )


def _deduplicate_with_bitsets(memberships: DataFrame, *aggregates: Column) -> DataFrame:
    """Return distinct memberships with their player-day's ``word``, ``bits`` and aggregates."""
    day_index = col("day_index")
    played_on = (unix_date("cohort_day").cast("long") + day_index).alias("played_on")
    bitset_words = memberships.groupBy(
        *PLAYER_KEYS, played_on, bitsets.word_base(day_index).alias("word")
    ).agg(bitsets.bitset_agg(day_index).alias("bits"), *aggregates)
    cohort_day = date_from_unix_date((col("played_on") - day_index).cast("int"))
    return bitsets.explode_bitset(bitset_words, "day_index").withColumn(
        "cohort_day", cohort_day
    )


def aggregate_cohort_cells(
    cohort_base: DataFrame, horizon: int = STORED_HORIZON
) -> DataFrame:
    """Compute ``cohort_size`` and ``n_rows`` per cell; ``n_rows`` sums to each game's row count.

    A cohort's rows beyond the horizon are collapsed before the shuffle into one cell with a null
    ``cohort_size``.
    """
    day_index = col("day_index")
    collapsed_keys = {
        "player_id": when(day_index <= horizon, col("player_id")),
        "day_index": least(day_index, lit(horizon + 1)),
    }
    is_first_in_word = day_index == bitsets.min_member(col("word"), col("bits"))
    return (
        _deduplicate_with_bitsets(
            cohort_base.withColumns(collapsed_keys), count("*").alias("n_rows")
        )
        .groupBy(*COHORT_CELL_KEYS)
        .agg(
            when(day_index <= horizon, count("*")).alias("cohort_size"),
            F.sum(when(is_first_in_word, col("n_rows"))).alias("n_rows"),
        )
    )


def build_retention_matrix(memberships: DataFrame) -> DataFrame:
    """Compute size and retention rate per cohort and day index from deduplicated memberships."""
    cells = memberships.groupBy(*COHORT_CELL_KEYS).agg(count("*").alias("cohort_size"))
    return with_retention_rates(cells)


def cohort_matrix(cohort_base: DataFrame, horizon: int = STORED_HORIZON) -> DataFrame:
    """Deduplicate upstream memberships and build the retention matrix up to the horizon."""
    return build_retention_matrix(
        deduplicate_memberships(cohort_base.filter(col("day_index") <= horizon))
    )


def compute_retention_curve(
    matrix: DataFrame, horizon: int = STORED_HORIZON
) -> DataFrame:
    """Aggregate each game's matrix into one retention curve, weighted by cohort size.

    Averaging a column of the matrix would skip its empty cells. Here a cohort counts at day N even
    if no players returned, unless that day is after the game's last cohort day.
    """
    day_index = col("day_index")
    cohort_size = col("cohort_size")
    cohort_age = datediff(
        F.max("cohort_day").over(Window.partitionBy(GAME_KEY)), "cohort_day"
    )
    cells = matrix.withColumn("reach", least(cohort_age, lit(horizon)))
    # Replicate each day-0 cell across the cohort's observable indexes to supply the denominator.
    last_index = when(day_index == 0, col("reach")).otherwise(day_index)
    return (
        cells.filter(day_index.between(0, col("reach")))
        .withColumn("day", explode(sequence(day_index, last_index)))
        .groupBy(GAME_KEY, "day")
        .agg(
            count_if(day_index == 0).alias("cohorts"),
            F.sum(when(day_index == 0, cohort_size)).alias("members"),
            sum_or_zero(when(day_index == col("day"), cohort_size)).alias("returned"),
        )
        .withColumnRenamed("day", "day_index")
        .withColumn("retention_rate", col("returned") / col("members"))
    )


def count_cohort_day1_players(cohort_base: DataFrame) -> DataFrame:
    """Count distinct day-0 and day-1 players per cohort. Both counts are 0 if day 0 is missing.

    Rows at other indexes only establish that the cohort exists, so they are collapsed before the
    shuffle. If empty cohorts are not needed, filter those rows out at the scan.
    """
    day_index = col("day_index")
    player_flags = cohort_base.groupBy(
        *COHORT_KEYS, when(day_index.isin(0, 1), col("player_id"))
    ).agg(
        bool_or(day_index == 0).alias("started"),
        bool_or(day_index == 1).alias("returned"),
    )
    day0_size = count_if("started")
    return player_flags.groupBy(*COHORT_KEYS).agg(
        day0_size.alias("players"),
        when(day0_size > 0, count_if("returned")).otherwise(0).alias("returned"),
    )


def derive_memberships(activity: DataFrame, horizon: int = STORED_HORIZON) -> DataFrame:
    """Derive cohort memberships from activity, using the ``cohort_base`` schema.

    Each active date is compared with only the player's next ``horizon`` active dates, so the cost
    per player-day is bounded regardless of history length.
    """
    candidate_dates = F.slice("dates", col("place") + 1, horizon + 1)
    return (
        collect_active_dates(activity)
        .select("*", posexplode("dates").alias("place", "cohort_day"))
        .select(*PLAYER_KEYS, "cohort_day", explode(candidate_dates).alias("later"))
        .select(
            *PLAYER_KEYS,
            "cohort_day",
            datediff("later", "cohort_day").alias("day_index"),
        )
        .filter(col("day_index") <= horizon)
    )


def build_new_player_matrix(
    activity: DataFrame, horizon: int = STORED_HORIZON
) -> DataFrame:
    """Compute day-N retention and rolling retention (day N or later) for new players.

    Every index up to the horizon or the game's last date has a row, even with no active players.
    """
    active_days = get_active_days(activity).withColumnRenamed(
        "first_date", "cohort_day"
    )
    # Days beyond the horizon only affect rolling retention, so group them into one cell.
    day_index = least(datediff("date", "cohort_day"), lit(horizon + 1)).alias(
        "day_index"
    )
    observed_cells = active_days.groupBy(*COHORT_KEYS, day_index).agg(
        count("*").alias("active"),
        count_if(isnull("next_date")).alias("leaving"),
        F.max("date").alias("latest"),
    )
    by_game = Window.partitionBy(GAME_KEY)
    by_index = Window.partitionBy(*COHORT_KEYS).orderBy("day_index")
    intervals = observed_cells.withColumn(
        "game_end", F.max("latest").over(by_game)
    ).select(
        *COHORT_KEYS,
        col("day_index").alias("seen_index"),
        "active",
        "leaving",
        least(datediff("game_end", "cohort_day"), lit(horizon)).alias("last_index"),
        lead("day_index").over(by_index).alias("next_index"),
        group_total("leaving", *COHORT_KEYS).alias("new_players"),
        F.sum("leaving").over(by_index).alias("left_so_far"),
    )
    interval_end = least(col("next_index") - 1, "last_index")
    filled_cells = intervals.filter(col("seen_index") <= horizon).withColumn(
        "day_index", explode(sequence("seen_index", interval_end))
    )
    is_observed = col("day_index") == col("seen_index")
    active = when(is_observed, col("active")).otherwise(0)
    remaining = col("new_players") - col("left_so_far")
    still_playing = remaining + when(is_observed, col("leaving")).otherwise(0)
    return filled_cells.select(
        *COHORT_CELL_KEYS,
        "new_players",
        active.alias("active_players"),
        still_playing.alias("still_playing"),
        (active / col("new_players")).alias("retention_rate"),
        (still_playing / col("new_players")).alias("rolling_rate"),
    )


def compute_lifetime_value(daily: DataFrame) -> DataFrame:
    """Compute cumulative bet and house win per new-player cohort and day index.

    Only rows with valid spins, stake and RTP contribute to the amounts, but any row can set a
    player's cohort day.
    """
    spins = col("spin_count")
    stake = col("avg_bet")
    rtp = col("rtp")
    in_valid_range = spins.between(1, SPIN_BINS.edges[-1]) & rtp.between(
        0, RTP_BINS.edges[-1]
    )
    bet = when(in_valid_range & (stake > 0) & (stake < math.inf), spins * stake)
    amounts = {"total_bet": bet, "house_win": bet * (1 - rtp)}
    daily_totals = (
        daily.groupBy(*PLAYER_DAY_KEYS)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumn("cohort_day", F.min("date").over(player_window()))
        .groupBy(*COHORT_KEYS, "date")
        .agg(
            count_if(col("date") == col("cohort_day")).alias("new_players"),
            *(sum_or_zero(name).alias(name) for name in amounts),
        )
    )
    running_window = Window.partitionBy(*COHORT_KEYS).orderBy("date")
    return (
        fill_missing_dates(daily_totals, COHORT_KEYS)
        .select(
            *COHORT_KEYS,
            datediff("date", "cohort_day").alias("day_index"),
            *(
                F.sum(name).over(running_window).alias(name)
                for name in ("new_players", *amounts)
            ),
        )
        .withColumn("value_per_player", col("house_win") / col("new_players"))
    )
