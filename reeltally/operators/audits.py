"""Validate upstream flags, counts and cohort memberships against observed player activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dense_rank,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from reeltally.functions.bins import RTP_BINS, SPIN_BINS
from reeltally.functions.numbers import group_total, percent
from reeltally.keys import (
    BY_PLAYER_DAY,
    COHORT_KEYS,
    GAME_KEY,
    GAME_DAY_KEYS,
    PLAYER_KEYS,
    PLAYER_DAY_KEYS,
)
from reeltally.operators.calendars import player_window, with_activity_on
from reeltally.operators.cohorts import (
    STORED_HORIZON,
    deduplicate_memberships,
    derive_memberships,
)
from reeltally.operators.entries import ENTRY_WINDOW
from reeltally.operators.inspection import first_n_per_group
from reeltally.operators.lookups import game_end_dates, materialize_lookup
from reeltally.operators.skew import broadcast_or_skew_join
from reeltally.sources.scratch import materialize

# Upstream retention flags and their horizons in days.
FLAG_HORIZONS = {"d1": 1, "d7": 7}

STATUS_OK = "ok"


def build_stay_confusion_matrix(entries: DataFrame) -> DataFrame:
    """Cross-tabulate the upstream ``stay`` flag and actual next-day return, excluding nulls."""
    return (
        entries.dropna(subset=["stay", "returned_next_day"])
        .groupBy(GAME_KEY, "stay", "returned_next_day")
        .agg(count("*").alias("n"))
        .withColumn("pct", percent("n", group_total("n", GAME_KEY, "stay"), 1))
    )


def sample_entries_by_stay(daily: DataFrame, n_per_group: int = 5) -> DataFrame:
    """Sample entry days per game and ``stay`` value, setting ``next_date`` for next-day returns."""
    candidates = (
        daily.filter((col("login_count_d7") == 1) & col("stay").isin(0, 1))
        .select(GAME_KEY, "stay", "player_id", "date")
        .distinct()
    )
    sample = materialize_lookup(
        first_n_per_group(
            candidates, [GAME_KEY, "stay"], ["player_id", "date"], n_per_group
        )
    )
    next_day_returns = (
        daily.select(
            *PLAYER_KEYS,
            date_sub("date", 1).alias("date"),
            col("date").alias("next_date")
        )
        .join(sample, PLAYER_DAY_KEYS)
        .select(*candidates.columns, "next_date")
    )
    return (
        sample.unionByName(next_day_returns, allowMissingColumns=True)
        .groupBy(*candidates.columns)
        .agg(F.max("next_date").alias("next_date"))
    )


def build_login_stay_crosstab(daily: DataFrame, max_logins: int = 3) -> DataFrame:
    """Cross-tabulate ``stay`` and login counts up to ``max_logins``, with per-game percentages."""
    return (
        daily.filter(col("login_count_d7") <= max_logins)
        .groupBy(GAME_KEY, "login_count_d7", "stay")
        .agg(count("*").alias("n"))
        .withColumn("pct", percent("n", group_total("n", GAME_KEY), 1))
    )


def login_count_audit(daily: DataFrame) -> DataFrame:
    """Count rows by the upstream 7-day login count and the count recomputed from ``daily``.

    A game's first days serve only as lookback, since their upstream counts include earlier data.
    """
    lookback_days = ENTRY_WINDOW - 1
    day_window = player_window(unix_date("date"))
    observed_count = (
        col("nth_day")
        - F.min("nth_day").over(day_window.rangeBetween(-lookback_days, 0))
        + 1
    )
    counts_by_date = (
        daily.groupBy(*PLAYER_DAY_KEYS, "login_count_d7")
        .agg(count("*").alias("n_rows"))
        .withColumn("nth_day", dense_rank().over(day_window))
        .withColumn("observed_count", observed_count)
        .groupBy(*GAME_DAY_KEYS, "login_count_d7", "observed_count")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return (
        counts_by_date.withColumn(
            "game_start", F.min("date").over(Window.partitionBy(GAME_KEY))
        )
        .filter(datediff("date", "game_start") >= lookback_days)
        .groupBy(GAME_KEY, "login_count_d7", "observed_count")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def retention_flag_audit(flags: DataFrame, play: DataFrame) -> DataFrame:
    """Compare each retention flag with activity on its exact target date (null past the extract)."""
    flag_structs = [
        struct(
            lit(days).alias("horizon"),
            col(flag).alias("flag"),
            date_add("date", days).alias("date"),
        )
        for flag, days in FLAG_HORIZONS.items()
    ]
    unpivoted_flags = flags.select(*PLAYER_KEYS, inline(array(*flag_structs)))
    actual = when(col("date") <= col("game_end"), col("played"))
    return (
        with_activity_on(unpivoted_flags, col("date"), play, "played")
        .join(game_end_dates(play), GAME_KEY, "left")
        .groupBy(GAME_KEY, "horizon", "flag", actual.alias("actual"))
        .agg(count("*").alias("n_rows"))
    )


def cohort_base_audit(
    cohort_base: DataFrame, daily: DataFrame, horizon: int = STORED_HORIZON
) -> DataFrame:
    """Reconcile upstream memberships with those derived from ``daily``, per cohort."""
    upstream = cohort_base.filter(col("day_index") <= horizon)
    combined = upstream.withColumn("is_upstream", lit(True)).unionByName(
        derive_memberships(daily, horizon).withColumn("is_upstream", lit(False))
    )
    is_stored = col("stored")
    is_expected = col("expected")
    conditions = {
        "matched": is_stored & is_expected,
        "missing": ~is_stored,
        "unexpected": ~is_expected,
    }
    match_counts = (
        deduplicate_memberships(
            combined, stored=col("is_upstream"), expected=~col("is_upstream")
        )
        .groupBy(*COHORT_KEYS)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    duplicate_count = coalesce("count", lit(0)) - col("matched") - col("unexpected")
    return match_counts.join(
        upstream.groupBy(*COHORT_KEYS).count(), COHORT_KEYS, "left"
    ).select(*COHORT_KEYS, *conditions, duplicate_count.alias("repeated_rows"))


def with_verdicts(daily: DataFrame) -> DataFrame:
    """Add a ``verdict`` to raw ``player_daily`` rows: the first failed validation check, or ``ok``.

    If a player-day has several otherwise valid rows, all are flagged as duplicates, since the
    correct one cannot be determined.
    """
    validated = daily.withColumn("verdict", _row_rejection_reason())
    duplicate_keys = materialize(
        validated.filter(col("verdict").isNull())
        .groupBy(*BY_PLAYER_DAY)
        .count()
        .filter(col("count") > 1)
        .select(*PLAYER_DAY_KEYS, lit("repeated_day").alias("repeat"))
    )
    verdict = coalesce("verdict", "repeat", lit(STATUS_OK)).alias("verdict")
    return broadcast_or_skew_join(validated, duplicate_keys, ["date"], "left").select(
        *daily.columns, verdict
    )


def _row_rejection_reason() -> Column:
    valid_ranges = {
        "spin_count": (0, SPIN_BINS.edges[-1]),
        "rtp": (0, RTP_BINS.edges[-1]),
        "login_count_d7": (1, ENTRY_WINDOW),
        "avg_bet": (0, float("inf")),
        "exit_balance": (0, float("inf")),
    }
    is_missing = lit(False)
    is_out_of_range = lit(False)
    for name in [*valid_ranges, "win_ratio"]:
        is_missing |= isnull(name) | isnan(name)
    for name, (lower, upper) in valid_ranges.items():
        is_out_of_range |= ~col(name).between(lower, upper)
    return (
        when(coalesce("domain", lit("")) == "", "missing_domain")
        .when(is_missing, "missing_measure")
        .when(is_out_of_range, "out_of_range")
    )
