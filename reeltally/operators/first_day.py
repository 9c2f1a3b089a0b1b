"""First-day retention (FDR): how entry-day activity relates to next-day retention.

``entries`` come from :mod:`reeltally.operators.entries` and include ``spins``, ``rtp`` and a 0/1
``returned_next_day``. An entry is a player-day, so one player can be counted several times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from reeltally.functions.bins import (
    NOT_RETAINED,
    RETAINED,
    RTP_BINS,
    SPIN_BINS,
    Bins,
    outcome_label,
)
from reeltally.functions.nesting import list_or_empty, collect_sorted_structs
from reeltally.functions.numbers import (
    group_total,
    percent,
    round_half_even,
    sum_or_zero,
    wilson_interval,
)
from reeltally.keys import BY_PLAYER, GAME_KEY
from reeltally.operators.quantiles import summarize

# Maps each outcome's column suffix to its returned_next_day value.
OUTCOMES = {"ret": 1, "not": 0}


def overview(entries: DataFrame) -> DataFrame:
    """Compute retention per game, with spin and RTP statistics for each outcome.

    Entries are pre-aggregated by spin count to reduce the input to the median calculation.
    """
    spin_counts = entries.groupBy(GAME_KEY, "returned_next_day", "spins").agg(
        count("*").alias("entries"),
        F.sum(col("spins").cast("double")).alias("spin_sum"),
        count("spins").alias("spin_count"),
        F.sum("rtp").alias("rtp_sum"),
        count("rtp").alias("rtp_count"),
        *(
            _when_outcome(flag, "spins").alias(f"spins_{suffix}")
            for suffix, flag in OUTCOMES.items()
        ),
    )
    mean_aggs = [
        try_divide(
            F.sum(_when_outcome(flag, f"{measure}_sum")),
            F.sum(_when_outcome(flag, f"{measure}_count")),
        ).alias(f"avg_{measure}_{suffix}")
        for measure in ("spin", "rtp")
        for suffix, flag in OUTCOMES.items()
    ]
    count_aggs = [
        F.sum("entries").alias("total_records"),
        sum_or_zero(_when_outcome(1, "entries")).alias("retained"),
    ]
    medians = {f"med_spin_{suffix}": (f"spins_{suffix}", 0.5) for suffix in OUTCOMES}
    return summarize(
        spin_counts, [GAME_KEY], count_aggs + mean_aggs, medians, weight="entries"
    ).select(
        GAME_KEY,
        "total_records",
        "retained",
        (col("total_records") - col("retained")).alias("not_retained"),
        percent("retained", "total_records", 2).alias("retention_pct"),
        *_round_columns(
            2, "avg_spin_ret", "avg_spin_not", "med_spin_ret", "med_spin_not"
        ),
        *_round_columns(4, "avg_rtp_ret", "avg_rtp_not"),
    )


def segments(
    entries: DataFrame, spin_bins: Bins = SPIN_BINS, rtp_bins: Bins = RTP_BINS
) -> DataFrame:
    """Compute retention for each non-empty spin bin and RTP bin in a single pass.

    RTP bins exclude entries with null spins. Mean RTP is reported only for spin bins.
    """
    is_spin_segment = col("seg_type") == "spin"
    binned = entries.select(
        GAME_KEY,
        "returned_next_day",
        col("rtp").alias("day_rtp"),
        spin_bins.order("spins").alias("spin"),
        when(col("spins").isNotNull(), rtp_bins.order("rtp")).alias("rtp"),
    ).unpivot(
        [GAME_KEY, "returned_next_day", "day_rtp"],
        ["spin", "rtp"],
        "seg_type",
        "seg_order",
    )
    segment_counts = (
        binned.dropna(subset=["seg_order"])
        .groupBy(GAME_KEY, "seg_type", "seg_order")
        .agg(
            *_outcome_counts(),
            *(
                when(is_spin_segment, avg(_when_outcome(flag, "day_rtp"))).alias(
                    f"avg_rtp_{suffix}"
                )
                for suffix, flag in OUTCOMES.items()
            ),
        )
    )
    label = when(is_spin_segment, spin_bins.label("seg_order")).otherwise(
        rtp_bins.label("seg_order")
    )
    return segment_counts.select(
        GAME_KEY,
        "seg_type",
        "seg_order",
        label.alias("seg_label"),
        "retained",
        "not_retained",
        percent("retained", col("retained") + col("not_retained"), 2).alias(
            "retention_pct"
        ),
        *_round_columns(4, "avg_rtp_ret", "avg_rtp_not"),
    )


def outcome_coverage(entries: DataFrame) -> DataFrame:
    """Count known and censored outcomes per game. Expects the last date to be censored (null)."""
    flag = col("returned_next_day")
    computable = count(flag)
    returned = count_if(flag == 1)
    not_returned = count_if(flag == 0)
    return entries.groupBy(GAME_KEY).agg(
        count("*").alias("entries"),
        count_if(flag.isNull()).alias("censored"),
        computable.alias("computable"),
        returned.alias("returned"),
        not_returned.alias("not_returned"),
        percent(returned, computable, 1).alias("returned_pct"),
        percent(not_returned, computable, 1).alias("not_returned_pct"),
    )


def retention_by_domain(entries: DataFrame) -> DataFrame:
    """Compute retention by entry-day domain, with a 95% Wilson interval and the game-wide rate.

    Many domains have small samples. A domain differs significantly from its game only if the
    game-wide rate falls outside its interval.
    """
    entry_count = col("entries")
    retained = col("retained")
    lower_bound, upper_bound = wilson_interval(retained, entry_count)
    return (
        entries.groupBy(GAME_KEY, "domain")
        .agg(count("*").alias("entries"), F.sum("returned_next_day").alias("retained"))
        .withColumns(
            {
                "retention_pct": percent(retained, entry_count, 2),
                "low_pct": round_half_even(lower_bound * 100, 2),
                "high_pct": round_half_even(upper_bound * 100, 2),
                "game_pct": percent(
                    group_total(retained, GAME_KEY),
                    group_total(entry_count, GAME_KEY),
                    2,
                ),
            }
        )
    )


def stake_profile(entries: DataFrame) -> DataFrame:
    """Summarize spins, RTP and mean ``avg_bet`` by game and outcome."""
    summary = _profile_by_outcome(
        entries, ["avg_bet"], [avg("avg_bet").alias("avg_bet")]
    )
    measures = _round_columns(
        4, "avg_spin", "med_spin", "avg_rtp", "med_rtp", "avg_bet"
    )
    return summary.select(GAME_KEY, "outcome", "entries", *measures)


def volume_profile(entries: DataFrame) -> DataFrame:
    """Summarize spins, RTP, distinct players and summed ``total_bet`` by game and outcome."""
    # Entries are already partitioned by player, so flagging each player's first row adds no shuffle.
    row_num = row_number().over(
        Window.partitionBy(*BY_PLAYER, "returned_next_day").orderBy("date")
    )
    summary = _profile_by_outcome(
        entries.withColumn("is_first", row_num == 1),
        ["is_first", "total_bet"],
        [
            count_if("is_first").alias("unique_players"),
            sum_or_zero("total_bet").alias("total_bet"),
        ],
    )
    return summary.select(
        GAME_KEY,
        "outcome",
        col("entries").alias("player_days"),
        percent("entries", group_total("entries", GAME_KEY), 1).alias("pct"),
        "unique_players",
        *_round_columns(4, "avg_spin", "med_spin", "avg_rtp", "med_rtp", "total_bet"),
    )


def bin_counts(
    entries: DataFrame, spin_bins: Bins = SPIN_BINS, rtp_bins: Bins = RTP_BINS
) -> DataFrame:
    """Pre-aggregate entries by spin bin, RTP bin and outcome for the spin and RTP distributions."""
    keys = [GAME_KEY, "returned_next_day", "spin_order", "rtp_order"]
    return (
        entries.withColumns(
            {"spin_order": spin_bins.order("spins"), "rtp_order": rtp_bins.order("rtp")}
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("entries"),
            F.sum("rtp").alias("rtp_sum"),
            count("rtp").alias("rtp_count"),
        )
        .withColumns(
            {
                "outcome": outcome_label("returned_next_day"),
                "spin_seg": spin_bins.label("spin_order"),
                "rtp_seg": rtp_bins.label("rtp_order"),
            }
        )
    )


def spin_distribution(counts: DataFrame) -> DataFrame:
    """Count entries per spin bin and outcome, with percentages of the bin and outcome totals."""
    return (
        counts.dropna(subset=["spin_seg"])
        .groupBy(GAME_KEY, "spin_seg", "outcome")
        .agg(
            F.sum("entries").alias("entries"),
            try_divide(F.sum("rtp_sum"), F.sum("rtp_count")).alias("avg_rtp"),
        )
        .withColumns(
            {
                "pct_within_seg": percent(
                    "entries", group_total("entries", GAME_KEY, "spin_seg"), 1
                ),
                "pct_within_group": percent(
                    "entries", group_total("entries", GAME_KEY, "outcome"), 1
                ),
            }
        )
    )


def rtp_distribution(counts: DataFrame) -> DataFrame:
    """Count entries per RTP bin and outcome, with the percentage of the outcome total."""
    return (
        counts.dropna(subset=["rtp_seg"])
        .groupBy(GAME_KEY, "rtp_seg", "outcome")
        .agg(F.sum("entries").alias("entries"))
        .withColumn(
            "pct", percent("entries", group_total("entries", GAME_KEY, "outcome"), 1)
        )
    )


def pivot_outcomes(
    spin_dist: DataFrame,
    rtp_dist: DataFrame,
    spin_bins: Bins = SPIN_BINS,
    rtp_bins: Bins = RTP_BINS,
) -> DataFrame:
    """Union the spin and RTP distributions and pivot outcomes into columns, one row per bin.

    An outcome with no entries gets a count and share of 0 and a null mean RTP.
    """

    def to_segment_schema(
        distribution: DataFrame, seg_type: str, bins: Bins, share_col: str
    ) -> DataFrame:
        label = col(f"{seg_type}_seg")
        return distribution.withColumns(
            {
                "seg_type": lit(seg_type),
                "seg_order": bins.order_of_label(label),
                "seg_label": label,
                "share": col(share_col),
            }
        )

    combined = to_segment_schema(
        spin_dist, "spin", spin_bins, "pct_within_group"
    ).unionByName(
        to_segment_schema(rtp_dist, "rtp", rtp_bins, "pct"), allowMissingColumns=True
    )
    keys = [GAME_KEY, "seg_type", "seg_order", "seg_label"]
    outcome = col("outcome")
    suffix = when(outcome == RETAINED, "ret").when(outcome == NOT_RETAINED, "not")
    pivoted = (
        combined.withColumn("suffix", suffix)
        .groupBy(*keys)
        .pivot("suffix", list(OUTCOMES))
        .agg(*(F.max(name).alias(name) for name in ("entries", "share", "avg_rtp")))
    )
    return pivoted.select(
        *keys,
        coalesce("ret_entries", lit(0)).alias("retained"),
        coalesce("not_entries", lit(0)).alias("not_retained"),
        *(
            coalesce(f"{name}_share", lit(0.0)).alias(f"share_{name}")
            for name in OUTCOMES
        ),
        *(
            round_half_even(f"{name}_avg_rtp", 4).alias(f"avg_rtp_{name}")
            for name in OUTCOMES
        ),
    )


def retention_summary(segments_df: DataFrame) -> DataFrame:
    """Build one report per game listing retention by spin bin and by RTP bin."""
    bin_lists = _collect_bin_lists(
        segments_df, [col("seg_label").alias("seg"), *_report_counts()]
    )
    return bin_lists.toDF(GAME_KEY, "spin_retention", "rtp_retention")


def study_report(game_overview: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Build one report per game with the overview and both bin lists, including order and totals."""
    return _with_overview(
        game_overview,
        game_overview.drop(GAME_KEY).columns,
        _collect_bin_lists(segments_df, ["seg_label", "seg_order", *_report_counts()]),
    )


def dashboard_report(game_overview: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Nest each game's stored overview and segments into the dashboard schema."""
    fields = ["seg_label", "retained", "not_retained", "retention_pct"]
    return _with_overview(
        game_overview, game_overview.columns, _collect_bin_lists(segments_df, fields)
    )


def _with_overview(
    game_overview: DataFrame, fields: list[str], bin_lists: DataFrame
) -> DataFrame:
    return (
        game_overview.select(GAME_KEY, struct(*fields).alias("overview"))
        .join(bin_lists, GAME_KEY, "left")
        .select(
            GAME_KEY,
            "overview",
            list_or_empty("spin_segments"),
            list_or_empty("rtp_segments"),
        )
    )


def _collect_bin_lists(segments_df: DataFrame, fields: list[Column | str]) -> DataFrame:
    """Collect each game's spin and RTP bins into sorted arrays. Spin bins include mean RTPs."""
    seg_type = col("seg_type")
    spin_fields = [*fields, "avg_rtp_ret", "avg_rtp_not"]
    return segments_df.groupBy(GAME_KEY).agg(
        collect_sorted_structs(spin_fields, ["seg_order"], seg_type == "spin").alias(
            "spin_segments"
        ),
        collect_sorted_structs(fields, ["seg_order"], seg_type == "rtp").alias(
            "rtp_segments"
        ),
    )


def _report_counts() -> list[Column | str]:
    total = col("retained") + col("not_retained")
    rate = percent("retained", total, 1)
    return [
        "retained",
        "not_retained",
        total.alias("total"),
        rate.alias("retention_pct"),
    ]


def _profile_by_outcome(
    entries: DataFrame, columns: list[str], aggregates: list[Column]
) -> DataFrame:
    common_aggs = [
        count("*").alias("entries"),
        avg("spins").alias("avg_spin"),
        avg("rtp").alias("avg_rtp"),
    ]
    keys = [GAME_KEY, "returned_next_day"]
    medians = {"med_spin": ("spins", 0.5), "med_rtp": ("rtp", 0.5)}
    projected = entries.select(*keys, "spins", "rtp", *columns)
    return summarize(projected, keys, common_aggs + aggregates, medians).withColumn(
        "outcome", outcome_label("returned_next_day")
    )


def _outcome_counts() -> list[Column]:
    flag = col("returned_next_day")
    return [
        count_if(flag == 1).alias("retained"),
        count_if(flag == 0).alias("not_retained"),
    ]


def _when_outcome(flag: int, measure: str) -> Column:
    return when(col("returned_next_day") == flag, col(measure))


def _round_columns(digits: int, *names: str) -> list[Column]:
    return [round_half_even(name, digits).alias(name) for name in names]
