"""Predict next-day return and churn with logistic regression, without look-ahead leakage."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    log1p,
    row_number,
    struct,
    weekday,
    when,
)

from reeltally.functions.bins import EXIT_TYPES, RTP_BINS, SPIN_BINS
from reeltally.functions.bitsets import bitset_agg
from reeltally.functions.dates import is_next_day
from reeltally.functions.numbers import clip
from reeltally.keys import GAME_KEY, PLAYER_KEYS, PLAYER_DAY_KEYS
from reeltally.operators.calendars import player_window, with_adjacent_dates
from reeltally.operators.churn import INACTIVE_DAYS
from reeltally.operators.lookups import game_end_dates
from reeltally.sources.scratch import materialize

HOLDOUT_DAYS = 14
RECENT_DAYS = 28
RIDGE_PENALTY = 1e-3


class FeatureCaps(NamedTuple):
    """Upper bounds for clipping features, so that outliers cannot dominate a linear model.

    No row is dropped. ``ratio`` applies to RTP and win ratio, and ``amount`` to stake and balance.
    """

    spins: float = 20_000
    ratio: float = 2
    amount: float = 1e7


DEFAULT_CAPS = FeatureCaps()


def build_player_day_history(daily: DataFrame) -> DataFrame:
    """Return one row per player-day with its metrics, adjacent dates and prior active day count.

    Duplicate rows for a player-day are aggregated by taking the maximum valid value of each metric.
    """
    spins, rtp = col("spin_count"), col("rtp")
    player_days = daily.groupBy(*PLAYER_DAY_KEYS).agg(
        bool_or(col("login_count_d7").eqNullSafe(1)).alias("is_entry"),
        F.max(when(spins.between(0, SPIN_BINS.edges[-1]), spins)).alias("spins"),
        F.max(when(rtp.between(0, RTP_BINS.edges[-1]), rtp)).alias("rtp"),
        *(F.max(name).alias(name) for name in ("avg_bet", "win_ratio", "exit_balance")),
    )
    return with_adjacent_dates(player_days).withColumn(
        "earlier_days", row_number().over(player_window()) - 1
    )


def build_entry_examples(daily: DataFrame) -> DataFrame:
    """Return distinct entry days with ``game_end`` and the ``returned_next_day`` label.

    Each game's last day is excluded because its label cannot be observed yet.
    """
    return (
        build_player_day_history(daily)
        .filter("is_entry")
        .join(game_end_dates(daily), GAME_KEY)
        .filter(col("date") < col("game_end"))
        .withColumn("returned_next_day", is_next_day("next_date", "date").cast("int"))
    )


def predict_next_day_return(
    daily: DataFrame, holdout_days: int = HOLDOUT_DAYS, caps: FeatureCaps = DEFAULT_CAPS
) -> DataFrame:
    """Train on each game's earlier entry days and predict return probability for the holdout."""
    features = {
        "log_spins": _clipped_log1p("spins", caps.spins),
        "log_spins_squared": _clipped_log1p("spins", caps.spins) ** 2,
        "no_spins": col("spins") == 0,
        "spins_missing": isnull("spins"),
        "capped_rtp": clip("rtp", 0, caps.ratio),
        "won": col("rtp") > 1,
        "capped_win_ratio": clip("win_ratio", 0, caps.ratio),
        "busted": col("win_ratio") < EXIT_TYPES[0].limit,
        "log_stake": _clipped_log1p("avg_bet", caps.amount),
        "log_balance": _clipped_log1p("exit_balance", caps.amount),
        "is_new": isnull("previous_date"),
        "log_gap": log1p(datediff("date", "previous_date")),
        "log_earlier_days": log1p("earlier_days"),
        "weekend_ahead": weekday("date").isin(3, 4, 5),
    }
    is_holdout = datediff("game_end", "date") <= holdout_days
    examples = build_entry_examples(daily).withColumn("is_scored", is_holdout)
    return _fit_and_score(
        examples, PLAYER_DAY_KEYS, features, "returned_next_day", "probability"
    )


def build_churn_examples(
    daily: DataFrame,
    inactive_days: int = INACTIVE_DAYS,
    caps: FeatureCaps = DEFAULT_CAPS,
) -> DataFrame:
    """Build activity features and the ``churned`` label for recently active players.

    Snapshots are taken one and two label windows before each game's end date.
    """
    label_window_days = inactive_days + 1
    days_ago = datediff("as_of", "date")
    spins = clip("spin_count", 0, caps.spins)
    is_past = days_ago >= 0

    def count_active_days(lookback_days: int) -> Column:
        return bit_count(
            bitset_agg(when(is_past & (days_ago < lookback_days), days_ago))
        )

    dated_win_ratio = when(
        is_past & isnotnull("win_ratio"), struct("date", "win_ratio")
    )
    return (
        daily.join(game_end_dates(daily), GAME_KEY)
        .withColumn("periods_back", explode(lit([1, 2])))
        .withColumn(
            "as_of", date_sub("game_end", col("periods_back") * label_window_days)
        )
        .filter(days_ago >= -label_window_days)
        .groupBy(*PLAYER_KEYS, "as_of", (col("periods_back") == 1).alias("is_scored"))
        .agg(
            bool_and(is_past).cast("int").alias("churned"),
            F.min(when(is_past, days_ago)).alias("days_away"),
            F.max(days_ago).alias("tenure"),
            count_active_days(7).alias("days_in_week"),
            count_active_days(RECENT_DAYS).alias("days_in_month"),
            avg(when(is_past, log1p(spins))).alias("mean_log_spins"),
            F.max(dated_win_ratio)["win_ratio"].alias("last_win_ratio"),
        )
        .filter(col("days_away") < RECENT_DAYS)
    )


def predict_churn_risk(
    daily: DataFrame,
    inactive_days: int = INACTIVE_DAYS,
    caps: FeatureCaps = DEFAULT_CAPS,
) -> DataFrame:
    """Score each game's recently active players as of the last date with observable churn labels.

    The model is trained on the snapshot one label window earlier, so all training labels were
    known by ``as_of``.
    """
    examples = build_churn_examples(daily, inactive_days, caps)
    features = {
        "days_away": col("days_away"),
        "log_days_away": log1p("days_away"),
        "log_tenure": log1p("tenure"),
        "log_days_in_week": log1p("days_in_week"),
        "log_days_in_month": log1p("days_in_month"),
        "single_visit": col("tenure") == col("days_away"),
        "mean_log_spins": col("mean_log_spins"),
        "capped_win_ratio": clip("last_win_ratio", 0, caps.ratio),
        "busted": col("last_win_ratio") < EXIT_TYPES[0].limit,
    }
    return _fit_and_score(
        examples, [*PLAYER_KEYS, "as_of"], features, "churned", "risk"
    )


def _clipped_log1p(col_name: str, cap: float) -> Column:
    return log1p(clip(col_name, 0, cap))


def _fit_and_score(
    examples: DataFrame,
    keys: list[str],
    features: Mapping[str, Column],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit on rows where ``is_scored`` is false and score the rest, filling null features with 0."""
    feature_cols = [
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in features.items()
    ]
    examples = materialize(
        examples.select(*keys, label_col, "is_scored", *feature_cols)
    )
    train_df = examples.filter(~col("is_scored"))
    holdout_df = examples.filter("is_scored")

    n_train, n_positive = train_df.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if n_positive in (0, n_train):
        # Fall back to a smoothed base rate if the training set is empty or has only one class.
        return holdout_df.select(
            *keys, label_col, lit((n_positive + 1) / (n_train + 2)).alias(output_col)
        )

    train_vectors = train_df.select(
        label_col, array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(
        labelCol=label_col, regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(train_vectors)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    log_odds = sum(terms, lit(model.intercept))
    return holdout_df.select(
        *keys, label_col, (1 / (1 + exp(-log_odds))).alias(output_col)
    )
