"""Detect anomalies in each game's daily metrics against a rolling baseline.

The baseline is a median and the spread a median absolute deviation (MAD), so one outlier, such as
a day with a missing feed, does not mask the next.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    shiftright,
    sort_array,
    transform,
    when,
)

from reeltally.keys import GAME_KEY, GAME_DAY_KEYS
from reeltally.operators.activity import betting_aggregates
from reeltally.operators.calendars import fill_missing_dates, count_daily_players

METRICS = ["player_count", "total_bet", "avg_rtp"]


def detect_metric_anomalies(
    play: DataFrame,
    lookback_days: int = 28,
    min_observations: int = 14,
    mad_threshold: float = 5,
) -> DataFrame:
    """Return each metric per game and date, with its trailing baseline and an anomaly ``status``.

    A date without rows has 0 players and null for the other metrics. The status is ``unknown`` if
    the value is null or the lookback window has fewer than ``min_observations`` values.
    """
    betting = play.groupBy(*GAME_DAY_KEYS).agg(*betting_aggregates())
    metrics = (
        count_daily_players(play, "player_count")
        .join(betting, GAME_DAY_KEYS)
        .select(*GAME_DAY_KEYS, *METRICS)
    )
    lookback_window = (
        Window.partitionBy(GAME_KEY, "metric")
        .orderBy("date")
        .rowsBetween(-lookback_days, -1)
    )
    history = col("past")
    baseline = col("baseline")
    deviation = col("value") - baseline
    threshold = mad_threshold * col("spread")
    status = (
        when(deviation.isNull(), "unknown")
        .when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
    )
    return (
        fill_missing_dates(metrics)
        .fillna(0, "player_count")
        .unpivot(GAME_DAY_KEYS, METRICS, "metric", "value")
        .withColumn("past", collect_list("value").over(lookback_window))
        .withColumn(
            "baseline",
            when(F.size(history) >= min_observations, _array_median(history)),
        )
        .withColumn(
            "spread",
            _array_median(transform(history, lambda value: F.abs(value - baseline))),
        )
        .withColumn("status", status.otherwise("ok"))
        .drop("past")
    )


def _array_median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
