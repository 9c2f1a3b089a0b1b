"""Forecast daily active players from per-game moving averages and pooled weekly seasonality."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    transform,
    try_divide,
    weekday,
    when,
)

from reeltally.functions.numbers import group_total
from reeltally.keys import GAME_KEY, GAME_DAY_KEYS
from reeltally.operators.calendars import count_daily_players
from reeltally.operators.lookups import materialize_lookup
from reeltally.sources.scratch import materialize

HORIZON = 7
MIN_SPAN_DAYS = 34

# Window lengths, in days, of the moving averages blended into a forecast.
LEVEL_WINDOWS = (3, 7, 14, 28)

# A date without rows is treated as missing data and excluded from training if at most this
# fraction of the game's dates on that weekday are empty, regardless of player counts.
MAX_GAP_RATIO = 0.25


def forecast_dau(daily: DataFrame, min_span_days: int = MIN_SPAN_DAYS) -> DataFrame:
    """Forecast DAU for each game's held-out last week and return it alongside the actuals.

    The best mix of short and long moving averages depends on how noisy the counts are, so it is
    fitted on every earlier week of every game, by least squares weighted for Poisson noise.
    """
    dau_series = materialize(_build_dau_series(daily, min_span_days))
    history = dau_series.filter(col("date") <= col("origin"))
    empty_share = avg((col("actual") == 0).cast("int")).over(
        Window.partitionBy(GAME_KEY, weekday("date"))
    )
    is_observed = (col("actual") > 0) | (col("empty_share") > MAX_GAP_RATIO)
    history = history.withColumn("empty_share", empty_share)
    history = history.withColumn("observed", when(is_observed, col("actual")))

    weekday_factors = materialize_lookup(_compute_weekday_factors(history))

    def with_weekday_factor(df: DataFrame) -> DataFrame:
        weekday_df = df.withColumn("weekday", weekday("date"))
        return weekday_df.join(weekday_factors, [GAME_KEY, "weekday"], "left").fillna(
            1.0, "factor"
        )

    date_window = Window.partitionBy(GAME_KEY).orderBy("date")
    deseasonalized = try_divide("observed", "factor")
    moving_avgs = [
        avg(deseasonalized).over(date_window.rowsBetween(1 - days, 0))
        for days in LEVEL_WINDOWS
    ]
    levels = array(
        *(coalesce(*moving_avgs[i:], lit(0.0)) for i in range(len(moving_avgs)))
    )
    forecast_dates = sequence(date_add("made_on", 1), date_add("made_on", HORIZON))
    features = with_weekday_factor(
        with_weekday_factor(history)
        .select(
            GAME_KEY, "origin", col("date").alias("made_on"), levels.alias("levels")
        )
        .withColumn("date", explode(forecast_dates))
    ).withColumn("terms", transform("levels", lambda level: level * col("factor")))

    training = features.join(
        history.select(*GAME_DAY_KEYS, "observed").dropna(), GAME_DAY_KEYS
    )
    weights = _fit_blend_weights(training)
    forecast = sum(col("terms")[i] * weight for i, weight in enumerate(weights))
    return (
        features.filter(col("made_on") == col("origin"))
        .join(dau_series.select(*GAME_DAY_KEYS, "actual"), GAME_DAY_KEYS)
        .select(
            *GAME_DAY_KEYS, "actual", greatest(forecast, lit(0.0)).alias("forecast")
        )
    )


def _build_dau_series(daily: DataFrame, min_span_days: int) -> DataFrame:
    """Build a zero-filled DAU series with a forecast origin for each game with enough history."""
    game_window = Window.partitionBy(GAME_KEY)
    game_end = F.max("date").over(game_window)
    fill_until = coalesce(
        date_sub(lead("date").over(game_window.orderBy("date")), 1), "date"
    )
    return (
        count_daily_players(daily, "players")
        .withColumns(
            {
                "span": datediff(game_end, F.min("date").over(game_window)),
                "origin": date_sub(game_end, HORIZON),
                "until": fill_until,
            }
        )
        .filter(col("span") >= min_span_days)
        .select("*", posexplode(sequence("date", "until")).alias("days_on", "day"))
        .select(
            GAME_KEY,
            col("day").alias("date"),
            "origin",
            when(col("days_on") == 0, col("players")).otherwise(0).alias("actual"),
        )
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute each weekday's ratio of DAU to its centered 7-day average, pooled over all games.

    A game that is never active on a weekday gets factor 0 for it and is excluded from its pool.
    """
    centered_window = Window.partitionBy(GAME_KEY).orderBy("date").rowsBetween(-3, 3)
    is_active_weekday = col("empty_share") < 1
    centered_avg = avg(when(is_active_weekday, col("observed"))).over(centered_window)
    baseline = when(
        is_active_weekday & (count("observed").over(centered_window) == 7), centered_avg
    )
    pooled_factor = try_divide(
        group_total("seen", "weekday"), group_total("around", "weekday")
    )
    return (
        history.withColumn("around", baseline)
        .groupBy(GAME_KEY, weekday("date").alias("weekday"), "empty_share")
        .agg(
            F.sum(when(isnotnull("around"), col("observed"))).alias("seen"),
            F.sum("around").alias("around"),
        )
        .select(
            GAME_KEY,
            "weekday",
            when(is_active_weekday, pooled_factor).otherwise(0.0).alias("factor"),
        )
    )


def _fit_blend_weights(training: DataFrame) -> list[float]:
    """Fit the moving-average weights, or return equal weights if labels are absent or constant."""
    examples = materialize(
        training.select(
            "terms", "observed", (1 / (array_max("terms") + 1)).alias("weight")
        )
    )
    if not examples.agg(stddev_pop("observed")).first()[0]:
        return [1 / len(LEVEL_WINDOWS)] * len(LEVEL_WINDOWS)
    regression = LinearRegression(
        labelCol="observed",
        weightCol="weight",
        fitIntercept=False,
        regParam=1e-4,
        solver="normal",
    )
    model = regression.fit(examples.withColumn("features", array_to_vector("terms")))
    return [float(weight) for weight in model.coefficients]
