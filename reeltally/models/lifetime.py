"""Model player lifetime as a Markov chain over the exit types of successive active days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    isnull,
    lead,
    lit,
    sequence,
    transform,
    when,
)

from reeltally.functions.bins import EXIT_NAMES, exit_type
from reeltally.keys import GAME_KEY, PLAYER_DAY_KEYS
from reeltally.operators.calendars import player_window
from reeltally.operators.churn import with_cutoff
from reeltally.operators.lookups import game_end_dates

DEFAULT_STEPS = 50


def estimate_remaining_play_days(
    daily: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Estimate the expected remaining active days, up to ``steps``, per game and exit type.

    A day is classified by its lowest win ratio. Only transitions starting before the churn cutoff
    are counted, since later days are right-censored. The counts reduce each game to a 5x5
    transition matrix, which is then iterated within each row.
    """
    next_exit_type = lead("exit_type").over(player_window())
    daily_states = (
        daily.groupBy(*PLAYER_DAY_KEYS)
        .agg(exit_type(F.min("win_ratio")).alias("exit_type"))
        .withColumn("following", next_exit_type)
    )
    transitions = (
        with_cutoff(daily_states, game_end_dates(daily))
        .filter(col("date") < col("cutoff"))
        .groupBy(GAME_KEY, "exit_type")
        .agg(
            count("*").alias("player_days"),
            avg(isnull("following").cast("double")).alias("quit_rate"),
            array(
                *(
                    count_if(col("following") == name) / count("*")
                    for name in EXIT_NAMES
                )
            ).alias("chances"),
        )
    )

    zeros = lit([0.0] * len(EXIT_NAMES))
    game_window = Window.partitionBy(GAME_KEY)
    transition_matrix = array(
        *(
            coalesce(
                F.max(when(col("exit_type") == name, col("chances"))).over(game_window),
                zeros,
            )
            for name in EXIT_NAMES
        )
    )

    def update_expected_days(acc: Column, _: Column) -> Column:
        return transform(
            "matrix",
            lambda row: sum(row[i] * (1 + acc[i]) for i in range(len(EXIT_NAMES))),
        )

    expected_days = aggregate(sequence(lit(1), lit(steps)), zeros, update_expected_days)
    state_index = array_position(lit(EXIT_NAMES), col("exit_type")).cast("int")
    return transitions.withColumn("matrix", transition_matrix).select(
        GAME_KEY,
        "exit_type",
        "player_days",
        "quit_rate",
        element_at(expected_days, state_index).alias("expected_days"),
    )
