"""Source summaries: the source tables pre-aggregated to remove the player dimension.

The catalogs, betting metrics, cohort matrix, game end dates and source selection can all be
derived from one row per game, date and domain or day index. Summaries store that grain under the
source column names, so a refresh scans each source only once for all of these outputs.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reeltally.keys import DOMAIN_DAY_KEYS, GAME_KEY
from reeltally.operators.activity import betting_aggregates, daily_to_play_schema
from reeltally.operators.cohorts import aggregate_cohort_cells
from reeltally.sources.inputs import NORMAL_MODE, SOURCE_TABLES, Sources
from reeltally.sources.parallel import once
from reeltally.sources.scratch import materialize


def summarize_sources(sources: Sources) -> Sources:
    """Return table summaries, materialized on first use. ``n_rows`` counts source rows per group."""
    aggregates = [count("*").alias("n_rows"), F.max("loaded_at").alias("loaded_at")]
    aggregates += betting_aggregates()
    # Only some of these sums are published; widen the type so the others cannot overflow.
    decimal_spins = {"daily_spin_cnt": col("daily_spin_cnt").cast("decimal(28)")}

    def summarize_wide() -> DataFrame:
        mode = when(col("mode") == NORMAL_MODE, col("mode")).alias("mode")
        df = sources.mechanism_stats.withColumns(decimal_spins)
        return materialize(df.groupBy(*DOMAIN_DAY_KEYS, mode).agg(*aggregates))

    def summarize_daily() -> DataFrame:
        has_entry = F.max(when(col("login_count_d7") == 1, 1)).alias("login_count_d7")
        df = daily_to_play_schema(sources.player_daily, "login_count_d7", "loaded_at")
        return materialize(
            df.withColumns(decimal_spins)
            .groupBy(*DOMAIN_DAY_KEYS)
            .agg(has_entry, *aggregates)
        )

    def summarize_cohorts() -> DataFrame:
        return materialize(aggregate_cohort_cells(sources.cohort_base))

    loaders = dict(
        zip(
            SOURCE_TABLES,
            map(once, (summarize_wide, summarize_daily, summarize_cohorts)),
        )
    )
    return Sources(lambda name: loaders[name]())


def intake(summaries: Sources) -> DataFrame:
    """Return the row count and latest load timestamp per game and source table."""
    tables = [
        summaries.table(name).withColumn("table_name", lit(name))
        for name in SOURCE_TABLES
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
        .groupBy(GAME_KEY, "table_name")
        .agg(
            F.sum("n_rows").alias("n_rows"), F.max("loaded_at").alias("last_loaded_at")
        )
    )


def find_changed_games(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return games whose :func:`intake` statistics changed, including added and removed games."""
    unmatched = (
        previous.unionByName(current)
        .groupBy(*current.columns)
        .count()
        .filter("count = 1")
    )
    return unmatched.select(GAME_KEY).distinct()
