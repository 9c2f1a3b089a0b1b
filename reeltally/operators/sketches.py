"""Approximate distinct counts and percentiles using bounded memory per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    struct,
    unix_date,
)

from reeltally.keys import COHORT_CELL_KEYS, DOMAIN_DAY_KEYS, GAME_KEY, GAME_DAY_KEYS
from reeltally.operators.activity import ACTIVE_WINDOWS
from reeltally.operators.cohorts import MAX_HORIZON, with_retention_rates
from reeltally.operators.segments import PROFILE_PERCENTILES

# 2**13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1.2%.
HLL_PRECISION = 13

# Approximate percentiles have a relative rank error of at most 1/2000.
RANK_ACCURACY = 2_000


def player_sketches(df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of players per date, game and domain, to store and merge later."""
    return df.groupBy(*DOMAIN_DAY_KEYS).agg(
        hll_sketch_agg("player_id", HLL_PRECISION).alias("players")
    )


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active players for each date that has a sketch.

    To restrict the estimates to specific domains, filter the sketches first.
    """
    date_window = Window.partitionBy(GAME_KEY).orderBy(unix_date("date"))
    daily_sketches = sketches.groupBy(*GAME_DAY_KEYS).agg(
        hll_union_agg("players").alias("players")
    )
    merged_sketch = hll_union_agg("players")
    estimates = [
        _estimate_cardinality(
            merged_sketch.over(date_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in ACTIVE_WINDOWS.items()
    ]
    return daily_sketches.select(*GAME_DAY_KEYS, *estimates)


def approx_cohort_matrix(
    cohort_base: DataFrame, horizon: int = MAX_HORIZON
) -> DataFrame:
    """Build the cohort matrix with approximate cohort sizes to avoid shuffling player IDs."""
    return with_retention_rates(
        cohort_base.filter(col("day_index").between(0, horizon))
        .groupBy(*COHORT_CELL_KEYS)
        .agg(
            _estimate_cardinality(hll_sketch_agg("player_id", HLL_PRECISION)).alias(
                "cohort_size"
            )
        )
    )


def approx_balance_quantiles(
    final_rows: DataFrame, percentiles: tuple[int, ...] = PROFILE_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of last-day balances and win ratios by game and churn status."""
    keys = [GAME_KEY, "is_churned"]
    measures = ["entry_balance", "exit_balance", "win_ratio"]
    fractions = [pct / 100 for pct in percentiles]
    summaries = [
        struct(
            count(name).alias("n"),
            percentile_approx(name, fractions, RANK_ACCURACY).alias("estimates"),
        ).alias(name)
        for name in measures
    ]
    estimate = get("summary.estimates", col("place")).alias("estimate")
    return (
        final_rows.groupBy(*keys)
        .agg(*summaries)
        .unpivot(keys, measures, "measure", "summary")
        .filter(col("summary.n") > 0)
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .select(*keys, "measure", "pct", "summary.n", estimate)
    )


def _estimate_cardinality(sketch: Column) -> Column:
    return greatest(hll_sketch_estimate(sketch), lit(1))
