"""K-means player segmentation, as an alternative to the manually defined bins."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from reeltally.functions.bins import SPIN_BINS
from reeltally.functions.numbers import sum_or_zero
from reeltally.keys import GAME_KEY
from reeltally.operators.lookups import materialize_lookup
from reeltally.operators.segments import player_totals
from reeltally.sources.parallel import run_concurrently
from reeltally.sources.scratch import materialize

# A typical spin total for each of the dashboard's spin segments.
INITIAL_CENTROID_SPINS = (50, 300, 1250, 6000, 20000)
ITERATIONS = 20
MEASURES = ("play_days", "total_spins", "total_bet")

# Grid resolution for binning players before clustering, per standard deviation of each feature.
CELLS_PER_DEVIATION = 16


def spin_cut_points(
    totals: DataFrame,
    initial_centroids: tuple[float, ...] = INITIAL_CENTROID_SPINS,
    max_iterations: int = ITERATIONS,
) -> DataFrame:
    """Run k-means per game on the log of players' total spins, from fixed initial centroids.

    Players with equal totals are pre-aggregated. Each iteration updates the centroids of all games
    at once. In one dimension, unchanged segment sizes imply convergence, so the loop stops early.
    """
    points = materialize(
        totals.filter(F.col("total_spins").between(1, SPIN_BINS.edges[-1]))
        .groupBy(GAME_KEY, F.col("total_spins").cast("long").alias("total_spins"))
        .agg(count("*").alias("players"))
        .withColumn("log_spins", log("total_spins"))
    )
    segment_ids = range(len(initial_centroids))
    nearest_segment = _argmin(
        [F.abs(F.col("log_spins") - F.col(f"centre_{i}")) for i in segment_ids]
    )
    weights = [when(F.col("segment") == i, F.col("players")) for i in segment_ids]
    means = [F.sum(weight * F.col("log_spins")) / F.sum(weight) for weight in weights]
    sizes = [sum_or_zero(weight) for weight in weights]
    update_exprs = [
        *(
            coalesce(means[i], F.max(f"centre_{i}")).alias(f"centre_{i}")
            for i in segment_ids
        ),
        *(sizes[i].alias(f"size_{i}") for i in segment_ids),
        (array(*sizes) != array(*(F.max(f"size_{i}") for i in segment_ids))).alias(
            "changed"
        ),
    ]

    points_with_centroids = points.withColumns(
        {f"centre_{i}": lit(math.log(initial_centroids[i])) for i in segment_ids}
        | {f"size_{i}": lit(0).cast("long") for i in segment_ids}
    )
    for _ in range(max_iterations - 1):
        centroids = materialize_lookup(
            points_with_centroids.withColumn("segment", nearest_segment)
            .groupBy(GAME_KEY)
            .agg(*update_exprs)
        )
        points_with_centroids = points.join(centroids, GAME_KEY)
        if centroids.filter("changed").isEmpty():
            break

    player_count = F.sum("players")
    return points_with_centroids.groupBy(
        GAME_KEY, nearest_segment.alias("segment")
    ).agg(
        player_count.alias("players"),
        F.min("total_spins").alias("min_spins"),
        F.max("total_spins").alias("max_spins"),
        exp(F.sum(F.col("players") * F.col("log_spins")) / player_count).alias(
            "centre_spins"
        ),
    )


def cluster_players(daily_play: DataFrame, k: int = 5, n_init: int = 3) -> DataFrame:
    """Cluster players across all games with k-means on standardised log days, spins and bet.

    Only positive amounts are counted. Segments are numbered by ascending mean of the bet feature.
    """
    clipped_cols = {
        name: greatest(name, lit(0)) for name in ("daily_spin_cnt", "daily_total_bet")
    }
    players = materialize(
        player_totals(daily_play.withColumns(clipped_cols), exact_spins=True)
    )
    log_features = [log1p(least(name, lit(1e300))) for name in MEASURES]
    stats = players.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return players.withColumn("segment", lit(0))
    features = [
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(log_features, stats)
    ]

    centroids = _fit_centroids(players, features, k, n_init)
    cluster = _argmin(
        [
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    mean_bets = players.groupBy(cluster.alias("cluster")).agg(
        avg(features[-1]).alias("bet")
    )
    cluster_order = [row.cluster for row in mean_bets.orderBy("bet", "cluster").take(k)]
    return players.withColumn(
        "segment", (array_position(lit(cluster_order), cluster) - 1).cast("int")
    )


def _fit_centroids(
    df: DataFrame, features: list[Column], k: int, n_init: int
) -> list[list[float]]:
    """Run k-means ``n_init`` times and return the centroids with the lowest training cost.

    Points are pre-aggregated on a fine grid, with each cell represented by its mean and weighted by
    its count. This keeps the cost per iteration roughly independent of the number of players.
    """
    cells = materialize(
        df.groupBy(*(floor(x * CELLS_PER_DEVIATION) for x in features))
        .agg(array(*map(avg, features)).alias("mean"), count("*").alias("weight"))
        .select("mean", "weight")
    ).withColumn("features", array_to_vector("mean"))
    # Only the row solver handles having fewer distinct points than clusters.
    k_means = partial(
        KMeans, k=k, maxIter=100, tol=0.005, weightCol="weight", solver="row"
    )
    fit_tasks = [partial(k_means(seed=seed).fit, cells) for seed in range(n_init)]
    best_model = min(
        run_concurrently(df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _argmin(distances: list[Column]) -> Column:
    """Return the index of the smallest distance, breaking ties by lowest index."""
    distance_array = array(*distances)
    return (array_position(distance_array, array_min(distance_array)) - 1).cast("int")
