"""Exact ranks and percentiles for groups too large for one task.

Spark's built-in ``percentile`` buffers a group's distinct values in one task's memory. This module
uses a coarse histogram to locate the buckets containing the target ranks and refines only those.
Each pass is a scan and an aggregation; the full set of values is never shuffled or sorted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    log1p,
    percentile,
    rint,
    signum,
    when,
)

from reeltally.functions.numbers import group_total
from reeltally.operators.lookups import materialize_lookup
from reeltally.sources.scratch import materialize

MAX_ROWS_PER_TASK = 200_000

# Buckets per log unit in the first pass, and per oversized bucket in each later pass.
BUCKETS_PER_LOG_UNIT = 64
BUCKETS_PER_SPLIT = 4_096


def ranked_cells(
    values: DataFrame,
    keys: Sequence[str],
    ranks: Sequence[Column],
    max_rows_in_one_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Refine a per-group histogram until each bucket with a target rank has one distinct value.

    ``values`` must have non-null keys, a ``value`` and its ``weight`` (row count). It is scanned
    repeatedly and must be deterministic. ``ranks`` are zero-based and may reference the group's
    ``total``.

    Each bucket has a row count (``weight``), minimum (``low``), maximum (``high``) and weighted
    sum (``amount``). ``below`` is the number of rows in the group's preceding buckets.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    below = col("below")
    contains_rank = reduce(
        or_, (rank.between(below, below + col("weight") - 1) for rank in ranks)
    )
    needs_split = contains_rank & (low < high)
    is_oversized = col("size") > max_rows_in_one_task
    coarse_bucket = rint(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    fine_bucket = when(
        is_oversized, rint((value - low) / (high - low) * BUCKETS_PER_SPLIT)
    )

    values = values.filter(value.isNotNull())
    buckets = _histogram(values.withColumn("below", lit(0)), keys, coarse_bucket)
    buckets = buckets.withColumn("total", group_total("weight", *keys))
    resolved_buckets = []
    while True:
        buckets = materialize(buckets)
        resolved_buckets.append(buckets.filter(~needs_split))
        ranges = materialize_lookup(
            buckets.filter(needs_split).withColumnRenamed("weight", "size")
        )
        values_in_range = values.join(ranges, list(keys)).filter(
            value.between(low, high)
        )
        buckets = _histogram(
            values_in_range, [*keys, "total"], fine_bucket.otherwise(value)
        )
        if ranges.filter(is_oversized).isEmpty():
            return reduce(DataFrame.unionByName, resolved_buckets, buckets)


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    percentiles: Mapping[str, tuple[str, float]],
    weight: str | None = None,
    max_rows_in_one_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Aggregate by non-null keys, adding exact, linearly interpolated percentiles.

    ``percentiles`` maps each output name to a (column, fraction) pair. ``weight`` is an optional
    frequency column for the percentiles. The input is materialized first, so pass only the
    required columns. Spark's built-in ``percentile`` is used when every group fits in one task.
    """
    rows = materialize(rows)
    grouped = rows.groupBy(*keys)
    frequency = col(weight) if weight else lit(1)
    fractions = sorted({fraction for _, fraction in percentiles.values()})

    if grouped.count().filter(col("count") > max_rows_in_one_task).isEmpty():
        # Request the same array for all percentiles of a column so they share an aggregation buffer.
        builtin_percentiles = [
            percentile(column, fractions, frequency)[fractions.index(fraction)].alias(
                name
            )
            for name, (column, fraction) in percentiles.items()
        ]
        return grouped.agg(*aggregates, *builtin_percentiles)

    measures = list(dict.fromkeys(column for column, _ in percentiles.values()))
    values = rows.select(
        *keys,
        frequency.alias("weight"),
        *(col(name).cast("double") for name in measures),
    ).unpivot([*keys, "weight"], measures, "ranked_column", "value")
    ranks = [
        round_fn(_position(fraction))
        for fraction in fractions
        for round_fn in (floor, ceil)
    ]
    exact_percentiles = (
        ranked_cells(values, [*keys, "ranked_column"], ranks, max_rows_in_one_task)
        .groupBy(*keys)
        .agg(*(_interpolate(*spec).alias(name) for name, spec in percentiles.items()))
    )
    return grouped.agg(*aggregates).join(exact_percentiles, list(keys), "left")


def _histogram(values: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Split value ranges into buckets. Each range is identified by its row offset, ``below``."""
    weight = col("weight")
    range_window = Window.partitionBy(*keys, "below").orderBy("low")
    return (
        values.groupBy(*keys, "below", bucket.alias("cell"))
        .agg(
            F.sum(weight).alias("weight"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum(weight * col("value")).alias("amount"),
        )
        .withColumn("below", col("below") + F.sum(weight).over(range_window) - weight)
        .drop("cell")
    )


def _position(fraction: float) -> Column:
    return (col("total") - 1) * fraction


def _interpolate(column: str, fraction: float) -> Column:
    is_target_column = col("ranked_column") == column
    position = _position(fraction)

    def value_at(rank: Column) -> Column:
        return F.max(when(is_target_column & (col("below") <= rank), col("low")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    upper_weight = F.max(when(is_target_column, position - floor(position)))
    return when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )
