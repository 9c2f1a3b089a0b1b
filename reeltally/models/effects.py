"""Estimate the separate effects of spin count and winning on next-day retention."""

from itertools import combinations_with_replacement, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    log2,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from reeltally.functions.bins import GAP_BINS, RTP_BINS, SPIN_BINS
from reeltally.functions.numbers import Z_95, clip
from reeltally.keys import GAME_KEY
from reeltally.models.classifiers import DEFAULT_CAPS, FeatureCaps
from reeltally.operators.lookups import materialize_lookup
from reeltally.sources.scratch import materialize

# The number of spins at which the base odds apply.
BASE_SPINS = 100
ODDS_COLUMNS = ("base_odds", "odds_per_spin_doubling", "odds_if_won")

# Newton's method converges quadratically, so the step after one this small would be negligible.
STEP_TOLERANCE = 1e-5
MAX_ITERATIONS = 100

RTP_STEP = 0.1


def fit_return_odds(entries: DataFrame) -> DataFrame:
    """Fit a per-game ridge logistic regression of next-day return on log2 spins and a win flag.

    All games are fitted together by Newton's method. Entries are pre-aggregated by feature values;
    each iteration sums the loss, gradient and Hessian per game and broadcasts only coefficients.
    """
    spins, rtp = col("spins"), col("rtp")
    feature_counts = materialize(
        entries.filter(
            spins.between(1, SPIN_BINS.edges[-1]) & rtp.between(0, RTP_BINS.edges[-1])
        )
        .groupBy(GAME_KEY, "spins", (rtp > 1).cast("double").alias("won"))
        .agg(count("*").alias("n"), F.sum("returned_next_day").alias("returned"))
    )
    zeros = lit([0.0] * len(ODDS_COLUMNS))
    # `beta` holds the candidate coefficients, and `best` those with the lowest loss so far.
    candidates = feature_counts.withColumns(
        {"beta": zeros, "best": zeros, "best_loss": lit(float("inf"))}
    )
    aggregates = _newton_aggregates()
    next_state = _newton_step()
    for _ in range(MAX_ITERATIONS):
        evaluated = candidates.groupBy(GAME_KEY, "beta", "best", "best_loss").agg(
            *aggregates
        )
        fits = materialize_lookup(evaluated.select(*next_state))
        if fits.filter(~col("converged")).isEmpty():
            odds = (
                exp(col("beta")[i]).alias(name) for i, name in enumerate(ODDS_COLUMNS)
            )
            return fits.select(GAME_KEY, "entries", *odds)
        candidates = feature_counts.join(fits, GAME_KEY)
    raise ArithmeticError(
        f"the return odds did not converge in {MAX_ITERATIONS} passes"
    )


def _newton_aggregates() -> list[Column]:
    """Return aggregates for the penalized loss, gradient and Hessian at ``beta``."""
    n, returned = col("n"), col("returned")
    x = [lit(1.0), log2(col("spins") / BASE_SPINS), col("won")]
    beta = [col("beta")[i] for i in range(len(x))]
    log_odds = sum(b * feature for b, feature in zip(beta, x))
    p = 1 / (1 + exp(-log_odds))
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return [
        F.sum(n).alias("entries"),
        (
            F.sum(n * softplus - returned * log_odds) + sum(b * b for b in beta) / 2
        ).alias("loss"),
        *(
            (F.sum((n * p - returned) * x[i]) + beta[i]).alias(f"g{i}")
            for i in range(len(x))
        ),
        *(
            (F.sum(n * p * (1 - p) * x[i] * x[j]) + int(i == j)).alias(f"h{i}{j}")
            for i, j in combinations_with_replacement(range(len(x)), 2)
        ),
    ]


def _newton_step() -> list[Column | str]:
    """Take a full Newton step if the loss improved, otherwise backtrack halfway to ``best``."""
    indices = range(len(ODDS_COLUMNS))
    hessian = [[col(f"h{min(i, j)}{max(i, j)}") for j in indices] for i in indices]
    gradient = [col(f"g{i}") for i in indices]
    determinant = _determinant(hessian)
    step = [
        _determinant([*hessian[:i], gradient, *hessian[i + 1 :]]) / determinant
        for i in indices
    ]

    beta, best = col("beta"), col("best")
    improved = col("loss") <= col("best_loss") * (1 + 1e-9)
    newton_beta = array(*(beta[i] - step[i] for i in indices))
    backtracked_beta = array(*((beta[i] + best[i]) / 2 for i in indices))
    return [
        GAME_KEY,
        "entries",
        when(improved, newton_beta).otherwise(backtracked_beta).alias("beta"),
        when(improved, beta).otherwise(best).alias("best"),
        least("loss", "best_loss").alias("best_loss"),
        (
            improved & (greatest(*(F.abs(delta) for delta in step)) < STEP_TOLERANCE)
        ).alias("converged"),
    ]


def _determinant(matrix: list[list[Column]]) -> Column:
    """Return the determinant of a 3x3 matrix, for Cramer's rule."""
    total = lit(0.0)
    for a, b, c in permutations(range(3)):
        product = matrix[0][a] * matrix[1][b] * matrix[2][c]
        total = total + product if (b - a) % 3 == 1 else total - product
    return total


def estimate_rtp_effect(
    examples: DataFrame, caps: FeatureCaps = DEFAULT_CAPS
) -> DataFrame:
    """Estimate the change in next-day retention per 10 percentage points of entry-day RTP.

    The raw slope is confounded: winners can afford to play longer, and engaged players both spin
    more and return more often. Entries are therefore stratified by game, spins (half log2 bins),
    average bet (log2 bins), inactivity gap and number of prior active days. ``adjusted_effect`` is
    the pooled within-stratum slope, with standard errors clustered by stratum. It is causal only to
    the extent that RTP is random within a stratum. RTP is clipped at ``caps.ratio`` so that a few
    jackpots do not dominate the slope; pass an infinite cap to disable this.

    Returns one row per game, plus an overall row with a null ``game_id``.
    """
    x = clip("rtp", 0, caps.ratio) / RTP_STEP
    y = col("returned_next_day")
    strata = (
        examples.filter((col("spins") > 0) & isnotnull("rtp"))
        .groupBy(
            GAME_KEY,
            floor(2 * log2("spins")).alias("spin_class"),
            floor(log2(clip("avg_bet", 0, caps.amount))).alias("stake_class"),
            GAP_BINS.order(datediff("date", "previous_date")).alias("gap_class"),
            ceil(log2(col("earlier_days") + 1)).alias("history_class"),
        )
        .agg(
            count("*").alias("n"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            (var_pop(x) * count("*")).alias("spread"),
            (covar_pop(x, y) * count("*")).alias("covariation"),
        )
    )
    ss_xx = col("spread")
    ss_xy = col("covariation")
    n, n_clusters = F.sum("n"), count_if(ss_xx > 0)
    slope = try_divide(F.sum(ss_xy), F.sum(ss_xx))
    squared_scores = (
        F.sum(ss_xy**2) - 2 * slope * F.sum(ss_xy * ss_xx) + slope**2 * F.sum(ss_xx**2)
    )
    variance = try_divide(
        F.abs(squared_scores) * n_clusters, (n_clusters - 1) * F.sum(ss_xx) ** 2
    )
    raw_ss_xx = F.sum("xx") - F.sum("x") ** 2 / n
    raw_ss_xy = F.sum("xy") - F.sum("x") * F.sum("y") / n
    margin = Z_95 * col("std_error")
    return (
        strata.rollup(GAME_KEY)
        .agg(
            n.alias("entries"),
            (F.sum("y") / n).alias("retention_rate"),
            when(raw_ss_xx > 1e-9 * n, raw_ss_xy / raw_ss_xx).alias("raw_effect"),
            slope.alias("adjusted_effect"),
            sqrt(variance).alias("std_error"),
        )
        .withColumns(
            {
                "ci_low": col("adjusted_effect") - margin,
                "ci_high": col("adjusted_effect") + margin,
            }
        )
    )
