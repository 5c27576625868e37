"""Huber regression of price on wind share, fitted for all markets at once.

The loss is quadratic for small residuals and linear beyond a threshold, so price spikes cannot
dominate it. It is minimised by damped Newton steps, with one aggregation per iteration. Points are
cached in monthly blocks and joined to the coefficients of each unconverged market, so a long
history is distributed across tasks and shuffled only once. A market has converged when a dual
bound proves its loss is within the tolerance of the minimum.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    make_ym_interval,
    min_by,
    posexplode,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from wattledger.errors import ConvergenceError
from wattledger.functions.clock import truncate_to_month
from wattledger.functions.columns import clamp
from wattledger.models.regression import MIN_PERIODS
from wattledger.operators.enrich import SBP
from wattledger.schemas import MARKET_KEY
from wattledger.sources.scratch import Scratch, cached, materialise

# Scale the Hessian weights of outliers. 1 gives a reweighted least squares step, which always descends;
# values near 0 give a Newton step, which converges fast. All factors are evaluated in the same pass.
_DAMPING_FACTORS = (1.0, 0.2, 0.02, 0.0002)
# Treat a mean loss this small as a perfect fit, which a relative tolerance cannot detect.
_LOSS_EPSILON = 1e-18


def fit_huber_lines(
    points: DataFrame,
    threshold: float = 10.0,
    tolerance: float = 5e-5,
    min_periods: int = MIN_PERIODS,
    max_passes: int = 100,
) -> DataFrame:
    """Fit a Huber regression per market and return its ``intercept``, ``slope`` and ``mean_loss``.

    ``points`` has one row per period, with its ``wind_pct`` and price. Markets with fewer than
    ``min_periods`` points or a constant wind share are skipped. Raises ``ConvergenceError`` if any
    fit has not converged after ``max_passes`` iterations.
    """
    point = struct(col("wind_pct").alias("x"), col(SBP).alias("y"))
    monthly = points.groupBy(*MARKET_KEY, truncate_to_month("date").alias("month")).agg(
        collect_list(point).alias("points")
    )
    converged = []
    with cached(monthly) as blocks, Scratch(points.sparkSession) as scratch:
        candidates = _fit_initial_least_squares(blocks, min_periods)
        for _ in range(max_passes):
            best_candidates = _select_best_candidate(candidates, blocks, threshold)
            current_fits = scratch.keep(
                best_candidates.withColumn("done", _has_converged(threshold, tolerance))
            )
            converged.append(current_fits.filter("done"))
            unconverged = current_fits.filter(~col("done"))
            if unconverged.isEmpty():
                break
            candidates = unconverged.select(
                *MARKET_KEY,
                "months",
                "centre",
                array(*map(_damped_newton_step, _DAMPING_FACTORS)).alias("lines"),
            )
        else:
            raise ConvergenceError(
                f"{unconverged.count()} lines were not proved optimal within {max_passes} passes"
            )
        final_fits = materialise(reduce(DataFrame.unionByName, converged))
    return final_fits.select(
        *MARKET_KEY,
        "periods",
        (col("level") - col("slope") * col("centre")).alias("intercept"),
        "slope",
        (col("loss") / col("periods")).alias("mean_loss"),
    )


def _line_struct(level: Column, slope: Column) -> Column:
    return struct(level.alias("level"), slope.alias("slope"))


def _fit_initial_least_squares(blocks: DataFrame, min_periods: int) -> DataFrame:
    """Fit each market's initial line, stored as a slope and its ``level`` at the mean wind share (``centre``)."""
    markets = (
        blocks.select(*MARKET_KEY, "month", inline("points"))
        .groupBy(*MARKET_KEY)
        .agg(
            ((count("*") >= min_periods) & (F.min("x") < F.max("x"))).alias("fittable"),
            struct(F.min("month").alias("first"), F.max("month").alias("last")).alias(
                "months"
            ),
            avg("x").alias("centre"),
            array(_line_struct(avg("y"), regr_slope("y", "x"))).alias("lines"),
        )
    )
    return markets.filter("fittable").drop("fittable")


def _select_best_candidate(
    candidates: DataFrame, blocks: DataFrame, threshold: float
) -> DataFrame:
    """Evaluate each market's candidate lines and return the aggregates of the one with the lowest loss."""
    exploded_months = explode(
        sequence("months.first", "months.last", make_ym_interval(months=lit(1)))
    )
    residuals = (
        blocks.join(
            candidates.withColumn("month", exploded_months), [*MARKET_KEY, "month"]
        )
        .select("*", posexplode("lines").alias("trial", "line"))
        .select(*MARKET_KEY, "trial", "month", "centre", "line.*", inline("points"))
        .withColumn("x", col("x") - col("centre"))
        .withColumn("residual", col("y") - col("level") - col("slope") * col("x"))
        .withColumn("pull", clamp(col("residual"), -threshold, threshold))
    )
    x = col("x")
    residual = col("residual")
    clipped_residual = col("pull")
    is_inlier = F.abs(residual) <= threshold
    terms = {
        "pull": clipped_residual,
        "residual": residual,
        "near": is_inlier.cast("double"),
        "far": when(is_inlier, 0.0).otherwise(threshold / F.abs(residual)),
    }
    stats = residuals.groupBy(*MARKET_KEY, "trial", "centre", "level", "slope").agg(
        count("*").alias("periods"),
        struct(F.min("month").alias("first"), F.max("month").alias("last")).alias(
            "months"
        ),
        F.sum(clipped_residual * (residual - clipped_residual / 2)).alias("loss"),
        F.sum(clipped_residual * clipped_residual).alias("pull_squares"),
        F.sum(x * x).alias("x_squares"),
        F.max(F.abs(x)).alias("x_reach"),
        *(
            array(F.sum(term), F.sum(term * x), F.sum(term * x * x)).alias(name)
            for name, term in terms.items()
        ),
    )
    value_cols = [name for name in stats.columns if name not in MARKET_KEY]
    best = stats.groupBy(*MARKET_KEY).agg(
        min_by(struct(*value_cols), struct("loss", "trial")).alias("best")
    )
    return best.select(*MARKET_KEY, "best.*")


def _damped_newton_step(damping: float) -> Column:
    """Return the next candidate line by solving the 2x2 Newton system with a damped Hessian."""
    h00, h01, h11 = (
        col("near")[power] + damping * col("far")[power] for power in range(3)
    )
    neg_grad_level = col("pull")[0]
    neg_grad_slope = col("pull")[1]
    inv_det = coalesce(try_divide(lit(1.0), h00 * h11 - h01 * h01), lit(0.0))
    return _line_struct(
        col("level") + (h11 * neg_grad_level - h01 * neg_grad_slope) * inv_det,
        col("slope") + (h00 * neg_grad_slope - h01 * neg_grad_level) * inv_det,
    )


def _has_converged(threshold: float, tolerance: float) -> Column:
    """Check whether the loss is within a relative ``tolerance`` of the dual lower bound.

    Any dual variables ``u`` bounded by the threshold and orthogonal to 1 and x give the lower bound
    ``sum(u * residual - u * u / 2)``. The clipped residuals are made dual feasible by subtracting
    their own least squares fit and rescaling them to lie within the threshold.
    """
    clipped_sums = col("pull")
    residual_sums = col("residual")
    level = clipped_sums[0] / col("periods")
    slope = clipped_sums[1] / col("x_squares")
    scale = threshold / (threshold + F.abs(level) + F.abs(slope) * col("x_reach"))
    linear_term = (
        col("loss")
        + col("pull_squares") / 2
        - level * residual_sums[0]
        - slope * residual_sums[1]
    )
    quadratic_term = (
        col("pull_squares") - level * clipped_sums[0] - slope * clipped_sums[1]
    )
    dual_bound = scale * linear_term - scale * scale * quadratic_term / 2
    return col("loss") <= greatest(
        dual_bound * (1 + tolerance), col("periods") * _LOSS_EPSILON
    )
