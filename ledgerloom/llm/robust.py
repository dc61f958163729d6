"""Minimum covariance determinant (MCD) estimation for many groups of points at once, in the JVM.

A *points* DataFrame has ``group``, ``point`` (a numeric array) and ``resolution`` (the smallest measurable
difference per dimension). An *estimates* DataFrame has a ``centre`` and the covariance's Cholesky ``factor``.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    avg,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    row_number,
    transform,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.tables import stage_small_table
from ledgerloom.operators.joins import lookup_join

# Fraction of normally distributed points that the reweighting step treats as inliers.
REWEIGHTED_SHARE = 0.975

# Group size at which the scale is floored at half the global scale. Larger groups get a lower floor.
SMALL_GROUP = 15

_TRIAL_STEPS = 2
_QUARTILES = [0.25, 0.5, 0.75]
_NORMAL_QUARTILE_RANGE = 1.349

# Distances are ranked in log-scale bins. There are at most a few thousand, regardless of group size.
_BINS_PER_E = 200


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(int(value) + 60))
    return (
        sum(
            exp(power * log(value / 2) - value / 2 - lgamma(power + 1))
            for power in powers
        )
        if value > 0
        else 0
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    millionths = range((200 + 3 * dof) * 10**6)
    return (
        bisect_left(
            millionths,
            probability,
            key=lambda value: chi_square_cdf(value / 10**6, dof),
        )
        / 10**6
    )


def consistency_factor(support_fraction: float, dof: int) -> float:
    """Return the bias correction for a covariance fitted to the innermost ``support_fraction`` of normal data."""
    return support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dof), dof + 2
    )


def fit_mcd(
    points: DataFrame,
    size: int,
    draws: int = 3,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Return, for each group, the estimates of the half-sample with the smallest covariance determinant.

    ``points`` should be materialized. A half-sample has ``(n + size + 1) // 2`` points and is found by running
    concentration steps (Rousseeuw and Van Driessen 1999) until no log-determinant drops by more than ``tolerance``.
    Initial estimates come from the median and the mean, scaled by the group's interquartile ranges, and from
    ``draws`` random samples of ``size + 1`` points. The steps converge to a local minimum, so more draws improve
    the chance of finding the global one. After two steps, only the best tenth of the candidates are kept.

    A covariance is regularized only if it is singular or nearly so: the standard deviation of each dimension,
    conditional on the earlier ones, is at least its ``floor``. This is the group's mean resolution, or higher if
    the group is too small for a reliable estimate.
    """
    central_estimates = stage_small_table(_central_initial_estimates(points, size))
    estimates = stage_small_table(
        central_estimates.unionByName(
            _random_initial_estimates(
                points, central_estimates.filter("start = 0"), size, draws
            )
        )
    )
    for step in range(max_steps):
        if step == _TRIAL_STEPS:
            estimates = _select_best_estimates(estimates, 1 + draws // 10)
        estimates = stage_small_table(_run_concentration_step(points, estimates, size))
        if estimates.filter(
            col("previous") - col("log_determinant") > tolerance
        ).isEmpty():
            break
    return _select_best_estimates(estimates, 1)


def _select_best_estimates(estimates: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_determinant", 9), "start")
    )
    return estimates.withColumn("rank", rank).filter(col("rank") <= count).drop("rank")


def add_robust_distances(points: DataFrame, size: int) -> DataFrame:
    """Add each point's Mahalanobis ``distance`` under the reweighted MCD estimate of its group.

    For normally distributed points, the squared distance is chi-square with ``size`` degrees of freedom.
    """
    staged_points = stage_small_table(points.select("group", "point", "resolution"))
    distances = _with_distance(staged_points, fit_mcd(staged_points, size), size)
    # A filter would be pushed below the distance projections, inlining them until it is too large to compile.
    flagged_points = distances.withColumn(
        "inside", col("distance") ** 2 <= chi_square_quantile(REWEIGHTED_SHARE, size)
    )
    moments = flagged_points.groupBy("group", "floor").agg(
        *_moment_aggregates(size, "inside")
    )
    estimates = stage_small_table(
        _estimate_from_moments(moments, size, REWEIGHTED_SHARE, "group")
    )
    return _with_distance(points, estimates, size).select(*points.columns, "distance")


def _central_initial_estimates(points: DataFrame, size: int) -> DataFrame:
    def estimate_scale(axis_quartiles: Column) -> Column:
        return (axis_quartiles[2] - axis_quartiles[0]) / _NORMAL_QUARTILE_RANGE

    quartiles = array(
        *(percentile_approx(col("point")[axis], _QUARTILES) for axis in range(size))
    )
    (global_scale,) = points.agg(transform(quartiles, estimate_scale)).first()
    shrinkage = SMALL_GROUP / (SMALL_GROUP + F.count("*"))
    group_stats = points.groupBy("group").agg(
        quartiles.alias("quartiles"),
        array(*(avg(col("point")[axis]) for axis in range(size))).alias("mean"),
        array(
            *(
                greatest(avg(col("resolution")[axis]), shrinkage * global_scale[axis])
                for axis in range(size)
            )
        ).alias("floor"),
    )
    centres = array(
        transform("quartiles", lambda axis_quartiles: axis_quartiles[1]), "mean"
    )
    scale = zip_with(
        "quartiles",
        "floor",
        lambda axis_quartiles, floor: greatest(estimate_scale(axis_quartiles), floor),
    )
    return group_stats.select(
        "group",
        "floor",
        posexplode(centres).alias("start", "centre"),
        transform(
            scale, lambda std, axis: array_append(array_repeat(lit(0.0), axis), std)
        ).alias("factor"),
        lit(float("inf")).alias("log_determinant"),
    )


def _random_initial_estimates(
    points: DataFrame, floors: DataFrame, size: int, draws: int
) -> DataFrame:
    """Build estimates from random samples. Tasks shuffle only their top rows per draw, so large groups cause no skew."""
    sample_rank = row_number().over(
        Window.partitionBy("group", "start").orderBy(xxhash64("start", "point"))
    )
    start_ids = lit([-draw for draw in range(1, draws + 1)]).cast("array<int>")
    samples = (
        points.withColumn("start", explode(start_ids))
        .withColumn("lot", sample_rank)
        .filter(col("lot") <= size + 1)
    )
    moments = (
        samples.groupBy("group", "start")
        .agg(*_moment_aggregates(size))
        .join(floors.select("group", "floor"), "group")
    )
    return _estimate_from_moments(
        moments, size, 0.5, "group", "floor", "start"
    ).withColumn("log_determinant", lit(float("inf")))


def _with_distance(points: DataFrame, estimates: DataFrame, size: int) -> DataFrame:
    """Add ``distance``, the norm of ``z``, solving ``factor * z = point - centre`` by forward substitution."""
    df = lookup_join(points, estimates, "group", "inner")
    for row in range(size):
        solved_terms = "".join(
            f" - factor[{row}][{column}] * z{column}" for column in range(row)
        )
        df = df.selectExpr(
            "*",
            f"(point[{row}] - centre[{row}]{solved_terms}) / factor[{row}][{row}] AS z{row}",
        )
    return df.selectExpr(
        "*",
        f"sqrt({' + '.join(f'z{row} * z{row}' for row in range(size))}) AS distance",
    )


def _moment_terms(size: int) -> dict[str, str]:
    """Return SQL expressions for the coordinates and their pairwise products, whose means are the raw moments."""
    pairs = combinations_with_replacement(range(size), 2)
    return {f"m{i}": f"point[{i}]" for i in range(size)} | {
        f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs
    }


def _moment_aggregates(size: int, condition: str = "true") -> list[Column]:
    return [
        expr(f"avg({term}) FILTER (WHERE {condition}) AS {name}")
        for name, term in _moment_terms(size).items()
    ]


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, size: int
) -> DataFrame:
    """Run one concentration step: refit each group on the half-sample closest to its current estimates.

    Moments are pre-aggregated per distance bin before the shuffle, so no task receives all rows of a large group.
    The bin containing the half-sample cutoff is weighted proportionally, which also handles ties.
    """
    group_cols = ["group", "floor", "start", "log_determinant"]
    terms = _moment_terms(size)
    bins = _with_distance(points, estimates, size).groupBy(
        *group_cols, F.floor(log1p("distance") * _BINS_PER_E).alias("bin")
    )
    bins = bins.agg(
        F.count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    window = Window.partitionBy("group", "start")
    support_size = F.floor((F.sum("n").over(window) + size + 1) / 2)
    preceding_count = F.sum("n").over(window.orderBy("bin")) - col("n")
    support_bins = bins.withColumn(
        "share", least((support_size - preceding_count) / col("n"), lit(1.0))
    ).filter("share > 0")
    moments = support_bins.groupBy(*group_cols).agg(
        *(expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms)
    )
    return _estimate_from_moments(
        moments.withColumnRenamed("log_determinant", "previous"),
        size,
        0.5,
        *group_cols[:3],
        "previous",
    )


def _estimate_from_moments(
    moments: DataFrame, size: int, support_fraction: float, *kept: str
) -> DataFrame:
    """Compute the estimates for a whole group from the moments of its innermost ``support_fraction``."""
    correction = consistency_factor(support_fraction, size)

    def build_residual_sql(row: int, column: int) -> str:
        solved_terms = "".join(f" - f{row}_{k} * f{column}_{k}" for k in range(column))
        return f"({correction}D * (m{column}_{row} - m{column} * m{row}){solved_terms})"

    for column in range(size):
        pivot = f"sqrt(greatest({build_residual_sql(column, column)}, pow(floor[{column}], 2))) AS f{column}_{column}"
        below_diagonal = (
            f"{build_residual_sql(row, column)} / f{column}_{column} AS f{row}_{column}"
            for row in range(column + 1, size)
        )
        moments = moments.selectExpr("*", pivot).selectExpr("*", *below_diagonal)
    axes = range(size)
    return moments.select(
        *kept,
        array(*(f"m{axis}" for axis in axes)).alias("centre"),
        array(
            *(array(*(f"f{row}_{column}" for column in range(row + 1))) for row in axes)
        ).alias("factor"),
        sum(2 * F.log(f"f{axis}_{axis}") for axis in axes).alias("log_determinant"),
    )
