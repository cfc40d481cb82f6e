"""Minimum-covariance-determinant (MCD) estimates of location and scatter, for any number of groups of any size.

The MCD is the mean and covariance of the most concentrated half of a group. It is approximated with the
concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): compute each vector's Mahalanobis distance, refit on
the nearest half, and repeat while the determinant decreases. Each step is one Spark aggregation that sums the vectors'
moments in narrow distance bins (shells), reducing a group of any size to a few hundred rows before refitting.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, floor, log1p

from assaylake.distributed.skew import skew_join
from assaylake.runtime import materialize

# Vectors in the same shell are treated as ties. At this resolution their distances differ by less than 1%.
SHELLS_PER_LOG_UNIT = 50
REWEIGHTING_LEVEL = 0.975

_NORMAL_QUARTILE = 0.6745
_ESTIMATE_SCHEMA = "stratum string, size long, center array<double>, whitening array<double>, log_det double, gain double"

# Maps shell sizes and squared-distance lower bounds to the fraction of each shell to keep and a scatter correction.
_Selection = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, float]]


def fit_mcd(
    vectors_df: DataFrame,
    min_scales: Sequence[float],
    max_steps: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit a reweighted MCD estimate for each ``stratum``, scanning ``vectors_df`` once per step.

    The result contains the stratum's ``size``, ``center`` and the ``whitening`` matrix used by :func:`squared_distance`.
    ``min_scales`` holds one positive scale per coordinate of ``vector``; their squares are added to the variances.
    Without this regularization, a coordinate that is constant in half a group would make all other distances infinite.
    Iteration starts from the medians and stops when no log determinant decreases by more than ``tolerance``.
    """
    dimensions = len(min_scales)
    estimates_df = materialize(_init_from_quartiles(vectors_df, min_scales))
    for _ in range(max_steps):
        estimates_df = _refit(
            vectors_df,
            estimates_df,
            min_scales,
            partial(_select_nearest_half, dimensions),
        )
        if estimates_df.filter(col("gain") > tolerance).isEmpty():
            break
    return _refit(
        vectors_df, estimates_df, min_scales, partial(_select_inliers, dimensions)
    ).drop("gain")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, using the joined ``center`` and ``whitening`` columns."""
    whitened = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Evaluate the chi-square CDF with ``dimensions`` degrees of freedom. ``value`` must be positive."""
    half_value = value / 2
    shapes = (dimensions / 2 - step for step in range(1, dimensions // 2 + 1))
    tail = sum(
        math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
        for shape in shapes
    )
    return (math.erf(math.sqrt(half_value)) if dimensions % 2 else 1.0) - tail


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Find the chi-square quantile at ``probability`` with ``dimensions`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dimensions
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dimensions) < probability else (low, mid)
        )
    return high


def _init_from_quartiles(
    vectors_df: DataFrame, min_scales: Sequence[float]
) -> DataFrame:
    """Build an initial estimate with diagonal covariance. Rounding to a grid bounds memory use for exact quartiles."""
    axes = range(len(min_scales))
    grid = [min_scale / 20 for min_scale in min_scales]
    quartiles = [
        f"percentile(rint(vector[{i}] / {grid[i]}D) * {grid[i]}D, array(.25, .5, .75)) AS q{i}"
        for i in axes
    ]
    # The quartile nearer the median is robust to outliers on the other side, even if they exceed 25% of the group.
    scales = [
        f"hypot(least(q{i}[1] - q{i}[0], q{i}[2] - q{i}[1]) / {_NORMAL_QUARTILE}, {min_scales[i]}D)"
        for i in axes
    ]
    whitening = (f"1 / {scales[i]}" if i == j else "0D" for i in axes for j in axes)
    return (
        vectors_df.groupBy("stratum")
        .agg(*map(expr, quartiles))
        .selectExpr(
            "stratum",
            f"array({', '.join(f'q{i}[1]' for i in axes)}) AS center",
            f"array({', '.join(whitening)}) AS whitening",
            "double('inf') AS log_det",
        )
    )


def _refit(
    vectors_df: DataFrame,
    estimates_df: DataFrame,
    min_scales: Sequence[float],
    select_fn: _Selection,
) -> DataFrame:
    dimensions = len(min_scales)
    moment_terms = [f"vector[{i}]" for i in range(dimensions)]
    moment_terms += [
        f"vector[{i}] * vector[{j}]" for i, j in zip(*np.tril_indices(dimensions))
    ]
    shells_df = (
        skew_join(
            vectors_df,
            estimates_df.select("stratum", "center", "whitening", "log_det"),
            ["stratum"],
        )
        .groupBy(
            "stratum",
            "log_det",
            floor(log1p(squared_distance(dimensions)) * SHELLS_PER_LOG_UNIT),
        )
        .agg(
            count("*"),
            expr(f"array({', '.join(f'sum({term})' for term in moment_terms)})"),
        )
        .toDF("stratum", "log_det", "shell", "size", "moments")
    )
    refitted_df = shells_df.groupBy("stratum").applyInArrow(
        lambda group: _estimate_from_shells(group, min_scales, select_fn),
        _ESTIMATE_SCHEMA,
    )
    return materialize(refitted_df)


def _estimate_from_shells(
    shells: pa.Table, min_scales: Sequence[float], select_fn: _Selection
) -> pa.Table:
    shells = shells.sort_by("shell")
    dimensions = len(min_scales)
    sizes = shells["size"].to_numpy()
    weights, correction = select_fn(
        sizes, np.expm1(shells["shell"].to_numpy() / SHELLS_PER_LOG_UNIT)
    )
    center, second_moments = np.split(
        weights @ np.stack(shells["moments"].to_numpy()) / (weights @ sizes),
        [dimensions],
    )

    scatter = np.empty((dimensions, dimensions))
    scatter[np.tril_indices(dimensions)] = scatter.T[np.tril_indices(dimensions)] = (
        second_moments
    )
    scatter = correction * (scatter - np.outer(center, center)) + np.diag(
        np.square(min_scales)
    )
    cholesky_factor = np.linalg.cholesky(scatter)
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "stratum": shells["stratum"][:1],
            "size": [sizes.sum()],
            "center": [center],
            "whitening": [np.tril(np.linalg.inv(cholesky_factor)).ravel()],
            "log_det": [log_det],
            "gain": [shells["log_det"][0].as_py() - log_det],
        }
    )


def _select_nearest_half(
    dimensions: int, sizes: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, float]:
    """Select the nearest subset, sized for the maximum breakdown point. Ties at the cutoff get fractional weights."""
    total = sizes.sum()
    support_size = min(total, (total + dimensions + 1) // 2)
    weights = np.clip((support_size - np.cumsum(sizes)) / sizes + 1, 0, 1)
    return weights, _consistency_factor(support_size / total, dimensions)


def _select_inliers(
    dimensions: int, _: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, float]:
    """Select all vectors within the chi-square cutoff, which gives a lower-variance estimate than using only half."""
    cutoff = max(chi_square_quantile(REWEIGHTING_LEVEL, dimensions), distances[0])
    return (distances <= cutoff).astype(float), _consistency_factor(
        REWEIGHTING_LEVEL, dimensions
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor that scales the covariance of a normal distribution's central ``fraction`` to the full one."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )
