"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

The MCD estimate is the mean and covariance of the fixed fraction of a group's rows with the
smallest covariance determinant, which makes it robust to outliers. It is fitted with concentration
steps (C-steps; Rousseeuw and Van Driessen, 1999): compute each row's distance from the estimate,
then refit on the nearest rows. Each step is a single aggregation of all rows by group and narrow
distance bin, so no task has to hold or sort an entire group.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.operators.joins import broadcast_if_fits, lookup_join, measure_bytes
from rxshelf.operators.selection import first_per_key
from rxshelf.scratch import materialize

_BINS_PER_DOUBLING = 16

# About 500 groups. Estimates are materialized after every step, so avoid writing many small files.
_ESTIMATE_BYTES_PER_TASK = 2**19

# The final reweighted estimate uses all rows within this quantile of the raw MCD estimate.
_REWEIGHTING_QUANTILE = 0.975

# Small samples underestimate variance, so the variance floor is doubled for a group of this size.
_SMALL_SAMPLE_ROWS = 10


def with_robust_distances(
    df: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
    support: float = 0.75,
    steps: int = 6,
) -> DataFrame:
    """Add each row's Mahalanobis `distance` from its group's estimate. Scans `df` repeatedly.

    `tolerances` maps each feature column to a standard deviation used to regularise the group's
    covariance, keeping it invertible when a feature is nearly constant or most rows are duplicates.
    `support` is the fraction of rows used for the fit. Two initial estimates, one from all rows and
    one from the medians, each run `steps` C-steps, and the one with the lower determinant is used.

    Rows with a null feature are excluded from the fit and get a null distance. Null keys are
    grouped like any other value.
    """
    if not 0.5 <= support < 1 or steps < 2 or min(tolerances.values()) <= 0:
        raise ValueError(
            "support must be from 0.5 to under 1, steps over 1, and tolerances over 0"
        )
    matrices = _MatrixColumns(tolerances)
    points = df.select(*keys, *tolerances).dropna(subset=list(tolerances))
    estimates = materialize(_starts(points, keys, matrices))
    estimate_bytes = measure_bytes(estimates)

    def add_distances(
        points_df: DataFrame, estimates_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return matrices.with_distance(
            lookup_join(
                points_df, broadcast_if_fits(estimates_df, estimate_bytes), keys, how
            )
        )

    def materialize_estimates(estimates_df: DataFrame) -> DataFrame:
        return materialize(
            estimates_df.coalesce(1 + estimate_bytes // _ESTIMATE_BYTES_PER_TASK)
        )

    run_keys = [*keys, "start"]
    # Keep only half in the first step: a rough initial estimate may place clustered outliers nearby.
    for fraction in [0.5] + [support] * (steps - 1):
        support_moments = _compute_support_moments(
            add_distances(points, estimates), run_keys, fraction, matrices
        )
        estimates = materialize_estimates(
            matrices.from_moments(support_moments, run_keys, fraction)
        )
    best_estimates = first_per_key(estimates, keys, ["log_determinant", "start"])
    max_distance = math.sqrt(
        chi_square_quantile(_REWEIGHTING_QUANTILE, len(tolerances))
    )
    inliers = add_distances(points, best_estimates).where(
        F.col("distance") <= max_distance
    )
    moments = inliers.groupBy(*keys).agg(*matrices.moments)
    final_estimates = materialize_estimates(
        matrices.from_moments(moments, keys, _REWEIGHTING_QUANTILE)
    )
    return add_distances(df, final_estimates, "left").select(*df.columns, "distance")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    powers = [shape + term for term in range(int(2 * half_value) + 60)]
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection, giving a squared-distance cutoff for normal data."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        is_too_low = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_too_low else (low, middle)
    return high


class _MatrixColumns:
    """Matrices as flat columns: sums `s`, means `m`, covariances `c`, Cholesky factors `l`."""

    def __init__(self, tolerances: Mapping[str, float]):
        self.features = [f"`{name}`" for name in tolerances]
        self.tolerances = list(tolerances.values())
        self.axes = range(len(tolerances))
        self.cells = [(i, j) for i in self.axes for j in range(i + 1)]
        x = self.features
        terms = {"n": "1D"} | {f"s_{i}": x[i] for i in self.axes}
        terms |= {f"s_{i}_{j}": f"{x[i]} * {x[j]}" for i, j in self.cells}
        self.moment_names = list(terms)
        self.moments = [
            F.expr(f"sum({term}) AS {name}") for name, term in terms.items()
        ]

    def from_moments(
        self, moments: DataFrame, keys: Sequence[str], fraction: float
    ) -> DataFrame:
        """Build consistency-corrected estimates from moments of the nearest `fraction` of rows."""
        dof = len(self.axes)
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dof), dof + 2
        )
        means = [f"s_{i} / n AS m_{i}" for i in self.axes]
        covariances = [
            f"{consistency_factor}D * (s_{i}_{j} - s_{i} * s_{j} / n) / n AS c_{i}_{j}"
            for i, j in self.cells
        ]
        return self.factorised(moments.selectExpr("*", *means, *covariances), keys)

    def factorised(self, estimates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the means and the regularised covariance's Cholesky factor and log determinant."""

        def residual_sql(i: int, j: int) -> str:
            return " - ".join(
                [f"c_{i}_{j}", *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))]
            )

        for j in self.axes:
            ridge = f"{self.tolerances[j] ** 2}D * (1 + {_SMALL_SAMPLE_ROWS} / n)"
            estimates = estimates.selectExpr(
                "*", f"sqrt({residual_sql(j, j)} + {ridge}) AS l_{j}_{j}"
            )
            below_diagonal = [
                f"({residual_sql(i, j)}) / l_{j}_{j} AS l_{i}_{j}"
                for i in self.axes[j + 1 :]
            ]
            estimates = estimates.selectExpr("*", *below_diagonal)
        log_determinant = F.expr(" + ".join(f"2 * ln(l_{i}_{i})" for i in self.axes))
        output_columns = [
            *(f"m_{i}" for i in self.axes),
            *(f"l_{i}_{j}" for i, j in self.cells),
        ]
        return estimates.select(
            *keys, *output_columns, log_determinant.alias("log_determinant")
        )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add `distance` to rows already joined to an estimate, using forward substitution."""
        for i in self.axes:
            terms = [
                self.features[i],
                f"m_{i}",
                *(f"l_{i}_{k} * z_{k}" for k in range(i)),
            ]
            df = df.selectExpr("*", f"({' - '.join(terms)}) / l_{i}_{i} AS z_{i}")
        sum_of_squares = " + ".join(f"z_{i} * z_{i}" for i in self.axes)
        return df.selectExpr("*", f"sqrt({sum_of_squares}) AS distance")


def _starts(
    points: DataFrame, keys: Sequence[str], matrices: _MatrixColumns
) -> DataFrame:
    """Build two initial estimates per group: `start` 0 from all rows, 1 from the quartiles."""
    # Rounding to a grid limits each feature's cardinality, which bounds the percentile state.
    quartiles = [
        F.expr(
            f"percentile(rint({x} / {step}D) * {step}D, array(0.25, 0.5, 0.75)) AS q_{i}"
        )
        for i, (x, step) in enumerate(
            zip(matrices.features, (t / 4 for t in matrices.tolerances))
        )
    ]
    summary = points.groupBy(*keys).agg(*matrices.moments, *quartiles)
    estimates = summary.withColumn("start", F.explode(F.lit([0, 1])))

    def covariance_sql(i: int, j: int) -> str:
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        robust_covariance = f"pow((q_{i}[2] - q_{i}[0]) / 1.349, 2)" if i == j else "0"
        return f"if(start = 0, (s_{i}_{j} - s_{i} * s_{j} / n) / n, {robust_covariance}) AS c_{i}_{j}"

    means = [f"if(start = 0, s_{i} / n, q_{i}[1]) AS m_{i}" for i in matrices.axes]
    estimates = estimates.selectExpr(
        "*", *means, *(covariance_sql(*cell) for cell in matrices.cells)
    )
    return matrices.factorised(estimates, [*keys, "start"])


def _compute_support_moments(
    distances: DataFrame, keys: Sequence[str], fraction: float, matrices: _MatrixColumns
) -> DataFrame:
    """Sum moments over each group's nearest `fraction` of rows, prorating the boundary bin."""
    distance_bin = F.floor(F.log2(1 + F.pow("distance", 2)) * _BINS_PER_DOUBLING).alias(
        "ring"
    )
    bin_moments = distances.groupBy(*keys, distance_bin).agg(*matrices.moments)
    window = Window.partitionBy(*keys)
    remaining_rows = (
        fraction * F.sum("n").over(window)
        - F.sum("n").over(window.orderBy("ring"))
        + F.col("n")
    )
    weighted_bins = bin_moments.withColumn(
        "taken", F.least(remaining_rows / F.col("n"), F.lit(1))
    ).where("taken > 0")
    weighted_sums = [
        F.expr(f"sum(taken * {name}) AS {name}") for name in matrices.moment_names
    ]
    return weighted_bins.groupBy(*keys).agg(*weighted_sums)
