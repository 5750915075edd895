"""Robust Mahalanobis distances within groups, from minimum-covariance-determinant (MCD) estimates, in Spark SQL.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows whose covariance has the
smallest determinant, so outliers do not influence it. It is approximated by concentration steps (C-steps), each of
which refits on the rows nearest to the previous fit (Rousseeuw and Van Driessen, "A fast algorithm for the minimum
covariance determinant estimator", 1999). C-steps can converge to a local minimum, so they are initialized from the
medians and from several minimal subsets of rows, and only the best candidate is kept after two steps.

A C-step does not sort rows. It aggregates their moments into narrow distance bins, then takes whole bins in ascending
order plus the required fraction of the last. Each step is thus one aggregation over all groups, regardless of size.
"""

from itertools import combinations_with_replacement, product
from math import sqrt
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewright.operators.ordered import top_per_group
from placewright.operators.skew import salted_join
from placewright.scratch import materialize_with_count, write_scratch_table
from placewright.session import get_size_limit

_BINS_PER_LOG_UNIT = 32
_TRIAL_STEPS = 2
_MAX_STEPS = 30
# Stop iterating when no group's log determinant decreases by more than this per dimension.
_TOLERANCE = 0.01
_NORMAL_IQR = 1.349


def with_robust_distance(
    df: DataFrame, n_dims: int, support: float = 0.75, n_subsets: int = 8
) -> DataFrame:
    """Add the squared `distance` of each `vector`, of length `n_dims`, from the MCD estimate of its `group`.

    `support` is the fraction of a group used for the estimate, from 0.5 to 1. The identity matrix is added to every
    covariance to keep it invertible when a feature is constant or a group has a single row. Scale the vectors so that
    one unit is the smallest meaningful difference. Null vectors are excluded from the fit and get a null distance.
    Vectors are deduplicated before fitting, so duplicates cannot dominate their group's estimate.
    """
    points, _ = write_scratch_table(
        df.filter("vector IS NOT NULL").select("group", "vector").distinct()
    )
    fits, n_fits = materialize_with_count(
        _initial_median_fit(points, n_dims).unionByName(
            _initial_subset_fits(points, n_dims, n_subsets)
        )
    )
    for step in range(1, _MAX_STEPS + 1):
        updated_fits = _concentration_step(
            _with_fit_distances(points, fits, n_fits, n_dims), n_dims, support
        )
        if step == _TRIAL_STEPS:
            updated_fits = top_per_group(
                updated_fits, ["group"], ["log_det", "start"], 1, "best"
            ).drop("best")
        fits, n_fits = materialize_with_count(updated_fits)
        if (
            step >= _TRIAL_STEPS
            and fits.filter(f"last_log_det - log_det > {_TOLERANCE * n_dims}").isEmpty()
        ):
            break
    return _with_fit_distances(df, fits, n_fits, n_dims).select(*df.columns, "distance")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile, which treats the cube root as normal."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), sqrt(2 / (9 * dof)))


def _consistency_factor(n_dims: int, support: float) -> float:
    """Return the factor by which the central `support` fraction of normal data underestimates its covariance."""
    if support >= 1:
        return 1.0
    return support / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (chi_square_quantile(support, n_dims) / (n_dims + 2)) ** (1 / 3)
    )


def _initial_median_fit(points: DataFrame, n_dims: int) -> DataFrame:
    """Build an initial fit per group, centred on the medians and with a diagonal covariance."""
    quartiles = [
        f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75), 1000)"
        for i in range(n_dims)
    ]
    stddevs = [
        f"(quartiles[{i}][2] - quartiles[{i}][0]) / {_NORMAL_IQR}"
        for i in range(n_dims)
    ]
    precision = [
        f"1 / (1 + pow({stddevs[i]}, 2))" if i == j else "0D"
        for i, j in product(range(n_dims), repeat=2)
    ]
    return (
        points.groupBy("group")
        .agg(F.expr(f"array({', '.join(quartiles)}) AS quartiles"))
        .selectExpr(
            "group",
            "-1L AS start",
            "double('inf') AS last_log_det",
            "transform(quartiles, three -> three[1]) AS centre",
            f"array({', '.join(precision)}) AS precision",
            "double('inf') AS log_det",
        )
    )


def _initial_subset_fits(points: DataFrame, n_dims: int, n_subsets: int) -> DataFrame:
    """Build initial fits per group from disjoint, hash-sampled subsets of the fewest rows that can span the space."""
    bucketed = points.withColumn(
        "start", F.pmod(F.xxhash64("vector"), F.lit(n_subsets))
    )
    sampled = top_per_group(
        bucketed, ["group", "start"], [F.xxhash64("vector")], n_dims + 1, "place"
    )
    moment_exprs = [
        f"{expr} AS {name}" for name, expr in _moment_expressions(n_dims).items()
    ]
    row_moments = sampled.selectExpr(
        "group", "start", "1 AS taken", "double('inf') AS last_log_det", *moment_exprs
    )
    return _fit_from_moments(row_moments, n_dims, support=1)


def _with_fit_distances(
    df: DataFrame, fits: DataFrame, n_fits: int, n_dims: int
) -> DataFrame:
    """Join each row to every fit of its group and add its `distance`. `n_fits` is the total row count of `fits`."""
    if n_fits * n_dims * (n_dims + 1) <= get_size_limit(
        df.sparkSession, "broadcastKeys"
    ):
        joined = df.join(F.broadcast(fits), "group", "left")
    else:
        joined = salted_join(df, fits, ["group"], "left", spread_by=df.columns)
    terms = [
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    ]
    return joined.withColumn("distance", F.expr(" + ".join(terms)))


def _moment_expressions(n_dims: int) -> dict[str, str]:
    second_moments = {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    }
    return {f"m{i}": f"vector[{i}]" for i in range(n_dims)} | second_moments


def _concentration_step(distances: DataFrame, n_dims: int, support: float) -> DataFrame:
    """Refit each (`group`, `start`) on the rows nearest to its current fit."""
    bins = distances.groupBy(
        "group",
        "start",
        F.expr(f"floor(log1p(distance) * {_BINS_PER_LOG_UNIT}) AS shell"),
    ).agg(
        F.count("*").alias("n"),
        F.max("log_det").alias("last_log_det"),
        *[
            F.expr(f"sum({expr}) / count(*) AS {name}")
            for name, expr in _moment_expressions(n_dims).items()
        ],
    )
    window = Window.partitionBy("group", "start").orderBy("shell")
    total_rows = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    support_size = F.ceil(F.greatest(total_rows * support, (total_rows + n_dims) / 2))
    preceding_rows = F.sum("n").over(window) - F.col("n")
    return _fit_from_moments(
        bins.withColumn("taken", F.least("n", support_size - preceding_rows)).filter(
            "taken > 0"
        ),
        n_dims,
        support,
    )


def _fit_from_moments(moments: DataFrame, n_dims: int, support: float) -> DataFrame:
    """Fit each (`group`, `start`) from mean moments, weighted by the row count in `taken`."""
    means = moments.groupBy("group", "start").agg(
        F.max("last_log_det").alias("last_log_det"),
        *[
            F.expr(f"sum(taken * {name}) / sum(taken) AS {name}")
            for name in _moment_expressions(n_dims)
        ],
    )
    covariance = [
        f"{_consistency_factor(n_dims, support)}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {int(i == j)}"
        for i, j in product(range(n_dims), repeat=2)
    ]
    centre = F.array(*[f"m{i}" for i in range(n_dims)]).alias("centre")
    inverse = F.expr(_matrix_inverse_sql(f"array({', '.join(covariance)})", n_dims))
    return means.select(
        "group", "start", "last_log_det", centre, F.inline(F.array(inverse))
    )


def _matrix_inverse_sql(matrix: str, n_dims: int) -> str:
    """Build SQL for the inverse (`precision`) and `log_det` of a positive definite matrix, by Gauss-Jordan elimination."""
    pivot = f"so_far.precision[k * {n_dims} + k]"
    i = f"int(cell div {n_dims})"
    j = f"cell % {n_dims}"
    return f"""aggregate(
        sequence(0, {n_dims - 1}),
        named_struct('precision', {matrix}, 'log_det', 0D),
        (so_far, k) -> named_struct(
            'precision', transform(so_far.precision, (value, cell) -> CASE
                WHEN {i} = k AND {j} = k THEN 1 / {pivot}
                WHEN {i} = k THEN value / {pivot}
                WHEN {j} = k THEN -value / {pivot}
                ELSE value - so_far.precision[{i} * {n_dims} + k] * so_far.precision[k * {n_dims} + {j}] / {pivot}
            END),
            'log_det', so_far.log_det + ln({pivot})))"""
