"""Small time-series models, fitted independently for each symbol."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    covar_pop,
    exists,
    least,
    max_by,
    size,
    var_pop,
    when,
)

from quoteloom.analytics.arrays import RaggedArray
from quoteloom.analytics.series import lag_by_date, build_return_vectors, returns

MAX_PERSISTENCE = 0.99

_GARCH_SCHEMA = (
    "alpha double, beta double, log_likelihood double, next_volatility double"
)
_GRID_POINTS = 20
_REFINEMENTS = 6
# Floating-point tolerances: a regressor is constant if its variance is below _CONSTANT, and two regressors are
# collinear if their squared correlation is within _COLLINEAR of 1.
_CONSTANT, _COLLINEAR = 1e-28, 1e-12


def fit_autoregression(store: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit an AR(2) model per symbol by least squares and forecast the next return.

    The normal equations are built by an aggregation and solved in closed form. The coefficients and forecast are null
    if there is no unique solution.
    """
    samples_df = (
        returns(store)
        .withColumns({"lag_1": lag_by_date("ret"), "lag_2": lag_by_date("ret", 2)})
        .dropna(subset="lag_2")
    )
    var_1 = var_pop("lag_1")
    var_2 = var_pop("lag_2")
    cov_12 = covar_pop("lag_1", "lag_2")
    cov_1 = covar_pop("lag_1", "ret")
    cov_2 = covar_pop("lag_2", "ret")
    determinant = var_1 * var_2 - cov_12 * cov_12
    divisor = when(
        (least(var_1, var_2) > _CONSTANT) & (determinant > _COLLINEAR * var_1 * var_2),
        determinant,
    )
    weight_1 = (cov_1 * var_2 - cov_2 * cov_12) / divisor
    weight_2 = (cov_2 * var_1 - cov_1 * cov_12) / divisor
    intercept = avg("ret") - weight_1 * avg("lag_1") - weight_2 * avg("lag_2")
    fits_df = samples_df.groupBy("code").agg(
        count("*").alias("n_cases"),
        intercept.alias("intercept"),
        weight_1.alias("weight_1"),
        weight_2.alias("weight_2"),
        (
            intercept
            + weight_1 * max_by("ret", "ngay")
            + weight_2 * max_by("lag_1", "ngay")
        ).alias("next_return"),
    )
    return fits_df.filter(col("n_cases") >= min_samples)


def fit_garch(store: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit GARCH(1, 1) by maximum likelihood, with the long-run variance fixed at the mean squared return.

    The likelihood can have several local maxima, so a grid search covers the full range of `alpha` and `beta` before
    the best point is refined.
    """
    vectors_df = build_return_vectors(store, min_returns).filter(
        exists("rets", lambda ret: ret != 0)
    )
    fits_df = vectors_df.withColumn("fit", arrow_udf(_fit_garch, _GARCH_SCHEMA)("rets"))
    return fits_df.select(
        "code", size("rets").cast("bigint").alias("n_returns"), "fit.*"
    )


def _fit_garch(series: pa.Array) -> pa.Array:
    search = _GarchSearch(RaggedArray(series))
    for beta_index in range(_GRID_POINTS):
        search.try_out(
            np.arange(_GRID_POINTS - beta_index) / _GRID_POINTS,
            beta_index / _GRID_POINTS,
        )
    for refinement, direction in product(range(1, _REFINEMENTS + 1), (-1, 0, 1)):
        step = 0.5**refinement / _GRID_POINTS
        search.try_out(
            [search.alpha - step, search.alpha, search.alpha + step],
            search.beta + direction * step,
        )
    fields = [
        search.alpha,
        search.beta,
        search.log_likelihood,
        np.sqrt(search.next_variance),
    ]
    return pa.StructArray.from_arrays(
        fields, ["alpha", "beta", "log_likelihood", "next_volatility"]
    )


class _GarchSearch:
    """Track the best GARCH parameters found so far for each symbol in a batch."""

    def __init__(self, rets: RaggedArray):
        self._rets = rets
        self._squares = rets.values**2
        self.next_variance = rets.sums(self._squares) / rets.lengths
        self._long_run = self.next_variance[rets.series]
        self.alpha = self.beta = np.zeros(len(rets.lengths))
        self.log_likelihood = np.full(len(rets.lengths), -np.inf)

    def try_out(self, alphas, beta: float | np.ndarray) -> None:
        """Evaluate candidate parameters and keep those that improve a symbol's log-likelihood.

        The variance is linear in alpha, so the recurrence is computed once for all alphas that share a beta.
        """
        rets = self._rets
        beta = np.broadcast_to(beta, self.beta.shape).clip(0, MAX_PERSISTENCE)
        decayed_shocks = rets.decayed_sums(self._squares - self._long_run, beta)
        for alpha in alphas:
            alpha = np.clip(alpha, 0, MAX_PERSISTENCE - beta)
            next_variance = self._long_run + alpha[rets.series] * decayed_shocks
            variance = np.where(
                rets.steps == 0, self._long_run, np.roll(next_variance, 1)
            )
            log_likelihood = -0.5 * rets.sums(
                np.log(variance) + self._squares / variance
            )
            is_better = (log_likelihood > self.log_likelihood) & (
                alpha + beta <= MAX_PERSISTENCE
            )
            self.alpha = np.where(is_better, alpha, self.alpha)
            self.beta = np.where(is_better, beta, self.beta)
            self.log_likelihood = np.where(
                is_better, log_likelihood, self.log_likelihood
            )
            self.next_variance = np.where(
                is_better, next_variance[rets.ends - 1], self.next_variance
            )
