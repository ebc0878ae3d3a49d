"""Estimate the dominant common factor in the returns of all symbols.

Given the symbol-by-date return matrix R, the factor is the leading eigenvector of R'R. R stays partitioned by symbol.
The driver and executors exchange only blocks of date-indexed vectors, whose length is bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, lit, size

from quoteloom.analytics.arrays import RaggedArray, iter_return_matrices
from quoteloom.analytics.series import build_return_vectors
from quoteloom.folders import materialize
from quoteloom.sources.parquet import create_empty_df

_BLOCK_VALUES = 1 << 20
_MAX_KRYLOV_BLOCKS = 8
_MAX_ITERATIONS = 200
_SYMBOLS_PER_CHUNK = 2048


def fit_market_factor(
    store: DataFrame, min_returns: int = 30, tolerance: float = 1e-7, width: int = 32
) -> DataFrame:
    """Return each symbol's factor `loading` and the fraction of total squared returns explained by the factor.

    Missing returns are treated as 0 and the data is not centred. The loadings have unit norm and a non-negative sum.
    """
    vectors_df = materialize(build_return_vectors(store, min_returns), "returns")
    daily_stats = (
        vectors_df.select(inline(arrays_zip("days", "rets")))
        .groupBy("days")
        .agg(F.sum("rets").alias("total"), F.sum(col("rets") ** 2).alias("energy"))
        .toArrow()
        .sort_by("days")
    )
    days, daily_totals, sum_squares = (
        daily_stats[name].to_numpy() for name in daily_stats.column_names
    )
    if not sum_squares.any():
        return create_empty_df(
            store.sparkSession,
            "code string, n_returns bigint, loading double, explained_share double",
        )

    initial_block = np.random.default_rng(0).standard_normal(
        (len(days), max(1, min(width, _BLOCK_VALUES // len(days))))
    )
    # The sum of each day's returns is a good initial estimate of the factor.
    initial_block[:, 0] = 1e-6 * initial_block[:, 0] + daily_totals
    eigenvalue, factor = leading_eigenpair(
        lambda block: _multiply_gram_matrix(vectors_df, days, block),
        initial_block,
        tolerance,
    )
    weights = np.copysign(1, daily_totals @ factor) * factor / np.sqrt(eigenvalue)

    @arrow_udf("double")
    def compute_loading(symbol_days: pa.Array, symbol_rets: pa.Array) -> pa.Array:
        rets = RaggedArray(symbol_rets)
        return pa.array(
            rets.sums(
                rets.values
                * weights[np.searchsorted(days, RaggedArray(symbol_days).values)]
            )
        )

    explained_share = lit(float(eigenvalue / sum_squares.sum())).alias(
        "explained_share"
    )
    n_returns = size("rets").cast("bigint").alias("n_returns")
    return vectors_df.select(
        "code",
        n_returns,
        compute_loading("days", "rets").alias("loading"),
        explained_share,
    )


def leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray],
    initial_block: np.ndarray,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenvalue and eigenvector using restarted block Krylov iteration.

    Each matrix product scans the data, and iterating on a block keeps the number of scans low.
    """
    dimension, width = initial_block.shape
    basis = basis_products = np.empty((dimension, 0))
    block = initial_block
    for _ in range(_MAX_ITERATIONS):
        new_vectors = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        basis_products = np.hstack([basis_products, multiply(new_vectors)])
        # Rayleigh-Ritz step: keep the leading Ritz vectors and use their residuals as the next block.
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ basis_products)
        top_indices = np.argsort(-eigenvalues)[: _MAX_KRYLOV_BLOCKS * width]
        eigenvalues = eigenvalues[top_indices]
        basis = basis @ eigenvectors[:, top_indices]
        basis_products = basis_products @ eigenvectors[:, top_indices]
        block = (basis_products - basis * eigenvalues)[:, :width]
        if np.linalg.norm(block[:, 0]) <= tolerance * eigenvalues[0]:
            return eigenvalues[0], basis[:, 0]
    raise ArithmeticError(f"The factor did not settle within {_MAX_ITERATIONS} passes")


def _multiply_gram_matrix(
    vectors_df: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply R'R by `block`, computing a partial product per partition and summing the results by date."""
    column_names = [f"c{index}" for index in range(block.shape[1])]

    def compute_partial_product(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in batches:
            for offset in range(0, len(batch), _SYMBOLS_PER_CHUNK):
                chunk = batch.slice(offset, _SYMBOLS_PER_CHUNK)
                scores = sum(
                    matrix @ block[np.searchsorted(days, matrix_days)]
                    for matrix_days, matrix in iter_return_matrices(chunk, 0.0)
                )
                for matrix_days, matrix in iter_return_matrices(chunk, 0.0):
                    total[np.searchsorted(days, matrix_days)] += matrix.T @ scores
        yield pa.record_batch([days, *total.T], ["day", *column_names])

    schema = ", ".join(["day int", *(f"{name} double" for name in column_names)])
    partials_df = vectors_df.select("days", "rets").mapInArrow(
        compute_partial_product, schema
    )
    product = partials_df.groupBy("day").sum(*column_names).toArrow().sort_by("day")
    return np.column_stack([column.to_numpy() for column in product.columns[1:]])
