"""Pairwise return correlations between symbols in the same industry.

Two symbols are peers if they share an industry, have returns on enough common dates, and neither series is constant on
those dates. Each report reduces the correlations to a few rows per symbol within the task that computes them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    zeroifnull,
)

from quoteloom.analytics.arrays import iter_return_matrices
from quoteloom.analytics.series import build_return_vectors
from quoteloom.folders import materialize
from quoteloom.operators.forest import (
    EDGE_SCHEMA,
    forest_of_ranked_edges,
    spanning_forest,
)
from quoteloom.operators.ordering import keep_top_n
from quoteloom.operators.tiles import BLOCK_SIZE, compare_within_groups

MIN_SHARED_DAYS = 60

# Round correlations to this many decimals so that identical series tie exactly, whichever task computed them.
_DECIMALS = 12
# Below this ratio of centred to raw sum of squares, the one-pass variance loses too much precision to cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-3


class _PeerPairs(NamedTuple):
    """The peer pairs in a tile, sorted by descending correlation. `a` and `b` are indices into `codes`."""

    industry_id: int
    codes: pa.ChunkedArray
    a: np.ndarray
    b: np.ndarray
    correlation: np.ndarray
    n_days: np.ndarray

    def forest(self, min_correlation: float = -1) -> pa.Table:
        """Return the tile's maximum spanning forest. Edges it drops cannot be in the industry-wide forest either."""
        meets_threshold = self.correlation >= min_correlation
        edge_indices, _ = forest_of_ranked_edges(
            self.a[meets_threshold], self.b[meets_threshold], len(self.codes)
        )
        return pa.table(
            {
                "group": np.full(len(edge_indices), self.industry_id),
                "code_a": self.codes.take(self.a[edge_indices]),
                "code_b": self.codes.take(self.b[edge_indices]),
                "weight": self.correlation[edge_indices],
            }
        )


def correlated_peers(
    store: DataFrame, listings: DataFrame, top_n: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each symbol's `top_n` most correlated peers. Ties are broken by ascending peer symbol."""

    def select_top_peers(peers: _PeerPairs) -> pa.Table:
        src = np.append(peers.a, peers.b)
        dst = np.append(peers.b, peers.a)
        correlation = np.tile(peers.correlation, 2)
        n_days = np.tile(peers.n_days, 2)
        order = np.lexsort((dst, -correlation, src))
        top_indices = order[
            np.arange(len(src)) - np.searchsorted(src[order], src[order]) < top_n
        ]
        return pa.table(
            {
                "code": peers.codes.take(src[top_indices]),
                "peer_code": peers.codes.take(dst[top_indices]),
                "correlation": correlation[top_indices],
                "n_days": n_days[top_indices],
            }
        )

    schema = "code string, peer_code string, correlation double, n_days bigint"
    candidates = _reduce_peers(store, listings, select_top_peers, schema, block_size)
    top_peers = keep_top_n(
        candidates, ["code"], [desc("correlation"), "peer_code"], top_n
    )
    return top_peers.select("code", "place", "peer_code", "correlation", "n_days")


def correlation_spanning_forest(
    store: DataFrame, listings: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the maximum spanning forest of each industry's peer graph, weighted by correlation."""
    forest = spanning_forest(
        _reduce_peers(store, listings, _PeerPairs.forest, EDGE_SCHEMA, block_size)
    )
    return forest.select(
        col("group").alias("industry_id"),
        "code_a",
        "code_b",
        col("weight").alias("correlation"),
    )


def comovement_groups(
    store: DataFrame,
    listings: DataFrame,
    threshold: float = 0.6,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each listed symbol to its connected component, using edges with a correlation of at least `threshold`."""

    def compute_edges_and_degrees(peers: _PeerPairs) -> pa.Table:
        meets_threshold = peers.correlation >= threshold
        nodes, n_links = np.unique(
            np.append(peers.a[meets_threshold], peers.b[meets_threshold]),
            return_counts=True,
        )
        degrees = pa.table({"code": peers.codes.take(nodes), "n_links": n_links})
        return pa.concat_tables(
            [peers.forest(threshold), degrees], promote_options="default"
        )

    schema = f"{EDGE_SCHEMA}, code string, n_links bigint"
    tile_results = materialize(
        _reduce_peers(store, listings, compute_edges_and_degrees, schema, block_size),
        "links",
    )
    is_edge = col("code").isNull()
    degrees = (
        tile_results.filter(~is_edge)
        .groupBy("code")
        .agg(F.sum("n_links").alias("n_links"))
    )
    forest = spanning_forest(tile_results.filter(is_edge).drop("code", "n_links"))
    members = forest.select(
        "tree", explode(array("code_a", "code_b")).alias("code")
    ).distinct()
    components = members.groupBy("tree").agg(
        F.min("code").alias("group_code"), count("*").alias("group_size")
    )
    connected_symbols = members.join(components, "tree").join(degrees, "code")
    return listings.join(connected_symbols, "code", "left").select(
        "code",
        coalesce("group_code", "code").alias("group_code"),
        coalesce("group_size", lit(1)).alias("group_size"),
        zeroifnull("n_links").alias("n_links"),
    )


def _reduce_peers(
    store: DataFrame,
    listings: DataFrame,
    reducer: Callable[[_PeerPairs], pa.Table],
    schema: str,
    block_size: int,
) -> DataFrame:
    industry_lookup = listings.select("code", "industry_id").dropna()
    vectors = build_return_vectors(store, MIN_SHARED_DAYS).join(industry_lookup, "code")
    return compare_within_groups(
        vectors,
        ["industry_id"],
        industry_lookup,
        lambda tile, mask: reducer(_correlate(tile, mask)),
        schema,
        block_size,
    )


def _correlate(tile: pa.Table, mask: np.ndarray) -> _PeerPairs:
    """Compute the Pearson correlation of each pair in `mask` over its shared dates, using four matrix products."""
    # Entry [i, j] of each matrix is summed over the dates that i and j share; sums and squares use the returns of i.
    counts, sums, squares, products = np.zeros((4, len(tile), len(tile)))
    with np.errstate(all="ignore"):
        for _, matrix in iter_return_matrices(tile, missing=np.nan, min_symbols=2):
            present = (~np.isnan(matrix)).astype(float)
            values = np.nan_to_num(matrix)
            counts += present @ present.T
            sums += values @ present.T
            squares += np.nan_to_num(values * values) @ present.T
            products += values @ values.T

        a, b = np.nonzero(mask & (counts >= MIN_SHARED_DAYS))
        sum_sq_dev = squares - sums * sums / counts
        correlation = (products - sums * sums.T / counts)[a, b] / np.sqrt(
            sum_sq_dev[a, b] * sum_sq_dev[b, a]
        )
        ill_conditioned = ~(sum_sq_dev >= _ILL_CONDITIONED_THRESHOLD * squares)
        for pair in np.flatnonzero(ill_conditioned[a, b] | ill_conditioned[b, a]):
            correlation[pair] = _two_pass_correlation(tile, a[pair], b[pair])

    correlation = np.where(
        np.isfinite(correlation), correlation.clip(-1, 1).round(_DECIMALS), np.nan
    )
    order = np.argsort(-correlation, kind="stable")[
        : np.count_nonzero(~np.isnan(correlation))
    ]
    a, b = a[order], b[order]
    n_days = counts[a, b].astype(np.int64)
    return _PeerPairs(
        tile["industry_id"][0].as_py(), tile["code"], a, b, correlation[order], n_days
    )


def _two_pass_correlation(tile: pa.Table, a: int, b: int) -> float:
    """Compute a numerically stable correlation for one pair, or NaN if either series is constant on shared dates."""
    days_a, days_b, rets_a, rets_b = (
        tile[name][row].values.to_numpy() for name in ("days", "rets") for row in (a, b)
    )
    _, indices_a, indices_b = np.intersect1d(
        days_a, days_b, assume_unique=True, return_indices=True
    )
    x, y = rets_a[indices_a], rets_b[indices_b]
    return np.corrcoef(x - x[0], y - y[0])[0, 1]
