from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quoteloom.analytics import peers
from quoteloom.analytics.lookalikes import lookalike_pairs
from quoteloom.plans.market import COMOVEMENT_GROUPS_SQL, CORRELATED_PEERS_SQL
from quoteloom.sources.tables import read_table, read_tables, table_path
from tests.builders import (
    frame,
    make_rows_from_returns,
    compute_store_returns,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, kruskal


def test_peers_and_groups_are_independent_of_block_size(spark, sample_dir):
    tables = read_tables(spark, sample_dir, "quote_store", "listings")
    assert_matches_sql(
        peers.correlated_peers(*tables, block_size=4), CORRELATED_PEERS_SQL, sample_dir
    )
    assert_matches_sql(
        peers.comovement_groups(*tables, block_size=4),
        COMOVEMENT_GROUPS_SQL,
        sample_dir,
    )


@pytest.mark.parametrize("block_size", [512, 3])
def test_correlation_forest_matches_all_pairs_kruskal(spark, data_dir, block_size):
    correlations = (
        compute_store_returns(data_dir)
        .pivot(index="ngay", columns="code", values="ret")
        .corr(min_periods=60)
    )
    industry_by_code = (
        pd.read_parquet(table_path(data_dir, "listings"))
        .set_index("code")
        .industry_id.dropna()
    )
    expected, _ = kruskal(
        (a, b, float(correlations[a][b]))
        for a, b in combinations(
            sorted(set(correlations) & set(industry_by_code.index)), 2
        )
        if industry_by_code[a] == industry_by_code[b]
        and not np.isnan(correlations[a][b])
    )
    forest = peers.correlation_spanning_forest(
        *read_tables(spark, data_dir, "quote_store", "listings"), block_size
    )
    assert_same_rows(forest.drop("industry_id").collect(), expected)


def test_identical_series_tie_and_constant_or_short_overlap_yields_no_peers(spark):
    noise = np.random.default_rng(0).normal(0, 0.02, 70)
    returns_by_code = {
        "A": noise,
        "B": noise,
        "C": noise,
        "D": -noise,
        "DOUBLING": [1.0] * 70 + [0.3, -0.2],
        "SHORT": noise[:59],
    }
    store = frame(
        spark,
        "quote_store",
        [
            row
            for code in returns_by_code
            for row in make_rows_from_returns(code, returns_by_code[code])
        ],
    )
    listings = frame(
        spark,
        "listings",
        [{"code": code, "industry_id": 1} for code in returns_by_code],
    )
    top_peers = (
        peers.correlated_peers(store, listings, block_size=2)
        .orderBy("code", "place")
        .collect()
    )
    assert [
        "".join(row.peer_code for row in top_peers if row.code == code)
        for code in returns_by_code
    ] == ["BCD", "ACD", "ABD", "ABC", "", ""]


def brute_force_similar_pairs(data_dir):
    returns = compute_store_returns(data_dir)
    for quarter, group in returns.groupby(
        pd.to_datetime(returns.ngay).dt.to_period("Q")
    ):
        matrix = (
            group.pivot(index="code", columns="ngay", values="ret")
            .dropna(thresh=40)
            .fillna(0)
        )
        unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
        cosines = (unit_vectors @ unit_vectors.T).stack()
        yield from (
            ((quarter.start_time.date(), a, b), cosine)
            for (a, b), cosine in cosines[cosines >= 0.8].items()
            if a < b
        )


def assert_finds_similar_pairs(spark, data_dir, **kwargs):
    expected = dict(brute_force_similar_pairs(data_dir))
    actual = lookalike_pairs(
        read_table(spark, data_dir, "quote_store"), **kwargs
    ).collect()
    assert [row.similarity for row in actual] == pytest.approx(
        [expected[row[:3]] for row in actual]
    )
    assert len({row[:3] for row in actual}) == len(actual) >= 0.95 * len(expected) > 0


def test_similar_pairs_have_exact_similarity_and_high_recall(spark, data_dir):
    assert_finds_similar_pairs(spark, data_dir)


def test_long_lsh_bands_maintain_recall_near_similarity_threshold(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = []
    for pair_id, base_returns in enumerate(rng.normal(0, 0.02, (200, 60))):
        for suffix in "AB":
            rows += make_rows_from_returns(
                f"{pair_id}{suffix}", base_returns + rng.normal(0, 0.0095, 60)
            )
    assert_finds_similar_pairs(
        spark, write_tables(tmp_path, {"quote_store": rows}), bucket_size=8
    )
