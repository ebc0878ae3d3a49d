"""Validate the models against brute-force reference fits and held-out days."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, xxhash64

from quoteloom.models import forecasts
from quoteloom.models.clusters import FEATURE_COLUMNS, cluster_symbols
from quoteloom.models.factor import fit_market_factor
from quoteloom.models.per_symbol import fit_autoregression
from quoteloom.models.suspects import score_suspect_quotes
from quoteloom.plans import models
from quoteloom.plans import shared_sql as sql
from quoteloom.sources.tables import read_table, read_tables
from tests.builders import (
    collect_column,
    frame,
    make_rows_from_returns,
    compute_store_returns,
    write_tables,
)
from tests.compare import assert_matches_sql


def test_volume_forecast_beats_previous_day_baseline(spark, sample_dir):
    results = models.forecast_volume(spark, sample_dir).toPandas()
    assert len(results) > 1000 and results.ngay.min() >= forecasts.TRAINING_CUTOFF
    assert np.linalg.norm(results.predicted - results.actual) <= 0.9 * np.linalg.norm(
        results.baseline - results.actual
    )


def test_forecasts_cover_every_day_after_warmup_and_training_cutoff(spark, data_dir):
    holdout_clause = "WINDOW w AS (PARTITION BY code ORDER BY ngay) QUALIFY row_number() OVER w > 20 AND ngay >= '2024-09-01'"
    volumes_sql = f"""
        SELECT code, ngay, ln(1 + khoiluongkhoplenh) AS actual, lag(actual) OVER w AS baseline
        FROM quote_store WHERE khoiluongkhoplenh >= 0 {holdout_clause}
    """
    forecast_df = models.forecast_volume(spark, data_dir).where("abs(predicted) < 100")
    assert_matches_sql(forecast_df.drop("predicted"), volumes_sql, data_dir)

    moves_sql = f"WITH {sql.RETURNS} SELECT code, ngay, abs(ret) > 0.030001 AS is_large FROM returns {holdout_clause}"
    forecast_df = models.predict_large_moves(spark, data_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(forecast_df.drop("probability"), moves_sql, data_dir)


def test_large_move_predictions_meet_auc_and_calibration_thresholds(spark, sample_dir):
    results = models.predict_large_moves(spark, sample_dir).toPandas()
    positive_probs, negative_probs = (
        results.probability[results.is_large == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_probs[:, None] > negative_probs).mean() >= 0.7
    assert results.probability.mean() == pytest.approx(
        results.is_large.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "forecast, name",
    [
        (forecasts.forecast_volume, "predicted"),
        (forecasts.predict_large_moves, "probability"),
    ],
)
def test_forecast_has_no_lookahead_bias(spark, sample_dir, forecast, name):
    store = read_table(spark, sample_dir, "quote_store")
    day = date(2024, 10, 1)
    multiplier = when(col("ngay") >= day, 3).otherwise(1)
    perturbed_store = store.withColumns(
        {
            column: col(column) * multiplier
            for column in ("giadieuchinh", "khoiluongkhoplenh")
        }
    )
    before, after = (
        collect_column(forecast(df).where(col("ngay") <= day), name, "code", "ngay")
        for df in (store, perturbed_store)
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize("n_learning", [0, 1, 2, 30])
def test_forecasts_handle_small_or_empty_training_sets(spark, n_learning):
    rows = make_rows_from_returns("A", [0.1, 0.0] * 40, start=date(2024, 1, 1))
    store = frame(
        spark,
        "quote_store",
        [row | {"khoiluongkhoplenh": i % 2} for i, row in enumerate(rows)],
    )
    volumes = forecasts.forecast_volume(
        store, cut_off=rows[20 + n_learning]["ngay"]
    ).toPandas()
    assert np.isfinite(volumes.predicted).all()
    assert (volumes.predicted == volumes.baseline).all() == (n_learning == 0)
    moves = forecasts.predict_large_moves(
        store, cut_off=rows[21 + n_learning]["ngay"]
    ).toPandas()
    assert moves.probability.between(0, 1).all()


def test_autoregression_matches_numpy_least_squares(spark, data_dir):
    returns_by_code = {
        code: group.ret.to_numpy()
        for code, group in compute_store_returns(data_dir).groupby("code")
        if len(group) >= 32
    }
    fits = models.fit_return_autoregression(spark, data_dir).collect()
    assert {fit.code: fit.n_cases for fit in fits} == {
        code: len(returns) - 2 for code, returns in returns_by_code.items()
    }
    for fit in fits:
        returns = returns_by_code[fit.code]
        features = np.column_stack(
            [np.ones(len(returns) - 1), returns[1:], returns[:-1]]
        )
        weights, _, rank, _ = np.linalg.lstsq(features[:-1], returns[2:])
        assert list(fit[2:]) == (
            pytest.approx([*weights, features[-1] @ weights], abs=1e-9)
            if rank == 3
            else [None] * 4
        )


@pytest.mark.parametrize(
    "returns",
    [[0.0] * 42, [0.013] * 42, [0.01, -0.02] * 21],
    ids=["flat", "steady", "bouncing"],
)
def test_rank_deficient_autoregression_returns_nulls(spark, returns):
    store = frame(spark, "quote_store", make_rows_from_returns("A", returns))
    assert fit_autoregression(store).collect() == [("A", 40, None, None, None, None)]


def garch_path(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0
    for ret in returns:
        log_likelihood = log_likelihood - (np.log(variance) + ret**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * ret**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_are_consistent_and_no_worse_than_grid_search(spark, data_dir):
    returns_by_code = {
        code: group.ret.to_numpy()
        for code, group in compute_store_returns(data_dir).groupby("code")
    }
    grid = (
        np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
        / 20
    )
    fits = models.fit_garch_volatility(spark, data_dir).collect()
    assert {fit.code: fit.n_returns for fit in fits} == {
        code: len(returns)
        for code, returns in returns_by_code.items()
        if len(returns) >= 100 and returns.any()
    }
    for fit in fits:
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        assert fit[4:] == pytest.approx(
            garch_path(returns_by_code[fit.code], fit.alpha, fit.beta), rel=1e-9
        )
        assert (
            fit.log_likelihood
            >= garch_path(returns_by_code[fit.code], *grid)[0].max() - 1e-6
        )


def assert_is_leading_factor(spark, data_dir, **kwargs):
    matrix = (
        compute_store_returns(data_dir)
        .pivot(index="code", columns="ngay", values="ret")
        .dropna(thresh=30)
    )
    result = (
        fit_market_factor(read_table(spark, data_dir, "quote_store"), **kwargs)
        .toPandas()
        .set_index("code")
    )
    assert result.n_returns.to_dict() == matrix.count(axis=1).to_dict()
    loadings = result.loading[matrix.index].to_numpy()
    returns = matrix.fillna(0).to_numpy()
    max_explained_share = np.linalg.norm(returns, 2) ** 2 / (returns**2).sum()
    assert (
        np.linalg.norm(loadings) == pytest.approx(1, abs=1e-12) and loadings.sum() >= 0
    )
    assert ((loadings @ returns) ** 2).sum() / (returns**2).sum() == pytest.approx(
        max_explained_share, rel=1e-9
    )
    assert result.explained_share.to_numpy() == pytest.approx(
        max_explained_share, rel=1e-9
    )


def test_market_factor_is_leading_singular_vector(spark, data_dir):
    assert_is_leading_factor(spark, data_dir)


def test_market_factor_converges_on_long_white_noise_series(spark, tmp_path):
    noise = np.random.default_rng(0).normal(0, 0.01, (80, 2500))
    rows = [
        row
        for i, returns in enumerate(noise)
        for row in make_rows_from_returns(str(i), returns)
    ]
    assert_is_leading_factor(spark, write_tables(tmp_path, {"quote_store": rows}))


def test_constant_prices_yield_no_factor_and_one_cluster(spark):
    store = frame(
        spark,
        "quote_store",
        make_rows_from_returns("A", [0] * 40) + make_rows_from_returns("B", [0] * 40),
    )
    assert fit_market_factor(store).collect() == []
    assert collect_column(cluster_symbols(store), "cluster_no") == [0, 0]


@pytest.mark.parametrize("n_symbols", [2, 4])
def test_fewer_symbols_than_clusters_yields_singleton_clusters(spark, n_symbols):
    rows = [
        row
        for i in range(n_symbols)
        for row in make_rows_from_returns(str(i), [0, i / 100] * 20)
    ]
    assert (
        len(
            set(
                collect_column(
                    cluster_symbols(frame(spark, "quote_store", rows)), "cluster_no"
                )
            )
        )
        == n_symbols
    )


def test_clustering_converges_with_low_inertia(spark, data_dir):
    returns = compute_store_returns(data_dir)
    turnover = returns.giatrikhoplenh.where(
        np.isfinite(returns.giatrikhoplenh) & (returns.giatrikhoplenh > 0), 0
    )
    by_code = returns.assign(
        liquidity=np.log1p(turnover), has_deal=returns.klthoathuan > 0
    ).groupby("code")
    expected = pd.concat(
        [by_code.ret.std(), by_code.liquidity.mean(), by_code.has_deal.mean()], axis=1
    )
    symbols = (
        models.cluster_symbols(spark, data_dir)
        .toPandas()
        .set_index("code")
        .sort_index()
    )
    features = symbols[list(FEATURE_COLUMNS)]
    assert features.to_numpy() == pytest.approx(
        expected[by_code.size() >= 30].to_numpy()
    )

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(symbols.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == symbols.cluster_no).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.45 * scaled_features.size


def test_injected_feed_errors_rank_among_top_suspects(spark, sample_dir):
    store, listings = read_tables(spark, sample_dir, "quote_store", "listings")
    clean_quotes = (
        score_suspect_quotes(store, listings)
        .where("score = 0")
        .orderBy(xxhash64("code", "ngay"))
        .head(3)
    )
    errors = [("giadongcua", 10), ("giadieuchinh", 0.1), ("giacaonhat", math.nan)]
    for quote, (column, multiplier) in zip(clean_quotes, errors):
        is_target = (col("code") == quote.code) & (col("ngay") == quote.ngay)
        store = store.withColumn(
            column, col(column) * when(is_target, multiplier).otherwise(1)
        )

    scored = (
        score_suspect_quotes(store, listings)
        .toPandas()
        .set_index(["code", "ngay"])
        .sort_values("suspect_rank")
    )
    assert (
        list(scored.suspect_rank) == list(range(1, store.count() + 1))
        and scored.score.is_monotonic_decreasing
    )
    assert all(
        scored.suspect_rank[quote.code, quote.ngay] <= 0.04 * len(scored)
        for quote in clean_quotes
    )
    assert scored.main_symptom.notna().mean() < 0.05
