"""Queries that fit a model to the keyed store and return its estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models import clusters, factor, forecasts, per_symbol, suspects
from quoteloom.sources.tables import read_table, read_tables


def _read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_store")


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily matched volume from prior days, using a single model for all symbols."""
    return forecasts.forecast_volume(_read_store(spark, data_dir))


def predict_large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a symbol's next daily return exceeds 3% in absolute value."""
    return forecasts.predict_large_moves(_read_store(spark, data_dir))


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by volatility, liquidity and negotiated deal activity."""
    return clusters.cluster_symbols(_read_store(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's loading on the dominant common factor across all returns."""
    return factor.fit_market_factor(_read_store(spark, data_dir))


def fit_return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(2) model per symbol to predict the next return from the previous two."""
    return per_symbol.fit_autoregression(_read_store(spark, data_dir))


def fit_garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast next-day volatility."""
    return per_symbol.fit_garch(_read_store(spark, data_dir))


def score_suspect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored quotes by how likely they are to be feed errors."""
    return suspects.score_suspect_quotes(
        *read_tables(spark, data_dir, "quote_store", "listings")
    )
