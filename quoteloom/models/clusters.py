"""Cluster symbols by trading behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
    struct,
    zeroifnull,
)

from quoteloom.analytics.series import returns
from quoteloom.folders import materialize
from quoteloom.functions.numbers import finite_or_null, positive_or_null

FEATURE_COLUMNS = ("volatility", "liquidity", "deal_share")

_MAX_ITERATIONS = 100


def compute_trading_features(store: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each symbol's volatility, mean log turnover and fraction of days with a negotiated deal.

    Only days with a return are included.
    """
    returns_df = returns(store, "giatrikhoplenh", "klthoathuan")
    features_df = returns_df.groupBy("code").agg(
        count("*").alias("n_returns"),
        stddev_samp("ret").alias("volatility"),
        avg(log1p(zeroifnull(positive_or_null("giatrikhoplenh")))).alias("liquidity"),
        (count_if(col("klthoathuan") > 0) / count("*")).alias("deal_share"),
    )
    return features_df.filter(col("n_returns") >= min_returns).drop("n_returns")


def cluster_symbols(
    store: DataFrame, n_clusters: int = 5, restarts: int = 3
) -> DataFrame:
    """Return each symbol's features and `cluster_no` from the lowest-cost k-means run on the standardised features."""
    features_df = materialize(compute_trading_features(store), "traits")
    feature_stats = features_df.agg(
        *(
            struct(avg(finite_or_null(name)), stddev_pop(finite_or_null(name)))
            for name in FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return features_df.withColumn("cluster_no", lit(0))

    z_scores = {
        f"{name}_score": (
            zeroifnull((finite_or_null(name) - mean) / stddev) if stddev else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    }
    assembled_df = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(features_df.withColumns(z_scores))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=n_clusters, maxIter=_MAX_ITERATIONS, solver="row", predictionCol="cluster_no"
    )
    models = (
        k_means.fit(assembled_df, {k_means.seed: seed}) for seed in range(restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembled_df).select(
        "code", *FEATURE_COLUMNS, "cluster_no"
    )
