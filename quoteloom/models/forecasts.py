"""Market-wide forecasts. Each model trains on dates before a cut-off and predicts every date on or after it.

Features use only data from before the forecast date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, least, lit, log, log1p

from quoteloom.analytics.series import (
    lag_by_date,
    returns,
    row_no,
    preceding_window,
    get_valid_volumes,
)
from quoteloom.folders import materialize
from quoteloom.functions.numbers import sum_columns
from quoteloom.schema import QUOTE_KEY

TRAINING_CUTOFF = date(2024, 9, 1)
WARM_UP_ROWS = 20
LARGE_MOVE_THRESHOLD = 0.030001

_REG_PARAM = 1e-4
# Bound absolute returns before taking logs, so that neither flat days nor bad prices dominate the fit.
_SMALLEST_MOVE, _LARGEST_MOVE = 0.002, 0.25


def forecast_volume(store: DataFrame, cut_off: date = TRAINING_CUTOFF) -> DataFrame:
    """Forecast each day's log matched volume, falling back to the previous day's value if there is no training data.

    The model is a linear regression on the differences between the symbol's trailing means and its previous log volume.
    """
    actual = col("actual")
    baseline = col("baseline")
    means = _trailing_means("pull", actual, [2, 5, 10, 20, 60])
    features = {name: mean - lag_by_date(actual) for name, mean in means.items()}
    volumes_df = get_valid_volumes(store).select(
        *QUOTE_KEY, log1p("volume").alias("actual")
    )
    samples_df = _build_samples(
        volumes_df,
        {
            "baseline": lag_by_date(actual),
            "label": actual - lag_by_date(actual),
            **features,
        },
    )

    train_df = samples_df.filter(col("ngay") < cut_off)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    delta = (
        lit(min_label or 0.0)
        if min_label == max_label
        else _fit_linear(train_df, list(features), "gaussian")
    )
    predicted = (baseline + delta).alias("predicted")
    return samples_df.filter(col("ngay") >= cut_off).select(
        *QUOTE_KEY, actual, baseline, predicted
    )


def predict_large_moves(
    store: DataFrame,
    cut_off: date = TRAINING_CUTOFF,
    large_move: float = LARGE_MOVE_THRESHOLD,
) -> DataFrame:
    """Forecast the probability that a day's absolute return exceeds `large_move`.

    The model is a logistic regression on the symbol's trailing mean absolute returns and its frequency of large moves.
    Falls back to the Laplace-smoothed base rate unless the training data contains both classes.
    """
    abs_return = least(F.abs("ret"), lit(_LARGEST_MOVE))
    is_large = F.abs("ret") > large_move
    label = is_large.cast("double")
    means = _trailing_means("size", abs_return, [1, 5, 20, 60])
    features = {
        name: log(mean + _SMALLEST_MOVE) for name, mean in means.items()
    } | _trailing_means("share", label, [20])
    samples_df = _build_samples(
        returns(store), {"is_large": is_large, "label": label, **features}
    )

    train_df = samples_df.filter(col("ngay") < cut_off)
    n_samples, n_large = train_df.agg(count("*"), count_if("is_large")).first()
    if 0 < n_large < n_samples:
        probability = 1 / (1 + exp(-_fit_linear(train_df, list(features), "binomial")))
    else:
        probability = lit((n_large + 1) / (n_samples + 2))
    return samples_df.filter(col("ngay") >= cut_off).select(
        *QUOTE_KEY, "is_large", probability.alias("probability")
    )


def _trailing_means(
    prefix: str, value: Column, window_sizes: Sequence[int]
) -> dict[str, Column]:
    """Build a trailing mean for each window size plus an expanding mean, all excluding the current row."""
    return {
        f"{prefix}_{size or 'all'}": avg(value).over(preceding_window(size))
        for size in (*window_sizes, None)
    }


def _build_samples(series_df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    samples_df = series_df.withColumns({**columns, "row_no": row_no()}).filter(
        col("row_no") > WARM_UP_ROWS
    )
    return materialize(samples_df, "cases")


def _fit_linear(
    train_df: DataFrame, feature_columns: Sequence[str], family: str
) -> Column:
    """Fit a GLM on `label` and return the linear predictor as an expression, so that scoring is a plain projection."""
    assembled_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, tol=1e-4
    ).fit(assembled_df)
    return model.intercept + sum_columns(
        float(weight) * col(name)
        for name, weight in zip(feature_columns, model.coefficients)
    )
