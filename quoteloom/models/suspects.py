"""Unsupervised anomaly detection that ranks stored quotes as potential feed errors.

Each anomaly feature measures one kind of inconsistency within a quote or between adjacent quotes. Feature
distributions are estimated per venue from the quotes themselves. A quote's score is the sum of its feature surprisals,
each the negative log of the fraction of quotes that are at least as extreme (Li et al., 2022).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    log2,
    map_from_entries,
    struct,
    when,
)

from quoteloom.analytics.market import UNKNOWN
from quoteloom.analytics.series import symbol_date_window, lag_by_date
from quoteloom.folders import materialize
from quoteloom.functions.numbers import (
    sum_columns,
    non_negative_or_null,
    positive_or_null,
)
from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.ordering import rank_rows
from quoteloom.schema import MEASURE_COLUMNS, PRICE_COLUMNS, QUOTE_KEY

# Prices are quoted in thousands of currency units, traded values in units.
_PRICE_UNIT = 1000
# Bucket widths double starting from this value. Smaller magnitudes are rounding noise from a price's last digit.
_MIN_ANOMALY_MAGNITUDE = 0.005


def score_suspect_quotes(store: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each quote's anomaly `score`, `suspect_rank` (1 is the most anomalous) and `main_symptom`, if any."""
    quotes_df = store.join(
        listings.select("code", "venue", "band_pct"), "code", "left"
    ).fillna(UNKNOWN, "venue")
    buckets = {
        name: floor(log2(1 + magnitude / _MIN_ANOMALY_MAGNITUDE))
        for name, magnitude in _anomaly_features().items()
    }
    bucketed_df = materialize(
        quotes_df.withColumns(buckets).select(*QUOTE_KEY, "venue", *buckets), "symptoms"
    )

    surprisals_df = bucketed_df.join(
        broadcast_if_small(_fit_surprisal_maps(bucketed_df, list(buckets))), "venue"
    ).withColumns(
        {
            name: col("surprises")[_surprisal_key(lit(name), col(name))]
            for name in buckets
        }
    )
    top_feature = greatest(
        *(
            struct(col(name).alias("surprise"), lit(name).alias("name"))
            for name in buckets
        )
    )
    scored_df = surprisals_df.select(
        *QUOTE_KEY,
        sum_columns(map(col, buckets)).alias("score"),
        when(top_feature["surprise"] > 0, top_feature["name"]).alias("main_symptom"),
    )
    ranked_df = rank_rows(scored_df, keys=[], order=[desc("score"), *QUOTE_KEY])
    return ranked_df.select(
        *QUOTE_KEY, "score", col("rank").alias("suspect_rank"), "main_symptom"
    )


def _fit_surprisal_maps(
    bucketed_df: DataFrame, feature_columns: list[str]
) -> DataFrame:
    """Build a map from (feature, bucket) to surprisal for each venue. Log-scale buckets keep the maps small."""
    counts_df = (
        bucketed_df.unpivot("venue", feature_columns, "symptom", "grade")
        .groupBy("venue", "symptom", "grade")
        .count()
    )
    feature_window = Window.partitionBy("venue", "symptom")
    tail_count = F.sum("count").over(feature_window.orderBy(desc("grade")))
    entries = collect_list(
        struct(_surprisal_key(col("symptom"), col("grade")), "surprise")
    )
    return (
        counts_df.withColumn(
            "surprise", log(F.sum("count").over(feature_window) / tail_count)
        )
        .groupBy("venue")
        .agg(map_from_entries(entries).alias("surprises"))
    )


def _surprisal_key(feature: Column, bucket: Column) -> Column:
    return struct(feature.alias("symptom"), bucket.alias("grade"))


def _anomaly_features() -> dict[str, Column]:
    """Return non-negative anomaly magnitudes by feature name. Price features are log differences."""
    adjusted, close, opening, high, low = (
        log(positive_or_null(name)) for name in PRICE_COLUMNS
    )
    log_vwap = log(positive_or_null("giatrikhoplenh")) - log(
        positive_or_null("khoiluongkhoplenh") * float(_PRICE_UNIT)
    )
    valid_values = (
        positive_or_null(name) if name in PRICE_COLUMNS else non_negative_or_null(name)
        for name in MEASURE_COLUMNS
    )
    allowed_move = -log1p(-positive_or_null("band_pct") / 100)
    return {
        "unusable_values": sum_columns(
            value.isNull().cast("double") for value in valid_values
        ),
        "high_below_low": _max_excess(low - high),
        "outside_range": _max_excess(
            greatest(close, opening) - high, low - least(close, opening)
        ),
        "value_against_volume": _max_excess(
            log_vwap - greatest(high, low), least(high, low) - log_vwap
        ),
        "price_spike": _max_excess(_spike_magnitude(adjusted) - allowed_move),
        "adjustment_spike": _spike_magnitude(adjusted - close),
    }


def _max_excess(*distances: Column) -> Column:
    return greatest(lit(0.0), *distances)


def _spike_magnitude(value: Column) -> Column:
    """Return how far a value is above or below both neighbours. A level shift, such as a stock split, scores 0."""
    prev_diff = value - lag_by_date(value)
    next_diff = value - lead(value).over(symbol_date_window())
    return when(
        prev_diff * next_diff > 0, least(F.abs(prev_diff), F.abs(next_diff))
    ).otherwise(0.0)
