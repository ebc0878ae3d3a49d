"""Streaming jobs that maintain live market views: latest quotes, weekly candles and price-limit alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    struct,
    trunc,
    try_add,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.numbers import (
    sum_columns,
    finite_or_null,
    non_negative_or_null,
    positive_or_null,
)
from quoteloom.operators import strict
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lenient import usable_quotes
from quoteloom.schema import (
    CLEAN_SCHEMA,
    LOG_ORDER,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    QUOTE_KEY,
)
from quoteloom.sources.stores import AppendTable, KeyedTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.dedup import deduplicate_keep_first
from quoteloom.streaming.runner import append_into, upsert_into

LATEST_QUOTE_SCHEMA = f"{CLEAN_SCHEMA}, {POSITION_SCHEMA}, n_messages bigint"
WEEKLY_CANDLE_SCHEMA = (
    "code string, week_start date, n_days bigint, open_price double, high_price double, low_price double, "
    "close_price double, matched_volume bigint"
)
LIMIT_ALERT_SCHEMA = f"code string, ngay date, direction string, change_pct double, band_pct double, {POSITION_SCHEMA}"

LIMIT_MARGIN_PCT = 0.5


def keep_latest_quotes(
    spark: SparkSession,
    topic: Topic,
    board: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest quote for each `code`. A correction replaces it; a quote for an earlier date never does."""
    quotes_df = usable_quotes(topic.stream(spark))
    latest_df = quotes_df.groupBy("code").agg(
        max_by(struct(*quotes_df.columns), struct("ngay", *LOG_ORDER)).alias("latest"),
        count("*").alias("n_messages"),
    )
    return upsert_into(
        latest_df.select("latest.*", "n_messages"), board, checkpoint, every
    )


def keep_weekly_candles(
    spark: SparkSession,
    topic: Topic,
    candles: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a candle per `code` and `week_start` from the first message of each day, however late it arrives.

    Each week's state has one column per weekday, so a single aggregation both deduplicates and builds the candle.
    """
    measures = (
        "giamocua",
        "giacaonhat",
        "giathapnhat",
        "giadongcua",
        "khoiluongkhoplenh",
    )
    bar = struct(
        positive_or_null("giamocua").alias("open"),
        positive_or_null("giacaonhat").alias("high"),
        positive_or_null("giathapnhat").alias("low"),
        positive_or_null("giadongcua").alias("close"),
        non_negative_or_null("khoiluongkhoplenh").alias("volume"),
    )
    bars_df = usable_quotes(topic.stream(spark), measures=measures).select(
        "code",
        trunc("ngay", "week").alias("week_start"),
        F.weekday("ngay").alias("weekday"),
        struct(*LOG_ORDER).alias("position"),
        bar.alias("bar"),
    )
    day_columns = [f"day_{weekday}" for weekday in range(7)]
    weekly_df = bars_df.groupBy("code", "week_start").agg(
        *(
            min_by("bar", when(col("weekday") == weekday, col("position"))).alias(
                day_column
            )
            for weekday, day_column in enumerate(day_columns)
        )
    )

    def get_daily_values(field: str) -> list[Column]:
        return [col(day_column)[field] for day_column in day_columns]

    total_volume = reduce(try_add, map(zeroifnull, get_daily_values("volume")))
    candles_df = weekly_df.select(
        "code",
        "week_start",
        sum_columns(
            col(day_column).isNotNull().cast("bigint") for day_column in day_columns
        ).alias("n_days"),
        coalesce(*get_daily_values("open")).alias("open_price"),
        greatest(*get_daily_values("high")).alias("high_price"),
        least(*get_daily_values("low")).alias("low_price"),
        coalesce(*reversed(get_daily_values("close"))).alias("close_price"),
        when(coalesce(*get_daily_values("volume")).isNotNull(), total_volume).alias(
            "matched_volume"
        ),
    )
    return upsert_into(candles_df, candles, checkpoint, every)


def alert_on_limit_moves(
    spark: SparkSession,
    topic: Topic,
    listings: DataFrame,
    alerts: AppendTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Alert once per symbol, date and direction when a valid message reports a move near or past the daily limit."""
    change_pct = col("change_pct")
    price_moves_df = (
        strict.select_valid_rows(strict.validate(topic.stream(spark)))
        .select(
            *QUOTE_KEY,
            finite_or_null("thay_doi_phan_tram").alias("change_pct"),
            *POSITION_COLUMNS,
        )
        .filter(change_pct != 0)
    )
    price_bands_df = listings.select(
        "code", finite_or_null("band_pct").alias("band_pct")
    ).dropna()
    near_limit_df = (
        join_lookup(price_moves_df, price_bands_df, "code", salt_by=POSITION_COLUMNS)
        .filter(F.abs(change_pct) >= col("band_pct") - LIMIT_MARGIN_PCT)
        .withColumn("direction", when(change_pct > 0, "up").otherwise("down"))
    )
    return append_into(
        deduplicate_keep_first(near_limit_df, (*QUOTE_KEY, "direction")),
        alerts,
        checkpoint,
        every,
    )
