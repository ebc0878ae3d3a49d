"""Jobs that rebuild and repair the keyed store of clean quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    min_by,
    rank,
    struct,
    try_divide,
    when,
)

from quoteloom.folders import materialize
from quoteloom.functions.numbers import is_positive
from quoteloom.operators import lenient
from quoteloom.operators.ordering import keep_first
from quoteloom.operators.pages import pages_read, explode_page_rows
from quoteloom.operators.versions import latest_versions
from quoteloom.schema import CLEAN_COLUMNS, MEASURE_COLUMNS, QUOTE_KEY
from quoteloom.sources.stores import KeyedTable, ParquetKeyedTable
from quoteloom.sources.topics import Topic


def rebuild(spark: SparkSession, topic: Topic, store: ParquetKeyedTable) -> None:
    """Overwrite the store with the result the streaming loader would produce from the full topic."""
    store.replace(lenient.first_seen_quotes(topic.read(spark)))


def apply_corrections(spark: SparkSession, topic: Topic, store: KeyedTable) -> None:
    """Upsert the latest version of every quote in the topic, unlike the streaming loader, which keeps the first."""
    store.upsert(latest_versions(topic.read(spark)))


def backfill(history: DataFrame, store: KeyedTable) -> None:
    """Backfill missing rows and null measures from the history. Existing values are kept; a rerun writes nothing."""
    incoming = keep_first(lenient.parse_history(history), QUOTE_KEY, ["line_no"])
    stored = store.read(history.sparkSession).select(
        *QUOTE_KEY, struct(*MEASURE_COLUMNS).alias("stored")
    )
    backfilled = incoming.join(stored, list(QUOTE_KEY), "left").withColumns(
        {name: coalesce(col("stored")[name], name) for name in MEASURE_COLUMNS}
    )
    store.upsert(
        backfilled.filter(~struct(*MEASURE_COLUMNS).eqNullSafe(col("stored"))).select(
            *CLEAN_COLUMNS
        )
    )


def restate_adjusted_prices(attempts: DataFrame, store: KeyedTable) -> DataFrame:
    """Restate the stored adjusted prices from each symbol's latest fetch, and return the old and new prices.

    A split or dividend changes all earlier adjusted prices, but a fetch covers a limited date range. The anchor is
    the earliest date with both a fetched and a stored price, and their ratio is used to back-adjust earlier dates.
    """
    stored_price = col("giadieuchinh")
    fetched_price = col("fetched_price")
    overlap_date = when(
        fetched_price.isNotNull() & is_positive("giadieuchinh"), col("ngay")
    )
    symbol_window = Window.partitionBy("code")
    anchored = (
        store.read(attempts.sparkSession)
        .join(_get_latest_fetched_prices(attempts), list(QUOTE_KEY), "left")
        .withColumns(
            {
                "anchor": F.min(overlap_date).over(symbol_window),
                "factor": min_by(
                    try_divide(fetched_price, stored_price), overlap_date
                ).over(symbol_window),
            }
        )
        .filter(col("anchor").isNotNull())
    )
    back_adjusted_price = when(
        col("ngay") < col("anchor"), stored_price * col("factor")
    )
    restated = materialize(
        anchored.withColumns(
            {
                "stored_price": stored_price,
                "giadieuchinh": coalesce(
                    fetched_price, back_adjusted_price, stored_price
                ),
            }
        ),
        "restated",
    )
    store.upsert(
        restated.filter(~col("giadieuchinh").eqNullSafe(col("stored_price"))).select(
            *CLEAN_COLUMNS
        )
    )
    return restated.select(
        *QUOTE_KEY,
        "stored_price",
        col("giadieuchinh").alias("restated_price"),
        "factor",
    )


def _get_latest_fetched_prices(attempts: DataFrame) -> DataFrame:
    run_rank = rank().over(Window.partitionBy("code").orderBy(desc("run_id")))
    latest_run = (
        pages_read(attempts).withColumn("age", run_rank).filter(col("age") == 1)
    )
    valid_prices = lenient.parse_history(explode_page_rows(latest_run)).filter(
        is_positive("giadieuchinh")
    )
    return keep_first(valid_prices, QUOTE_KEY, ["page_index", "pos"]).select(
        *QUOTE_KEY, col("giadieuchinh").alias("fetched_price")
    )
