"""The end-to-end quote pipeline in a single Spark application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from quoteloom.jobs.publish import refresh_and_publish
from quoteloom.jobs.warehouse import replay
from quoteloom.operators.messages import with_payload
from quoteloom.sources.stores import AppendTable, KeyedTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.loaders import load_store


def fetch_to_stores(
    attempts: DataFrame,
    history_dir: str,
    topic: Topic,
    store: KeyedTable,
    warehouse: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
) -> DataFrame:
    """Refresh, publish and load both stores, then reconcile each symbol's messages against the written outputs."""
    spark = attempts.sparkSession
    refresh_and_publish(attempts, history_dir, topic)
    load_store(spark, topic, store, checkpoint).awaitTermination()
    replay(spark, topic, warehouse, quarantine)

    published = topic.read(spark, headers={"code": "string"})
    rejected = with_payload(quarantine.read(spark), ["code"]).select("payload.code")
    return _reconcile_outputs(
        published, store.read(spark), warehouse.read(spark), rejected
    )


def _reconcile_outputs(
    published: DataFrame, stored: DataFrame, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return each published symbol's row counts in the four outputs and its latest stored quote, in one shuffle."""
    combined = published.select("code", lit(1).alias("n_messages"))
    outputs = [
        stored.select("code", "ngay", "giadongcua", lit(1).alias("n_store")),
        loaded.select("code", lit(1).alias("n_warehouse")),
        rejected.select("code", lit(1).alias("n_rejected")),
    ]
    for output in outputs:
        # A row with a null symbol cannot be matched to a message, even one whose symbol is also null.
        combined = combined.unionByName(
            output.dropna(subset="code"), allowMissingColumns=True
        )
    counts = (
        count(name).alias(name)
        for name in ("n_messages", "n_store", "n_warehouse", "n_rejected")
    )
    latest_quote = [
        F.max("ngay").alias("last_day"),
        max_by("giadongcua", "ngay").alias("last_close"),
    ]
    return (
        combined.groupBy("code")
        .agg(*counts, *latest_quote)
        .filter(col("n_messages") > 0)
    )
