"""Topics of keyed messages, backed by Kafka or Parquet files. Both are read with the columns of `MESSAGE_SCHEMA`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    current_timestamp,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quoteloom.folders import exists
from quoteloom.operators.ordering import rank_sorted_partitions
from quoteloom.schema import MESSAGE_SCHEMA, POSITION_COLUMNS
from quoteloom.sources.parquet import (
    append_text_rows,
    create_empty_df,
    read_parquet,
    stream_parquet,
)

KAFKA_FORMAT = "kafka"
NUM_PARTITIONS = 3

# Producer settings: acknowledged by all replicas, idempotent, batched and compressed.
PRODUCER_SETTINGS = {
    "kafka.acks": "all",
    "kafka.batch.size": "32768",
    "kafka.compression.type": "gzip",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "1",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.retries": "3",
}


class Topic(Protocol):
    """A partitioned log of messages."""

    def read(
        self, spark: SparkSession, headers: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read all retained messages as a batch, with the given headers (name to type) as additional columns."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, or resume from the checkpoint if there is one."""

    def publish(self, messages_df: DataFrame, order: Sequence[str] = ()) -> int:
        """Publish `msg_key` and `msg_value`, with all other columns as headers, and return the message count.

        Messages with the same key and the same value in the first `order` column get increasing offsets in that order.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options` are passed through to it.

    Each batch consumes all available messages. Limiting the batch size would cut off partitions at different offsets,
    which could change which version of a quote is seen first.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, headers: Mapping[str, str] | None = None
    ) -> DataFrame:
        reader = spark.read.format(KAFKA_FORMAT).options(
            **self._consumer_options(spark)
        )
        return _from_kafka(
            reader.option("includeHeaders", bool(headers)).load(), headers
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return _from_kafka(
            spark.readStream.format(KAFKA_FORMAT)
            .options(**self._consumer_options(spark))
            .load()
        )

    def publish(self, messages_df: DataFrame, order: Sequence[str] = ()) -> int:
        if order:
            messages_df = messages_df.repartition(
                "msg_key", order[0]
            ).sortWithinPartitions(*order)
        records_df, observation = _observe_row_count(_to_kafka(messages_df))
        records_df.write.format(KAFKA_FORMAT).options(**self._producer_options()).mode(
            "append"
        ).save()
        return observation.get["n"]

    def _consumer_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # A topic has few partitions. Without this, each would be read by a single task.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def _producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_SETTINGS,
            **self.options,
        }


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed topic, used to archive messages or to pass them between jobs without a broker.

    It reads as empty until the first publish. Concurrent publishers are not supported. Offsets are consecutive within
    each partition.
    """

    path: str
    name: str = "quotes"
    partitions: int = NUM_PARTITIONS

    def read(
        self, spark: SparkSession, headers: Mapping[str, str] | None = None
    ) -> DataFrame:
        columns = [
            MESSAGE_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in (headers or {}).items()),
        ]
        if not exists(spark, self.path):
            return create_empty_df(spark, ", ".join(columns))
        return read_parquet(
            spark, self.path, ", ".join(columns), spread_by=POSITION_COLUMNS
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA)

    def publish(self, messages_df: DataFrame, order: Sequence[str] = ()) -> int:
        key = col("msg_key").cast("binary")
        partition_no = col("partition_no")
        partitioned_df = messages_df.withColumn(
            "partition_no", pmod(xxhash64(key), self.partitions).cast("int")
        )
        if order:
            partitioned_df = partitioned_df.repartition("msg_key", order[0])
        ranked_df = rank_sorted_partitions(
            partitioned_df.sortWithinPartitions(partition_no, *order), ["partition_no"]
        )
        last_offset = coalesce(
            _get_max_offsets(self.read(messages_df.sparkSession))[partition_no], lit(-1)
        )
        message_columns = {
            "topic": lit(self.name),
            "msg_offset": last_offset + col("rank"),
            "sent_at": current_timestamp(),
            "msg_key": key,
            "msg_value": col("msg_value").cast("binary"),
        }
        records_df, observation = _observe_row_count(
            ranked_df.withColumns(message_columns).drop("rank", "group_size")
        )
        append_text_rows(records_df, self.path)
        return observation.get["n"]


def read_snapshot(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the topic up to its current end offsets. A plain Kafka `read` resolves new end offsets on every action."""
    messages_df = topic.read(spark)
    return messages_df.filter(
        col("msg_offset") <= _get_max_offsets(messages_df)[col("partition_no")]
    )


def _get_max_offsets(messages_df: DataFrame) -> Column:
    """Return a map literal from each partition to its highest offset."""
    max_offsets = (
        messages_df.groupBy("partition_no").agg(F.max("msg_offset")).dropna().collect()
    )
    return create_map(*(lit(value) for row in max_offsets for value in row)).cast(
        "map<int, bigint>"
    )


def _from_kafka(
    records_df: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        *(
            _get_header_text(name).try_cast(data_type).alias(name)
            for name, data_type in (headers or {}).items()
        ),
    )


def _to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages_df.columns
        if name not in ("msg_key", "msg_value")
    ]
    columns = [
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
    ]
    return messages_df.select(
        *columns, *([array(*headers).alias("headers")] if headers else [])
    )


def _get_header_text(name: str) -> Column:
    return get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, count("*").alias("n")), observation
