"""Streaming state stored alongside the checkpoint, partitioned so that each batch reads only what it needs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom.folders import with_isolated_append, glob_names
from quoteloom.sources.parquet import create_empty_df


@dataclass(frozen=True)
class Journal:
    """Parquet dataset partitioned by an integer bucket ID (`shelf`). Each row records the `batch_no` that added it.

    A batch appends distinct rows, and the same rows again if it is retried, so duplicates are dropped on read.
    """

    path: str
    schema: str

    def add(self, df: DataFrame, bucket: Column, batch_no: int) -> None:
        bucketed = df.withColumns(
            {"batch_no": lit(batch_no).cast("bigint"), "shelf": bucket}
        )
        with_isolated_append(bucketed.hint("rebalance", "shelf").write).partitionBy(
            "shelf"
        ).parquet(self.path)

    def shelves(self, spark: SparkSession) -> set[int]:
        return {
            int(name.removeprefix("shelf="))
            for name in glob_names(spark, f"{self.path}/shelf=*")
        }

    def folders(self, bucket_ids: Iterable[int]) -> list[str]:
        return [f"{self.path}/shelf={bucket_id}" for bucket_id in sorted(bucket_ids)]

    def read(self, spark: SparkSession, bucket_ids: Iterable[int]) -> DataFrame:
        schema = f"{self.schema}, batch_no bigint"
        paths = self.folders(self.shelves(spark).intersection(bucket_ids))
        return (
            spark.read.schema(schema).parquet(*paths).distinct()
            if paths
            else create_empty_df(spark, schema)
        )


def collect_bucket_ids(df: DataFrame, bucket: Column) -> set[int]:
    return {
        bucket_id for (bucket_id,) in df.select(bucket).dropna().distinct().collect()
    }
