"""Table interfaces used by the loaders, and their Parquet implementations.

Every write goes to its own folder and is committed only once Spark writes its success marker. Partial writes are
therefore never visible, and no files are ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when
from pyspark.sql.types import StructType

from quoteloom.folders import glob_paths
from quoteloom.operators.ordering import keep_last
from quoteloom.schema import QUOTE_KEY
from quoteloom.sources.parquet import create_empty_df

_SUCCESS_MARKER = "/_SUCCESS"
_WRITE_RANGE_SCHEMA = "first_write bigint, last_write bigint"


class KeyedTable(Protocol):
    """A table with one row per key."""

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows with distinct keys, replacing the entire stored row for each key. Idempotent."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""


class AppendTable(Protocol):
    """An append-only table. If `finite_only` is set, it cannot store NaN or infinity."""

    finite_only: bool

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, skipping the write if `batch_id` has already been committed."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows."""


@dataclass(frozen=True)
class ParquetAppendTable:
    """An append-only table that stores each named batch exactly once."""

    path: str
    schema: str
    finite_only = False

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        folder = f"{self.path}/batch-{batch_id or uuid4().hex}"
        if not _list_committed_folders(df.sparkSession, f"{folder}/try-*"):
            _write(df, self.schema, f"{folder}/try-{uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        return _read_parquet_folders(
            spark,
            self.schema,
            _list_committed_folders(spark, f"{self.path}/batch-*/try-*"),
        )

    def batches(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return a DataFrame for each committed batch, keyed by its supplied or generated ID."""
        folders = _list_committed_folders(spark, f"{self.path}/batch-*/try-*")
        return {
            folder.split("/")[-2].removeprefix("batch-"): _read_parquet_folders(
                spark, self.schema, [folder]
            )
            for folder in folders
        }


class _Commit(NamedTuple):
    number: int
    folder: str

    @property
    def is_full(self) -> bool:
        return not self.folder.endswith("=upsert")


@dataclass(frozen=True)
class ParquetKeyedTable:
    """A merge-on-read table with last-write-wins semantics per key. Concurrent writers are not supported.

    An upsert writes only its own rows, regardless of table size. Reads merge the upserts since the last full write.
    After `max_upserts` upserts, the table is compacted into a new full write, which preserves all rows and outcomes.
    """

    path: str
    schema: str
    keys: Sequence[str] = QUOTE_KEY
    max_upserts: int = 64

    def upsert(self, df: DataFrame) -> None:
        self._add(df, "upsert")
        if (
            sum(not commit.is_full for commit in self._live_writes(df.sparkSession))
            >= self.max_upserts
        ):
            self.compact(df.sparkSession)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents."""
        self._add(df, "full")

    def compact(self, spark: SparkSession) -> None:
        """Compact the active commits into one, preserving each row's first and last write numbers."""
        self._add(self._with_write_numbers(spark), "compacted", _WRITE_RANGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        commits = self._live_writes(spark)
        current_df = self._rows(spark, commits[:1])
        if len(commits) > 1:
            changes_df = self._rows(spark, commits[1:])
            unchanged_df = current_df.join(changes_df, list(self.keys), "left_anti")
            latest_df = (
                keep_last(changes_df, self.keys, ["write_no"])
                if len(commits) > 2
                else changes_df
            )
            current_df = latest_df.unionByName(unchanged_df)
        return current_df.drop("write_no")

    def last_write_no(self, spark: SparkSession) -> int:
        """Return the latest write number, committed or not, or 0 for a new table."""
        return max(self._write_numbers(spark), default=0)

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List folders that new readers no longer need. They can be deleted once in-flight reads finish."""
        oldest_active_no = min(
            (commit.number for commit in self._live_writes(spark)), default=0
        )
        return [
            f"{self.path}/write_no={write_no}"
            for write_no in self._write_numbers(spark)
            if write_no < oldest_active_no
        ]

    def read_outcomes(
        self,
        spark: SparkSession,
        since: int,
        replaced: str = "replaced",
        kept: str = "kept",
    ) -> DataFrame:
        """Return the current rows with the `outcome` of the upserts after write `since`: inserted, replaced or kept."""
        later_writes = (
            write_no for write_no in self._write_numbers(spark) if write_no > since
        )
        if any(
            _list_committed_folders(
                spark, f"{self.path}/write_no={write_no}/write_kind=full"
            )
            for write_no in later_writes
        ):
            raise ValueError(f"{self.path} was replaced after write {since}")
        first_write = col("first_write")
        last_write = col("last_write")
        outcome = (
            when(first_write > since, "inserted")
            .when(last_write > since, replaced)
            .otherwise(kept)
        )
        return (
            self._with_write_numbers(spark)
            .withColumn("outcome", outcome)
            .drop(first_write, last_write)
        )

    def _with_write_numbers(self, spark: SparkSession) -> DataFrame:
        """Return the current rows with the `first_write` and `last_write` of each key."""
        return (
            self._rows(spark, self._live_writes(spark), _WRITE_RANGE_SCHEMA)
            .groupBy(*self.keys)
            .agg(
                max_by(
                    struct(*StructType.fromDDL(self.schema).names), "write_no"
                ).alias("row"),
                F.min(coalesce("first_write", "write_no")).alias("first_write"),
                F.max(coalesce("last_write", "write_no")).alias("last_write"),
            )
            .select("row.*", "first_write", "last_write")
        )

    def _add(self, df: DataFrame, write_kind: str, *extra_columns: str) -> None:
        folder = f"{self.path}/write_no={self.last_write_no(df.sparkSession) + 1}/write_kind={write_kind}"
        _write(df, ", ".join([self.schema, *extra_columns]), folder)

    def _write_numbers(self, spark: SparkSession) -> list[int]:
        return sorted(
            int(folder.rpartition("=")[2])
            for folder in glob_paths(spark, f"{self.path}/write_no=*")
        )

    def _live_writes(self, spark: SparkSession) -> list[_Commit]:
        """Return the commits from the last full write onward, oldest first."""
        newest_first: list[_Commit] = []
        for write_no in reversed(self._write_numbers(spark)):
            folders = _list_committed_folders(
                spark, f"{self.path}/write_no={write_no}/write_kind=*"
            )
            newest_first += [_Commit(write_no, folder) for folder in folders]
            if newest_first and newest_first[-1].is_full:
                break
        return newest_first[::-1]

    def _rows(
        self, spark: SparkSession, commits: Sequence[_Commit], *extra_columns: str
    ) -> DataFrame:
        schema = ", ".join(
            [self.schema, *extra_columns, "write_no bigint, write_kind string"]
        )
        return _read_parquet_folders(
            spark, schema, [commit.folder for commit in commits], basePath=self.path
        ).drop("write_kind")


def _write(df: DataFrame, schema: str, folder: str) -> None:
    writer = df.to(StructType.fromDDL(schema)).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder
    )


def _list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    return [
        marker.removesuffix(_SUCCESS_MARKER)
        for marker in glob_paths(spark, pattern + _SUCCESS_MARKER)
    ]


def _read_parquet_folders(
    spark: SparkSession, schema: str, folders: Sequence[str], **options: str
) -> DataFrame:
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(*folders)
