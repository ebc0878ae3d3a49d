"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

For each changed document, a batch records a reversal of the previous counts along with the new counts. These deltas
are added to the previous totals, so unchanged documents are never re-read.

Each batch writes its deltas and totals to its own directory, which becomes visible once an empty marker file with the
same name exists in `commits`. Already committed batches are skipped, and a batch that fails before committing has no
visible effect. Concurrent writers are not supported. The marker name also encodes the batch's id range, so later
batches only read the commits that they may need to reverse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from quoteloom.folders import create_marker, held, glob_names, temporary_folder
from quoteloom.llm.tokens import Tokenizer
from quoteloom.operators.ordering import keep_last, value_range
from quoteloom.sources.parquet import create_empty_df
from quoteloom.streaming.runner import for_each_batch

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_TOTALS = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
_DELTAS = f"doc_id long, {_TOTALS}"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the bytes and tokens in each row. Both counts are 0 for null text.

    Returns `doc_id`, `source`, `lang`, `tokenizer` (the version), `n_bytes` and `n_tokens`.
    """
    text = col("text").cast("string")
    return docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer.version).alias("tokenizer"),
        zeroifnull(octet_length(text)).cast("long").alias("n_bytes"),
        tokenizer.count(text).alias("n_tokens"),
    )


class _Commit(NamedTuple):
    number: int
    batch: str
    attempt: str
    lowest_id: int
    highest_id: int

    @classmethod
    def named(cls, name: str) -> _Commit:
        number, batch, attempt, min_id, max_id = name.split("_")
        return cls(int(number), batch, attempt, int(min_id), int(max_id))

    @property
    def name(self) -> str:
        return f"{self.number:010d}_{self.batch}_{self.attempt}_{self.lowest_id}_{self.highest_id}"


class TokenLedger:
    """A ledger of token counts stored in the directory `path`, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def totals(self) -> DataFrame:
        """Return `n_docs`, `n_bytes` and `n_tokens` for each non-empty group, including null sources and languages."""
        return self._read("totals", _TOTALS, self._commits()[-1:])

    def deltas(self) -> DataFrame:
        """Return all committed signed deltas. Summing them by document and group gives the current counts."""
        return self._read("deltas", _DELTAS, self._commits())

    def commit(
        self,
        batch: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if its name was already committed.

        `counts` (the output of `count_tokens`) is upserted by document and tokenizer version, and may change a
        document's source or language. Each `doc_id` in `deleted` is removed for all versions; unknown ids are ignored.
        A document in both inputs keeps only its new counts. Rows with the same id in a batch are all counted, and are
        later replaced together. Rows with a null id are counted, but cannot be updated or deleted.
        """
        commits = self._commits()
        digest = hashlib.sha256(batch.encode()).hexdigest()[:32]
        if any(commit.batch == digest for commit in commits):
            return False
        with temporary_folder(self.spark, "counts") as staging_dir:
            upserts = self._stored(counts, f"{staging_dir}/rows")
            affected_ids = _affected_ids(upserts, deleted)
            commit = _Commit(
                len(commits), digest, uuid4().hex, *value_range(affected_ids, "id")
            )
            deltas = _net_totals(
                upserts.unionByName(self._reversals(affected_ids, commit, commits)),
                "doc_id",
                *GROUP,
            )
            deltas.sortWithinPartitions("doc_id").write.parquet(
                self._path_of(commit, "deltas")
            )
        changes = self._read("deltas", _DELTAS, [commit]).drop("doc_id")
        _net_totals(self.totals().unionByName(changes), *GROUP).write.parquet(
            self._path_of(commit, "totals")
        )
        if self._commits() != commits:
            raise RuntimeError(
                f"Another writer changed {self.path} meanwhile; commit the batch again"
            )
        create_marker(self.spark, f"{self.path}/commits/{commit.name}")
        return True

    def follow(
        self,
        changes: DataFrame,
        tokenizers: Sequence[Tokenizer],
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Commit each micro-batch of a change stream exactly once, even if it is replayed after a failure.

        Each change is a document with a `revision` number and a `deleted` flag (null means false). Within a batch, the
        highest revision of each document is used, and deletes take precedence on ties. Later batches override earlier
        ones. Changes with a null id are ignored.
        """

        def commit_batch(df: DataFrame, batch: str) -> None:
            with held(
                keep_last(
                    df, ["doc_id"], ["revision", "deleted", "source", "lang", "text"]
                )
            ) as latest:
                counts = (
                    count_tokens(latest.filter(~col("deleted")), tokenizer)
                    for tokenizer in tokenizers
                )
                self.commit(
                    batch, reduce(DataFrame.union, counts), latest.filter("deleted")
                )

        is_deleted = col("deleted").eqNullSafe(True).alias("deleted")
        valid_df = changes.select(
            "doc_id", "revision", is_deleted, "source", "lang", "text"
        ).dropna(subset="doc_id")
        return for_each_batch(valid_df, commit_batch, checkpoint, every)

    def _stored(self, counts: DataFrame | None, path: str) -> DataFrame:
        """Stage the counts as deltas in Parquet and read them back, so that no text is tokenized twice."""
        if counts is None:
            return create_empty_df(self.spark, _DELTAS)
        deltas = counts.select(
            "doc_id", *GROUP, lit(1).alias("n_docs"), "n_bytes", "n_tokens"
        )
        deltas.to(create_empty_df(self.spark, _DELTAS).schema).write.parquet(path)
        return self.spark.read.schema(_DELTAS).parquet(path)

    def _reversals(
        self, affected_ids: DataFrame, commit: _Commit, prior_commits: list[_Commit]
    ) -> DataFrame:
        """Return the negated deltas of all prior commits for the affected documents."""
        min_id = commit.lowest_id
        max_id = commit.highest_id
        version = col("version")
        overlapping = [
            prior
            for prior in prior_commits
            if prior.lowest_id <= max_id and min_id <= prior.highest_id
        ]
        # Deltas are sorted by doc_id, so predicate pushdown also skips out-of-range data within each batch.
        in_range = self._read("deltas", _DELTAS, overlapping).filter(
            col("doc_id").between(min_id, max_id)
        )
        is_replaced = (col("doc_id") == col("id")) & (
            version.isNull() | (version == col("tokenizer"))
        )
        replaced = in_range.join(affected_ids.distinct(), is_replaced, "left_semi")
        return replaced.withColumns({name: -col(name) for name in MEASURES})

    def _commits(self) -> list[_Commit]:
        return list(
            map(_Commit.named, glob_names(self.spark, f"{self.path}/commits/*"))
        )

    def _path_of(self, commit: _Commit, table: str) -> str:
        return f"{self.path}/batches/{commit.name}/{table}"

    def _read(self, table: str, schema: str, commits: list[_Commit]) -> DataFrame:
        paths = [self._path_of(commit, table) for commit in commits]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )


def _affected_ids(upserts: DataFrame, deleted: DataFrame | None) -> DataFrame:
    """Return each `id` changed by a batch with its tokenizer `version`. A null version means all versions."""
    upserted_ids = upserts.select(
        col("doc_id").alias("id"), col("tokenizer").alias("version")
    )
    if deleted is None:
        return upserted_ids
    return upserted_ids.unionByName(
        deleted.select(col("doc_id").cast("long").alias("id")), allowMissingColumns=True
    )


def _net_totals(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by `keys`, dropping groups where every measure nets to zero."""
    sums = deltas.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in MEASURES)
    )
    return sums.filter(greatest(*map(F.abs, MEASURES)) > 0)
