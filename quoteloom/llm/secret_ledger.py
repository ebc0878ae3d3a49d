"""Incremental secret scanning across the version history of a set of files, without rescanning identical content.

Each version's content is a blob identified by its SHA-256. The ledger records the rule versions applied to each blob
and their findings. New content and changed rules trigger a scan; copies, renames and reverts do not.
The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quoteloom.folders import with_isolated_append, exists, materialize
from quoteloom.llm.arrays import slice_text_batches
from quoteloom.llm.rows import sanitize_text
from quoteloom.llm.spans import find_matching_texts
from quoteloom.operators.ordering import keep_first
from quoteloom.sources.parquet import create_empty_df

_FINDINGS = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_ENTRIES = pa.schema(
    {"blob": pa.binary(), "rules": pa.list_(pa.string()), "findings": _FINDINGS}
)


class Rule(NamedTuple):
    """A regex rule valid in both Python and RE2. A match counts if `group` has at least `least_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:8]}"
        )

    def find(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.least_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,31}-----)?",
    ),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,})",
    ),
    Rule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,500}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1, 6),
)


class SecretLedger:
    """A scan ledger stored as Parquet at `path`. File versions are rows with a `text` column; null is treated as empty.

    A scan and its findings are stored in the same entry, so an interrupted run leaves no partial scans, and concurrent
    runs at worst write duplicate entries.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.spark = spark
        self.path = path
        self.rules = tuple(rules)

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the versions of the `rules` applied and their `findings`."""
        schema = from_arrow_schema(_ENTRIES)
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def scan(self, versions: DataFrame, keys: Sequence[str]) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Blobs are scanned in full. `keys` are the columns that identify a file version, such as path and commit. Their
        values may be null or duplicated.
        """
        text = sanitize_text(col("text").cast("string"))
        # Read each blob from one representative version (`witness`), so heavily duplicated content cannot skew the join.
        contents = versions.select(
            _content_hash().alias("blob"),
            F.hash(*keys).alias("witness"),
            text.alias("text"),
        )
        blobs = materialize(
            contents.groupBy("blob").agg(F.min("witness").alias("witness")), "blobs"
        )
        missing_rules = array_except(self._rule_versions(), coalesce("rules", array()))
        pending = materialize(
            blobs.join(self._known_about(blobs), "blob", "left")
            .select("blob", "witness", missing_rules.alias("rules"))
            .where(size("rules") > 0),
            "unscanned",
        )
        n_pairs = pending.agg(F.sum(size("rules"))).first()[0] or 0
        if n_pairs:
            pending_contents = contents.join(pending, ["blob", "witness"])
            entries = pending_contents.mapInArrow(
                partial(_scan_blobs, rules=self.rules), from_arrow_schema(_ENTRIES)
            )
            with_isolated_append(keep_first(entries, ["blob"], ["blob"]).write).parquet(
                self.path
            )
        return n_pairs

    def findings(self, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `version` (a struct of the keys), `blob` and `spans` for every row of `versions`.

        Spans come from the current rules only and are sorted by start offset, then rule order. They are null rather
        than empty if the blob has not been scanned with every current rule.
        """
        current_rules = self._rule_versions()

        def to_sortable(finding: Column) -> Column:
            rule_rank = array_position(current_rules, finding.rule)
            kind = regexp_replace(finding.rule, "@[^@]*$", "")
            return struct(
                finding.start.alias("start"),
                rule_rank,
                finding.end.alias("end"),
                kind.alias("kind"),
            )

        def to_span(finding: Column) -> Column:
            return struct(
                *(finding[name].alias(name) for name in ("kind", "start", "end"))
            )

        matches = F.filter(
            array_distinct("findings"),
            lambda finding: array_contains(current_rules, finding.rule),
        )
        version_blobs = materialize(
            versions.select(
                struct(*keys).alias("version"), _content_hash().alias("blob")
            ),
            "versions",
        )
        spans_by_blob = (
            self._known_about(version_blobs.select("blob").distinct())
            .where(size(array_except(current_rules, "rules")) == 0)
            .select(
                "blob",
                transform(sort_array(transform(matches, to_sortable)), to_span).alias(
                    "spans"
                ),
            )
        )
        joined = version_blobs.join(
            materialize(spans_by_blob, "findings"), "blob", "left"
        )
        return joined.select("version", lower(F.hex("blob")).alias("blob"), "spans")

    def _known_about(self, blobs: DataFrame) -> DataFrame:
        """Aggregate the `rules` and `findings` of all recorded scans for each of the given distinct blobs.

        `blobs` comes from a materialized table, so Spark knows its size. If it is small enough to broadcast, entries
        for other blobs are not shuffled.
        """
        entries = self.entries().join(blobs, "blob", "left_semi").groupBy("blob")
        return entries.agg(
            *(flatten(collect_set(name)).alias(name) for name in ("rules", "findings"))
        )

    def _rule_versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<string>")


def _content_hash() -> Column:
    return unhex(sha2(coalesce(col("text").cast("binary"), lit(b"")), 256))


def _scan_blobs(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        findings = [[] for _ in range(len(batch))]
        parent_rows = pc.list_parent_indices(batch["rules"])
        pending_rules = batch["rules"].flatten()
        for rule in rules:
            version = rule.version
            row_indices = parent_rows.filter(
                pc.equal(pending_rules, version)
            ).to_numpy()
            for index, text in find_matching_texts(
                batch["text"].take(row_indices), rule.pattern
            ):
                findings[row_indices[index]] += [
                    (version, *span) for span in rule.find(text)
                ]
        yield pa.record_batch(
            [batch["blob"], batch["rules"], pa.array(findings, _FINDINGS)],
            schema=_ENTRIES,
        )
