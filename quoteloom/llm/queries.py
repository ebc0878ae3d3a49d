"""Predefined queries that run each corpus operator on a full table in a data directory and report on every row.

Where possible, a query is followed by its DuckDB SQL equivalent, which assumes unique, non-null ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
)

from quoteloom.folders import materialize, new_temp_path
from quoteloom.llm import personal_data, warc
from quoteloom.llm.decontamination import scan_for_contamination
from quoteloom.llm.neighbours import build_index, nearest_neighbours
from quoteloom.llm.packing import assign_pieces_to_sequences
from quoteloom.llm.quality import THRESHOLD, quality_score
from quoteloom.llm.rows import select_id_and_text
from quoteloom.llm.secret_ledger import BASE_RULES, SecretLedger
from quoteloom.llm.simhash import near_duplicate_groups
from quoteloom.llm.spans import count_spans_of_kind, format_spans
from quoteloom.llm.substrings import remove_repeated_passages
from quoteloom.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    is_held_out,
    train_quality_model,
    read_table,
    build_training_chunks,
)
from quoteloom.llm.token_ledger import TokenLedger, count_tokens
from quoteloom.llm.tokens import Tokenizer

QUERY_ID_STEP = 50
NEIGHBOURS = 5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages of 13+ words that occur in an earlier document, and hash the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
  SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS run_words
  FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, run_words = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM runs),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its component's smallest id, linking pairs within Hamming distance 4."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC bundles, read them back, and return each page's payload size and digest."""
    archive_dir = new_temp_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = materialize(
        warc.read_records(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url"),
        "records",
    )
    return warc.resolve_revisits(records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH measured AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
),
stored AS (
  SELECT *, max(page_id) FILTER (payload_bytes >= 1000) OVER (PARTITION BY payload_digest) AS kept FROM measured
)
SELECT page_id, payload_bytes, payload_digest, if(page_id < kept, 'revisit', 'response') AS record_type,
  if(page_id < kept, kept, NULL) AS refers_to
FROM stored
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predicted label. `held_out` rows show performance on unseen texts."""
    score = quality_score(train_quality_model(spark, data_dir))
    texts = select_id_and_text(read_table(spark, data_dir, "documents"))
    scored = texts.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    report = scan_for_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
  SELECT doc_id, item_id::varchar AS item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
  ) AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
items AS (SELECT *, least(len(words), 10) AS width FROM split WHERE item_id IS NOT NULL AND len(words) > 0),
docs AS (FROM split WHERE doc_id IS NOT NULL),
runs AS (
  SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
    unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
  FROM (FROM items UNION ALL FROM docs, (SELECT DISTINCT width FROM items))
),
hits AS (
  SELECT d.doc_id, b.item_id, unnest(range(d.place, d.place + d.width)) AS place
  FROM runs d JOIN runs b USING (run) WHERE d.doc_id IS NOT NULL AND b.item_id IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document. The per-kind counts and the digest exclude obfuscated matches."""
    texts = select_id_and_text(read_table(spark, data_dir, "documents"))
    findings = texts.select(
        "doc_id", personal_data.find_personal_data("text").alias("spans")
    )
    return _build_span_report(
        findings,
        F.filter("spans", lambda span: ~span.disguised),
        personal_data.KINDS,
        "n_disguised",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, using a new ledger. Per-kind counts and the digest cover only base rules."""
    docs = read_table(spark, data_dir, "documents")
    ledger = SecretLedger(spark, new_temp_path(spark, "secrets"))
    ledger.scan(docs, ["doc_id"])
    findings = ledger.findings(docs, ["doc_id"]).select("version.doc_id", "spans")
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        findings,
        F.filter("spans", lambda span: span.kind.isin(kinds)),
        kinds,
        "n_other",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk after packing into 4,096-token training sequences."""
    packed = assign_pieces_to_sequences(
        build_training_chunks(read_table(spark, data_dir, "documents"))
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, among all vectors, of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0),
        NEIGHBOURS,
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit all documents' token counts to a new ledger, one batch per tokenizer, and return the totals."""
    docs = read_table(spark, data_dir, "documents")
    ledger = TokenLedger(spark, new_temp_path(spark, "tokens"))
    for tokenizer in (
        Tokenizer(spark, BYTE_TOKENIZER),
        Tokenizer(spark, WORD_TOKENIZER, by_word=True),
    ):
        ledger.commit(
            f"documents under {tokenizer.version}", count_tokens(docs, tokenizer)
        )
    return ledger.totals()


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str], other_count_col: str
) -> DataFrame:
    """Report per-kind counts and a digest of `base_spans`, all `spans` as text, and the number of non-base spans."""
    return findings.select(
        "doc_id",
        *(count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(base_spans)).cast("long").alias(other_count_col),
    )
