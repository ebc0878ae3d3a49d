"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row group fingerprint anchor holders shared matches start end score label term segment blob witness rules spans "
    "size rank ids offset tokenizer n_tokens text_hash digest payload original shard block count _place a.b"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and very long texts, null and duplicate IDs, a duplicate row and unusual Unicode."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, generate_text(901, 40)),
        (None, None),
        (9004, generate_text(901, 40)),
        (9005, generate_text(902, 40)),
        (9005, generate_text(902, 40)),
        (9005, generate_text(903, 40)),
        (-9006, generate_text(903, 40)),
        (9007, "Größe ÉTÉ \x00 \x01 😀 漢字 é \x1c İ <|endoftext|>"),
        (2**62, f"{generate_text(904, 400_000)} {generate_text(902, 40)}"),
    ]


def frame(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values_by_column = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values_by_column.values()))
