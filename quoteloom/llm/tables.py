"""Access to the corpus tables in a data directory, and the settings used by the built-in queries and stages.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quoteloom.llm.arrays import configure_arrow_batch_size
from quoteloom.llm.boosting import BoostedTrees
from quoteloom.llm.packing import tokenize_and_split
from quoteloom.llm.quality import fit_quality_model
from quoteloom.llm.tokens import Tokenizer
from quoteloom.sources.parquet import read_parquet
from quoteloom.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with the schema inferred from its files. Also sets the session's Arrow batch size for long texts."""
    configure_arrow_batch_size(spark)
    path = table_path(data_dir, table)
    return read_parquet(
        spark,
        path,
        spark.read.parquet(path).schema,
        ["doc_id"] if table == "documents" else (),
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout set (one third of the documents). False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def build_training_chunks(docs: DataFrame) -> DataFrame:
    return tokenize_and_split(
        docs, Tokenizer(docs.sparkSession, WORD_TOKENIZER, by_word=True), EOS_TOKEN_ID
    )
