"""Helpers for identifying corpus rows when ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def row_key(docs: DataFrame) -> Column:
    """Return a non-null composite key of `doc_id` and `text_hash`, shared only by rows with the same id and text."""
    # Match the type read back from a materialized table, so joining to it needs no cast and thus no second shuffle.
    return struct(docs["doc_id"], xxhash64(docs["text"])).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def sanitize_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))
