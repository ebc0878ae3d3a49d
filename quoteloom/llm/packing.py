"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

A document is split only when it exceeds the sequence length. Piece lengths are aggregated into a histogram whose size
depends only on the sequence length. `cutting_stock` turns the histogram into packing patterns. The pieces of each
length are then ranked by a distributed sort and assigned to the patterns' slots in rank order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    element_at,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quoteloom.folders import materialize
from quoteloom.llm.arrays import slice_text_batches
from quoteloom.llm.cutting_stock import plan_bins
from quoteloom.llm.rows import select_id_and_text, sanitize_text
from quoteloom.llm.tokens import ID_TYPE, Tokenizer
from quoteloom.operators.ordering import keep_first, rank_rows

SEQUENCE_TOKENS = 4096
LENGTH_CLASSES = 1024

_PIECE_KEY = ["doc_id", "text_hash", "start"]
_PIECE_SCHEMA = (
    "doc_id long, text_hash long, start long, length long, doc_tokens long, ids binary"
)
_RANK_RANGE_TYPE = pa.struct(
    dict.fromkeys(["first_rank", "first_sequence", "per_sequence"], pa.int64())
)


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of `capacity` tokens plus any remainder.

    Each piece has `doc_id`, `text_hash`, `start`, `length`, `doc_tokens`, `ids` (little-endian 32-bit integers) and
    `ids_crc32`. A null or empty text yields only `end_id`. Rows with null or duplicate document ids are kept.
    """
    texts = select_id_and_text(docs).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        sanitize_text("text").alias("text"),
    )
    pieces = texts.mapInArrow(
        partial(
            _tokenize_and_split_batches,
            tokenizer=tokenizer,
            end_id=end_id,
            capacity=capacity,
        ),
        _PIECE_SCHEMA,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a contiguous `offset` within it, dropping the `ids` column.

    Lengths are rounded up into at most `length_classes` buckets, which costs about half a bucket width of padding per
    piece. Pieces in a bucket are ordered by document and start, so the layout does not depend on partitioning. Empty
    input yields no sequences.
    """
    bucket_width = -(-capacity // length_classes)
    n_buckets = capacity // bucket_width
    size = least(ceil(col("length") / bucket_width), lit(n_buckets))
    columns = [*_PIECE_KEY, "length", "doc_tokens", "ids_crc32"]
    bucketed_df = materialize(pieces.select(*columns, size.alias("size")), "pieces")

    histogram = np.array(
        sorted(bucketed_df.groupBy("size").count().collect()), np.int64
    ).reshape(-1, 2)
    slots = pieces.sparkSession.createDataFrame(
        _allocate_slots(*histogram.T, n_buckets)
    )
    rank = col("rank")
    rank_range = element_at(
        F.filter("stretches", lambda candidate: candidate["first_rank"] <= rank), -1
    )
    sequence_in_range = call_function(
        "div", rank - col("first_rank"), col("per_sequence")
    )
    running_window = (
        Window.partitionBy("sequence_id")
        .orderBy(*_PIECE_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rank_rows(bucketed_df, keys=["size"], order=_PIECE_KEY)
        .join(broadcast(slots), "size")  # One row per length bucket
        .select(*columns, rank, inline(array(rank_range)))
        .select(
            *columns, (col("first_sequence") + sequence_in_range).alias("sequence_id")
        )
        .withColumn("offset", F.sum("length").over(running_window) - col("length"))
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Run `assign_pieces_to_sequences` and join back the token `ids`, which are shuffled only once.

    Pass materialized pieces to avoid tokenizing twice.
    """
    join_key = struct(*_PIECE_KEY).alias("piece")
    token_ids = keep_first(pieces.select(join_key, "ids"), ["piece"], ["piece"])
    return (
        assign_pieces_to_sequences(pieces, capacity)
        .select("*", join_key)
        .join(token_ids, "piece")
        .drop("piece")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `n_tokens`, piece `offsets` and token `ids`.

    Sequences are padded to `capacity` unless their token count is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
        * ID_TYPE.itemsize
    )
    concatenated = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    token_ids = rpad(
        concatenated, padded_bytes, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            n_tokens,
            col("parts.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        pieces = []
        for row, encoded in enumerate(tokenizer.encode(batch["text"]).to_pylist()):
            token_ids = np.append(np.frombuffer(encoded, ID_TYPE), ID_TYPE.type(end_id))
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity]
                pieces.append((row, start, len(piece), len(token_ids), piece.tobytes()))
        row_indices, *columns = map(pa.array, zip(*pieces))
        keys = batch.select(["doc_id", "text_hash"]).take(row_indices)
        yield pa.record_batch(
            [*keys.columns, *columns], [*_PIECE_KEY, "length", "doc_tokens", "ids"]
        )


def _allocate_slots(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> pa.Table:
    """For each piece size, return the rank ranges assigned to each packing pattern's sequences."""
    rank_ranges = [[] for _ in sizes]
    next_rank = np.ones(len(sizes), np.int64)
    next_sequence = 0
    for pattern, n_sequences in plan_bins(sizes, demand, capacity):
        for size_idx in np.flatnonzero(pattern):
            rank_ranges[size_idx].append(
                (int(next_rank[size_idx]), next_sequence, int(pattern[size_idx]))
            )
        next_rank += n_sequences * pattern
        next_sequence += n_sequences
    return pa.table(
        {"size": sizes, "stretches": pa.array(rank_ranges, pa.list_(_RANK_RANGE_TYPE))}
    )
