"""Audits of the retained messages of a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    length,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    octet_length,
    schema_of_variant,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.folders import materialize
from quoteloom.functions.cells import parse_double
from quoteloom.functions.instants import utc_date
from quoteloom.functions.json_text import deduplicate_fields, parse_map
from quoteloom.functions.numbers import all_of
from quoteloom.operators import lenient, strict
from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.messages import evaluate_once, value_text
from quoteloom.operators.ordering import (
    block_index,
    balanced_block_width,
    keep_first,
    keep_top_n,
    with_running_aggregate,
)
from quoteloom.schema import (
    LOG_ORDER,
    MEASURE_COLUMNS,
    POSITION_COLUMNS,
    QUOTE_KEY,
    VOLUME_COLUMNS,
    WIRE_FIELDS,
    get_warehouse_name,
)

DELAYS_IN_DAYS = (1, 7, 30, 90, 365)

_BLOCK_KEY = ["partition_no", "block"]


def partition_report(messages: DataFrame) -> DataFrame:
    """Summarize each partition: message count, offset range, key counts, hottest key's message count and bytes."""
    has_key = col("msg_key").isNotNull()
    n_messages = col("n_messages")
    key_stats = messages.groupBy("topic", "partition_no", "msg_key").agg(
        count("*").alias("n_messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.sum(octet_length("msg_value")).alias("value_bytes"),
    )
    return key_stats.groupBy("topic", "partition_no").agg(
        F.sum(n_messages).alias("n_messages"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        count("msg_key").alias("n_keys"),
        F.sum(when(has_key, 0).otherwise(n_messages)).alias("n_keyless"),
        F.max(when(has_key, n_messages).otherwise(0)).alias("top_key_messages"),
        zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
    )


def offset_gaps(messages: DataFrame, block_width: int = 512) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition.

    A partition is too large to sort in one task, so messages are aggregated into offset blocks, and those into larger
    blocks. Gaps are detected at each level, and only messages from blocks that contain a gap are shuffled.
    """
    message_ranges = messages.select(
        "partition_no",
        *(col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(col("sent_at").alias(name) for name in ("first_sent", "last_sent")),
        block_index("msg_offset", block_width).alias("block"),
    )
    blocks = materialize(_aggregate_blocks(message_ranges), "blocks")
    gap_blocks = blocks.filter(
        col("n_parts") <= col("last_offset") - col("first_offset")
    ).select(*_BLOCK_KEY)
    grouped_blocks = blocks.withColumn("block", block_index("block", block_width))
    return (
        _find_offset_gaps(
            message_ranges.join(
                broadcast_if_small(gap_blocks), _BLOCK_KEY, "left_semi"
            ),
            _BLOCK_KEY,
        )
        .union(_find_offset_gaps(grouped_blocks, _BLOCK_KEY))
        .union(_find_offset_gaps(_aggregate_blocks(grouped_blocks), ["partition_no"]))
    )


def _aggregate_blocks(offset_ranges: DataFrame) -> DataFrame:
    return offset_ranges.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("n_parts"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_sent", "first_offset").alias("first_sent"),
        max_by("last_sent", "last_offset").alias("last_sent"),
    )


def _find_offset_gaps(offset_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps between consecutive offset ranges, each covering a single message or a whole block."""
    window = Window.partitionBy(*keys).orderBy("first_offset")
    prev_end = lag("last_offset").over(window)
    next_start = col("first_offset")
    return offset_ranges.select(
        "partition_no",
        (prev_end + 1).alias("first_missing"),
        (next_start - 1).alias("last_missing"),
        (next_start - prev_end - 1).alias("n_missing"),
        lag("last_sent").over(window).alias("sent_before"),
        col("first_sent").alias("sent_after"),
    ).filter(col("n_missing") > 0)


def late_quotes(
    messages: DataFrame, delays: Sequence[int] = DELAYS_IN_DAYS
) -> DataFrame:
    """Count the new quotes each partition would drop with a watermark that trails its latest date by each delay."""
    quotes = lenient.usable_quotes(messages, measures=())
    # Deduplicate within each partition: a resend neither adds a quote nor advances the watermark.
    first_offsets = quotes.groupBy(*QUOTE_KEY, "partition_no").agg(
        F.min("msg_offset").alias("msg_offset")
    )
    with_max_date = with_running_aggregate(
        materialize(first_offsets, "firsts"),
        "newest",
        F.max,
        col("ngay"),
        keys=["partition_no"],
        order=["msg_offset"],
        block=block_index("msg_offset", balanced_block_width(messages, "msg_offset")),
    )
    lateness = datediff("newest", "ngay")
    drop_counts = map_from_arrays(
        lit(list(delays)), array(*(count_if(lateness > delay) for delay in delays))
    )
    partition_stats = (
        keep_first(with_max_date, QUOTE_KEY, LOG_ORDER)
        .groupBy("partition_no")
        .agg(
            count("*").alias("n_quotes"),
            F.max(lateness).alias("max_late_days"),
            drop_counts.alias("losses"),
        )
    )
    per_delay = partition_stats.select(
        "*", explode("losses").alias("delay_days", "n_lost")
    )
    return per_delay.select(
        "partition_no", "delay_days", "n_quotes", "n_lost", "max_late_days"
    )


def split_quotes(messages: DataFrame) -> DataFrame:
    """Return quotes that span multiple partitions, flagging those whose first messages differ between partitions.

    The broker only guarantees ordering within a partition, so timing decides which conflicting message a loader keeps.
    """
    first_per_partition = (
        lenient.usable_quotes(messages)
        .groupBy(*QUOTE_KEY, "partition_no")
        .agg(
            count("*").alias("n_messages"),
            min_by(struct(*MEASURE_COLUMNS), "msg_offset").alias("measures"),
        )
    )
    quotes = first_per_partition.groupBy(*QUOTE_KEY).agg(
        count("*").alias("n_partitions"),
        F.sum("n_messages").alias("n_messages"),
        (F.min("measures") != F.max("measures")).alias("is_race"),
    )
    return quotes.filter(col("n_partitions") > 1)


def republish_overhead(messages: DataFrame) -> DataFrame:
    """Return each symbol's counts of duplicate and conflicting resends, and their total size in bytes."""
    quotes = lenient.usable_quotes(
        messages,
        carry=(
            struct(*LOG_ORDER).alias("position"),
            octet_length("msg_value").alias("size"),
        ),
    )
    versions = quotes.groupBy(*QUOTE_KEY, *MEASURE_COLUMNS).agg(
        count("*").alias("copies"),
        F.sum("size").alias("bytes"),
        F.min(struct("position", "size")).alias("first"),
    )
    per_quote = versions.groupBy(*QUOTE_KEY).agg(
        F.sum("copies").alias("copies"),
        min_by("copies", "first").alias("like_original"),
        (F.sum("bytes") - F.min("first")["size"]).alias("resent_bytes"),
    )
    return per_quote.groupBy("code").agg(
        count("*").alias("n_quotes"),
        F.sum(col("like_original") - 1).alias("n_repeats"),
        F.sum(col("copies") - col("like_original")).alias("n_conflicts"),
        F.max("copies").alias("max_copies"),
        F.sum("resent_bytes").alias("resent_bytes"),
    )


def compare_loaders(messages: DataFrame) -> DataFrame:
    """Count the messages on which the lenient and strict rules agree or differ, per UTC send date."""
    magnitude = col("thaydoi")
    signed_change = col("thay_doi_gia")
    same_volumes = all_of(
        lenient.parse_payload_cell(name)
        .cast("double")
        .eqNullSafe(col(get_warehouse_name(name)))
        for name in VOLUME_COLUMNS
    )
    classified = strict.validate(messages).select(
        utc_date("sent_at").alias("sent_on"),
        lenient.is_usable().alias("usable"),
        col("reason").isNull().alias("valid"),
        lenient.parse_payload_cell("thaydoi").alias("thaydoi"),
        signed_change,
        same_volumes.alias("same_volumes"),
    )
    is_usable = col("usable")
    is_valid = col("valid")
    passes_both = is_usable & is_valid
    return classified.groupBy("sent_on").agg(
        count_if(passes_both).alias("n_both"),
        count_if(is_usable & ~is_valid).alias("n_store_only"),
        count_if(~is_usable & is_valid).alias("n_warehouse_only"),
        count_if(~is_usable & ~is_valid).alias("n_neither"),
        count_if(passes_both & ~magnitude.eqNullSafe(signed_change)).alias(
            "n_change_differs"
        ),
        count_if(
            passes_both & (signed_change < 0) & (magnitude == -signed_change)
        ).alias("n_sign_lost"),
        count_if(passes_both & ~col("same_volumes")).alias("n_volume_differs"),
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile each top-level payload field, counting how often it is missing, null, empty or numeric."""
    objects = (
        evaluate_once(messages, "fields", parse_map(value_text()))
        .filter(col("fields").isNotNull())
        .withColumns(
            {
                "entries": deduplicate_fields(col("fields")),
                "not_text": _non_text_field_names(),
            }
        )
    )
    # Append a null sentinel entry to each object so that the same pass also counts the objects.
    entries = objects.select(
        "sent_at", "not_text", inline(array_append("entries", None))
    )
    with_text = entries.withColumn(
        "text", when(~array_contains("not_text", col("key")), col("value"))
    )
    text = col("text")
    field_stats = materialize(
        with_text.groupBy(col("key").alias("field_name")).agg(
            count("*").alias("n_present"),
            count_if(col("value").isNull()).alias("n_null"),
            count_if(text == "").alias("n_empty"),
            count(parse_double(text)).alias("n_numeric"),
            F.max(length(text)).alias("max_chars"),
            F.min("sent_at").alias("first_sent_at"),
        ),
        "fields",
    )
    field_name = col("field_name")
    n_objects = field_stats.filter(field_name.isNull()).select("n_present").scalar()
    return field_stats.filter(field_name.isNotNull()).select(
        field_name,
        field_name.isin(*WIRE_FIELDS).alias("is_wire_field"),
        "n_present",
        (n_objects - col("n_present")).alias("n_missing"),
        *("n_null", "n_empty", "n_numeric", "max_chars", "first_sent_at"),
    )


def _non_text_field_names() -> Column:
    """Return the names of boolean, array and object fields. Only the few payloads that may have one are reparsed."""
    entries = deduplicate_fields(parse_map(value_text(), "variant"))
    names = F.filter(
        entries, lambda entry: schema_of_variant(entry["value"]) != "STRING"
    )["key"]
    return when(
        col("msg_value").cast("string").rlike(r":\s*+[\[{tf]"), names
    ).otherwise(array())


def sample_per_symbol(messages: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample each symbol's usable messages uniformly. The result depends only on message positions and the seed."""
    quotes = materialize(
        lenient.usable_quotes(messages, measures=()).drop("ngay"), "usable"
    )
    sample = keep_top_n(
        quotes,
        ["code"],
        [xxhash64(lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS],
        size,
    )
    with_counts = materialize(
        sample.join(quotes.groupBy("code").agg(count("*").alias("n_messages")), "code"),
        "drawn",
    )
    sampled_messages = messages.join(
        broadcast_if_small(with_counts), list(POSITION_COLUMNS)
    )
    return sampled_messages.select(
        *POSITION_COLUMNS, "code", "n_messages", value_text().alias("value_text")
    )


def distinct_quotes(messages: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct symbols and quotes per UTC send date, plus cumulative distinct quotes.

    Each day is aggregated into HyperLogLog sketches, with a standard error of 0.8% by default. The cumulative count
    merges the daily sketches without rescanning the messages.
    """
    quotes = lenient.usable_quotes(
        messages, carry=(utc_date("sent_at").alias("sent_on"),), measures=()
    )
    daily_stats = quotes.groupBy("sent_on").agg(
        count("*").alias("n_messages"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64("code"), precision_bits)).alias(
            "n_codes"
        ),
        hll_sketch_agg(xxhash64(*QUOTE_KEY), precision_bits).alias("sketch"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_sketch = hll_union_agg("sketch").over(Window.orderBy("sent_on"))
    return daily_stats.withColumns(
        {
            "n_quotes": hll_sketch_estimate("sketch"),
            "n_quotes_to_date": hll_sketch_estimate(running_sketch),
        }
    ).drop("sketch")


def heavy_keys(messages: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the heavy hitters: symbols and trading dates found in at least 1/`one_in` of the usable messages.

    Counts are partially aggregated before the shuffle, which is most effective for hot keys. A sketch would save
    nothing further, so the estimates are exact counts.
    """
    quotes = lenient.usable_quotes(messages, carry=(), measures=())
    items = quotes.withColumn("date", col("ngay").cast("string")).unpivot(
        [], ["code", "date"], "kind", "item"
    )
    counts = materialize(
        items.groupBy("kind", "item").agg(count("*").alias("estimate")), "items"
    )
    n_total = counts.filter(col("kind") == "date").agg(F.sum("estimate")).scalar()
    return counts.withColumn("n_total", n_total).filter(
        col("estimate") * one_in >= col("n_total")
    )
