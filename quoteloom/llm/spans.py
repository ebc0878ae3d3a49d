"""Helpers for text spans (kind, start, end). Offsets are in code points, and the end is exclusive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, size, transform


def find_matching_texts(texts: pa.Array, pattern: str) -> list[tuple[int, str]]:
    """Return (index, text) for each text containing an RE2 match. Only those texts are converted to Python strings."""
    indices = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return list(zip(indices.tolist(), texts.take(indices).to_pylist()))


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
