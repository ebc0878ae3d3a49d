"""Guards for stored doubles, which may be null, NaN or infinite."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def finite_or_null(name: str) -> Column:
    """Return the value if it is finite, else null. Spark orders NaN above infinity, so one comparison is enough."""
    return when(F.abs(col(name).cast("double")) < math.inf, col(name))


def positive_or_null(name: str) -> Column:
    """Return the value if it is finite and positive, else null."""
    return when(is_positive(name), col(name))


def non_negative_or_null(name: str) -> Column:
    """Return the value if it is finite and non-negative, else null."""
    return when(is_non_negative(name), col(name))


def is_positive(name: str) -> Column:
    return (col(name) > 0) & (col(name) < math.inf)


def is_non_negative(name: str) -> Column:
    return (col(name) >= 0) & (col(name) < math.inf)


def truncate_toward_zero(name: str) -> Column:
    """Drop the fractional part of a double. NaN and infinite values are unchanged."""
    return col(name) - coalesce(finite_or_null(name) % 1, lit(0.0))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
