"""String and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z only. `lower` is much faster, but is only equivalent for ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping regex matches, or one capture group from each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside lambdas, Spark re-evaluates every use.

    Aggregating an empty array passes the initial value to the finish function with no array copy.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def index_range(count: Column) -> Column:
    """Return the array [0, ..., `count` - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in a logarithmic number of passes over the array."""

    def add_shifted(totals: Column, level: Column) -> Column:
        offset = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            totals, lambda x, i: x + F.zeroifnull(F.get(totals, i - offset))
        )

    def scan(values: Column) -> Column:
        levels = F.ceil(F.log2(F.size(values) + 1)).cast("int")
        return F.aggregate(index_range(levels), values, add_shifted)

    return let(numbers, scan)
