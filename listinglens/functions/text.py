"""String predicates for audit form filters, composite keys, row hashes and raw text extraction."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_provided(value: Column) -> Column:
    """Check whether a form field is non-null and non-empty. Whitespace counts as a value."""
    return value.isNotNull() & (value != "")


def equals_if_provided(column: Column, value: Column | str | None) -> Column:
    """Check whether ``column`` equals the trimmed ``value``; true if ``value`` is null or empty."""
    if not isinstance(value, Column):
        return column == value.strip(" ") if value else F.lit(True)
    return ~is_provided(value) | (column == F.trim(value))


def matches(column: Column, pattern: str) -> Column:
    """Check whether the trimmed regex matches anywhere. An empty regex matches all non-nulls."""
    return column.rlike(pattern.strip(" "))


def validate_pattern(spark: SparkSession, name: str, pattern: str) -> None:
    """Raise ``ValueError`` if Spark rejects the regex. Spark's syntax differs from Python's."""
    if not pattern:
        return
    try:
        spark.range(0).filter(matches(F.lit(""), pattern)).isEmpty()
    except PySparkException as error:
        raise ValueError(
            f"The {name} pattern {pattern!r} is not a regular expression"
        ) from error


def composite_key(*values: Column) -> Column:
    """Combine strings into a non-null key. Keys are equal only if all parts are null-safe equal."""
    parts = (F.concat(F.length(value), F.lit(":"), value) for value in values)
    return F.concat(*(F.coalesce(part, F.lit("-")) for part in parts))


def row_digest(scalar_cols: Sequence[str], array_col: str) -> Column:
    """Compute a 128-bit hash of a wide row to detect duplicates without shuffling the full row.

    Spark's hash functions skip nulls, so null positions are hashed as well.
    """
    cols = [*scalar_cols, array_col]
    null_flags = [*map(F.isnull, cols), F.transform(array_col, F.isnull)]
    hashes = (
        F.xxhash64(F.lit(salt), *cols, *null_flags).alias(salt)
        for salt in ("high", "low")
    )
    return F.struct(*hashes)


def scan_number(text: Column, key: str) -> Column:
    """Extract the digits after ``key`` with a regex instead of parsing the JSON.

    Exactly two characters after the key are skipped. Any extra space or quote stays in the result,
    which then matches no code. Unlike parsing, this also works on truncated request bodies.
    """
    return _extract_value(text, key, "[0-9]+")


def scan_object(text: Column, key: str) -> Column:
    """Like :func:`scan_number`, but extract from the brace after ``key`` to the last brace."""
    return _extract_value(text, key, r"\{[^\n]+\}")


def _extract_value(text: Column, key: str, value_pattern: str) -> Column:
    after_key = F.regexp_extract_all(
        text, F.lit(rf"{re.escape(key)}(\W+{value_pattern})")
    )
    return F.substr(F.get(after_key, 0), F.lit(3))
