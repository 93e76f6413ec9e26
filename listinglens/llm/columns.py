"""Column helpers for adding results to DataFrames with arbitrary existing column names."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as columns, replacing any with the same names.

    The struct is evaluated once per row. It is expanded with a generator because the optimizer
    would inline a plain projection into every downstream filter on one of its fields.
    """
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return (
        df.drop(*field_names)
        .select("*", F.inline(F.array(struct_col)))
        .drop(struct_col)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def share(count: Column, total: Column) -> Column:
    """Return the ratio ``count / total`` of two counts, or 0 when both are zero."""
    return count / F.greatest(total, F.lit(1))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
