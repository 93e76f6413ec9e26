"""Parse request bodies and explode result lists in the request log."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.functions.documents import (
    ELEMENT_PARSER,
    REQUEST_PARSER,
    as_offset,
    distinct_shops,
    shop_ids,
    shop_of,
)
from listinglens.functions.json_text import JsonParser
from listinglens.functions.text import scan_number, scan_object


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, evaluating it once per row.

    Spark inlines an ordinary column's expression into every filter and join condition that
    references it. Wrapping the expression in a generator prevents that.
    """
    nested = df.withColumn("fields", struct)
    return nested.selectExpr("* EXCEPT (fields)", "inline(array(fields))")


def with_json_fields(
    df: DataFrame, document: JsonParser, column: str, *fields: str
) -> DataFrame:
    """Extract fields from a JSON column. Unlike :meth:`JsonParser.fields`, this supports codegen."""
    captures, struct = _build_json_parse_columns(document, column, fields)
    return with_struct_fields(df.withColumn("captures", captures), struct).drop(
        "captures"
    )


# Cached because building these expressions takes hundreds of JVM calls.
@cache
def _build_json_parse_columns(
    document: JsonParser, column: str, fields: tuple[str, ...]
) -> tuple[Column, Column]:
    json_col = F.col(column)
    return document.captures(json_col, fields), document.assemble(
        F.col("captures"), json_col, fields
    )


def with_parsed_body_fields(log: DataFrame, *fields: str) -> DataFrame:
    """Parse fields from the JSON request body. ``page_offset`` is numeric; the rest are strings."""
    parsed = with_json_fields(log, REQUEST_PARSER, "request", *fields)
    if "page_offset" in fields:
        parsed = parsed.withColumn("page_offset", as_offset(F.col("page_offset")))
    return parsed


def with_scanned_body_fields(log: DataFrame, *fields: str) -> DataFrame:
    """Extract request body fields by scanning the raw text, as the legacy reports do."""

    def scan_field(name: str) -> Column:
        scan_fn = scan_object if name == "page" else scan_number
        return scan_fn(F.col("request"), REQUEST_PARSER.paths[name]).alias(name)

    return with_struct_fields(log, F.struct(*map(scan_field, fields)))


def filter_first_pages(log: DataFrame, *fields: str) -> DataFrame:
    """Filter to requests with page offset 0 and add the given body fields."""
    return with_parsed_body_fields(log, "page_offset", *fields).filter(
        F.col("page_offset") == 0
    )


def with_shop_ids(log: DataFrame) -> DataFrame:
    """Add ``shop_ids``: the shop number at each result list position, or null if it has none."""
    return with_struct_fields(log, _shop_ids_struct())


@cache
def _shop_ids_struct() -> Column:
    return F.struct(shop_ids(F.col("resultshops")).alias("shop_ids"))


def elements(log: DataFrame, *fields: str) -> DataFrame:
    """Explode to one row per list element, with 1-based ``rank``, ``shop_no`` and the given fields."""
    ranked = log.select("*", F.posexplode("resultshops").alias("rank", "element"))
    ranked = ranked.withColumn("rank", F.col("rank").cast("long") + 1).drop(
        "resultshops"
    )
    if not fields:
        return with_struct_fields(
            ranked, F.struct(shop_of(F.col("element")).alias("shop_no"))
        )
    return with_json_fields(ranked, ELEMENT_PARSER, "element", "shop_no", *fields)


def appearances(log: DataFrame, *fields: str) -> DataFrame:
    """Return the :func:`elements` that have a non-null ``shop_no``."""
    return elements(log, *fields).filter(F.col("shop_no").isNotNull())


def explode_listed_shops(log: DataFrame) -> DataFrame:
    """Explode to one row per request and distinct ``shop_no`` in its result list."""
    return log.withColumn("shop_no", F.explode(distinct_shops(F.col("resultshops"))))


def explode_shops_with_total_row(log: DataFrame) -> DataFrame:
    """Like :func:`explode_listed_shops`, but add a total row with a null ``shop_no`` per request.

    A single count by ``shop_no`` then gives both the numerator and denominator of the exposure rate.
    ``shop_index`` is 0 for the total row and numbers the shops from 1. Each row also has the
    request's ``shop_ids``.
    """
    shops = F.array_union(
        F.array(F.lit(None).cast("string")), F.coalesce("shop_ids", F.array())
    )
    return with_shop_ids(log).select(
        "*", F.posexplode(shops).alias("shop_index", "shop_no")
    )


def explode_ranked_appearances(log: DataFrame, *fields: str) -> DataFrame:
    """Return the :func:`appearances` on pages with a known offset, adding ``overall_rank``."""
    requests = with_parsed_body_fields(log, "page_offset").filter(
        F.col("page_offset").isNotNull()
    )
    exploded = appearances(requests, *fields)
    return exploded.withColumn("overall_rank", F.col("page_offset") + F.col("rank"))
