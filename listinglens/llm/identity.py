"""Document keys and original-text lookup for tables whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.columns import named_struct
from listinglens.llm.lookups import with_lookup

_MAX_ID = (1 << 63) - 1


def document_key() -> Column:
    """Build a non-null composite key from ``doc_id`` and ``text`` that sorts by id, nulls last."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return named_struct(id=doc_id, text_hash=F.xxhash64("text"))


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the key and original text (``doc_id, document, text``) of ``docs`` with lines removed.

    The original is the row with the same id, provided it contains all of the document's lines and
    has more lines in total. Null ids, and ids with several distinct texts in ``originals``, are not
    matched. The comparison shuffles only line hashes.
    """

    def compute_fingerprints(df: DataFrame) -> DataFrame:
        line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
        fingerprint = named_struct(document=document_key(), lines=line_hashes).alias(
            "outline"
        )
        return df.filter(F.col("doc_id").isNotNull()).select("doc_id", fingerprint)

    current = F.col("outline")
    original = F.col("before")
    originals_by_id = compute_fingerprints(originals).groupBy("doc_id")
    originals_by_id = originals_by_id.agg(
        F.min(current).alias("before"), F.max(current.document).alias("last_document")
    )
    joined_df = compute_fingerprints(docs).join(
        originals_by_id.filter(original.document == F.col("last_document")), "doc_id"
    )
    has_no_added_lines = F.size(F.array_except(current.lines, original.lines)) == 0
    shortened_df = joined_df.filter(
        (F.size(current.lines) < F.size(original.lines)) & has_no_added_lines
    )
    key_mapping_df = shortened_df.select(original.document, current.document).distinct()
    texts_df = originals.select("doc_id", "text")
    return with_lookup(texts_df, document_key(), key_mapping_df, "document", "inner")
