"""Near-duplicate detection with SimHash (Charikar 2002): similar texts get fingerprints with a small
Hamming distance. Each distinct fingerprint is searched once, however many documents share it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from listinglens.llm.columns import unique_column_name
from listinglens.llm.identity import document_key
from listinglens.llm.lookups import with_lookup
from listinglens.llm.pivot_search import link_fingerprints
from listinglens.llm.tasks import apply_to_text
from listinglens.operators.graphs import connected_components
from listinglens.operators.joins import salted_join
from listinglens.sources.workspace import materialize

HASH_SEED = 42

_SEGMENT_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for each row.

    Two rows are linked if their fingerprints (see :func:`fingerprint`) differ in at most
    ``max_distance`` bits. ``component_id`` is the smallest id in the row's connected component,
    and ``component_size`` is the number of rows in that component.

    Texts with no words, including null and empty texts, have fingerprint 0 and are linked as usual.
    Long texts are not truncated, and duplicate rows are preserved. Rows with null ids are linked,
    but ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input yields empty output.
    """
    grouped = _assign_components(_with_document_key(docs), shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    former_texts: DataFrame | None = None,
) -> DataFrame:
    """Keep one unmodified row of ``docs`` per component of :func:`group_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties are broken by the hash of the text,
    then by the hash of the whole row.

    ``former_texts`` (see :func:`~listinglens.llm.identity.get_original_texts`) are grouped together
    with the current texts, and a document is kept only if it ranks first in the components of both
    versions. The two versions are not linked to each other, so unrelated documents that were
    trimmed to the same short text do not cause other components to merge.
    """
    texts = _with_document_key(docs).withColumn("is_present", F.lit(True))
    if former_texts is not None:
        texts = texts.unionByName(former_texts.withColumn("is_present", F.lit(False)))
    duplicates = _assign_components(texts, shingle_words, max_distance).filter(
        F.col("component_size") > 1
    )
    keep_flags = duplicates.groupBy("document").agg(
        F.bool_and(F.col("document") == F.col("first_document")).alias("stays"),
        F.count_if("is_present").alias("rows"),
    )
    # The lookup only needs documents to drop and retained documents that have multiple rows.
    keep_flags = materialize(
        keep_flags.filter(~F.col("stays") | (F.col("rows") > 1)).drop("rows")
    )

    keep_col = unique_column_name(docs, "stays")
    flagged = with_lookup(docs, document_key(), keep_flags, keep_col)
    unique_rows = flagged.filter(F.col(keep_col).isNull()).drop(keep_col)
    if keep_flags.filter("stays").isEmpty():
        return unique_rows
    tied_rows = (
        flagged.filter(F.col(keep_col))
        .drop(keep_col)
        .select(document_key(), F.struct("*"))
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unique_rows.union(
        tied_rows.toDF("key", "row").groupBy("key").agg(min_hash_row).select("row.*")
    )


def fingerprint(shingle_words: int, text: str) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words (or all words
    if there are fewer) joined by spaces. Each shingle is hashed with XXH64 over its UTF-8 bytes,
    and repeated shingles count once per occurrence.
    """
    bit_counts = np.zeros(64, dtype=np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text.encode().lower(), shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles in batches, each covering about one megabyte of text."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        space_match = _WHITE_SPACE.search(text, start + _SEGMENT_BYTES)
        end = space_match.start() if space_match else len(text)
        words = words[max(len(words) - width + 1, 0) :] + text[start:end].split()
        has_full_shingle |= len(words) >= width
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", document_key().alias("document"), "text")


def _assign_components(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign components to the output of :func:`_with_document_key`.

    Returns the columns of :func:`group_near_duplicates`, with each component's smallest document
    key as ``first_document``.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    fingerprint_col = apply_to_text(
        texts.sparkSession, fingerprint, shingle_words, "BIGINT"
    )
    fingerprints = materialize(
        texts.withColumn("fingerprint", fingerprint_col).drop("text")
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.min("document").alias("document"),
            F.count("*").alias("rows"),
        )
    )
    # Materialize the edges so the next step runs in a separate stage. A single stage would need two
    # Python workers per core. Workers outlive the job, and each would then hold its own copy of any
    # state that later jobs cache, such as a tokenizer.
    edges = materialize(
        link_fingerprints(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.min("document").alias("first_document"),
        F.sum("rows").alias("component_size"),
    )
    component_lookup = salted_join(
        with_roots.select("fingerprint", "root"), components, ["root"]
    )
    return salted_join(fingerprints, component_lookup.drop("root"), ["fingerprint"])
