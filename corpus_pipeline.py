"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Every stage
except the last returns documents with the same columns as its input.

Line deduplication can remove enough of a near-duplicate or a leaked benchmark item to make the rest
undetectable, so the two stages after it also check each document's original text in the
``documents`` table. Every stage returns an empty result for empty input.

Executors retain the memory allocated in each stage, so the full pipeline needs more memory than any
single stage. Sessions without their own Arrow batch limit get the one used by ``build_session``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.decontamination import find_leaks
from listinglens.llm.identity import document_key, get_original_texts
from listinglens.llm.language_id import fit_language_filters, identify_languages
from listinglens.llm.line_dedup import remove_repeated_chunks
from listinglens.llm.lookups import with_lookup
from listinglens.llm.packing import pack
from listinglens.llm.simhash import drop_near_duplicates
from listinglens.llm.tables import is_held_out, read_table
from listinglens.session import limit_arrow_batches
from listinglens.sources import filesystem
from listinglens.sources.workspace import resolve_job_dir

logger = logging.getLogger(__name__)

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language filters trained on the ``lang`` column.

    Null and empty texts and texts without letters are dropped. Long texts are not truncated.
    ``lang`` and the id may be null, and duplicate rows get the same result. If no language filter
    can be trained, all rows are returned.
    """
    limit_arrow_batches(spark)
    filters = fit_language_filters(docs.filter(~is_held_out()))
    if not filters.languages:
        logger.warning(
            "No document has a language to learn from, so none is filtered out"
        )
        return docs
    return (
        identify_languages(_nest_rows(docs), filters).filter("accepted").select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with no lines removed, including null and
    empty ones, are unchanged. Long texts are not truncated, and duplicate rows get the same result.
    """
    deduped_df = remove_repeated_chunks(_nest_rows(docs, without_text=True))
    is_unchanged = F.col("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates.

    Both current and original texts are compared, without truncation. Identical rows count as
    duplicates, and all texts without words form one cluster.
    """
    originals_df = get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    return drop_near_duplicates(
        docs, shingle_words=3, max_distance=3, former_texts=originals_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the ``benchmark`` table.

    Documents that contained one before line deduplication are also dropped. Null and empty texts
    count as clean, long texts are not truncated, and duplicate rows get the same result.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    originals_df = find_leaks(
        get_original_texts(docs, read_table(spark, sf_dir, "documents")), benchmark_df
    )
    leaked_df = (
        originals_df.filter("contaminated")
        .select("document", "contaminated")
        .distinct()
    )
    flagged_df = with_lookup(_nest_rows(docs), document_key(), leaked_df, "leaked")
    checked_df = find_leaks(flagged_df.filter(F.col("leaked").isNull()), benchmark_df)
    return checked_df.filter(~F.col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, one row per segment with its token ids and CRC.

    A null or empty text yields only the end-of-document token, a long text spans multiple
    sequences, and duplicate rows are packed separately.
    """
    return pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table gives an empty result.

    Each stage's output is written as Parquet and read back by the next stage. Output goes under
    ``out_dir`` or, by default, a new directory in ``spark.checkpoint.dir``. Existing output is
    never overwritten.
    """
    job_dir = resolve_job_dir(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = filesystem.join(job_dir, name)
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def _nest_rows(docs: DataFrame, without_text: bool = False) -> DataFrame:
    """Return ``doc_id, text, row``, nesting the input columns so operators can't overwrite them."""
    row = F.struct("*")
    if without_text:
        row = row.withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))
