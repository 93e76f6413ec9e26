"""Queries that run each operator with its production settings on the full tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.decontamination import find_leaks
from listinglens.llm.language_id import fit_language_filters, identify_languages
from listinglens.llm.line_dedup import remove_repeated_chunks
from listinglens.llm.packing import pack
from listinglens.llm.quality_grades import fit_grade_model, grade_documents
from listinglens.llm.quality_rules import apply_quality_rules, learn_quality_rules
from listinglens.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from listinglens.llm.simhash import group_near_duplicates
from listinglens.llm.source_divergence import audit_sources
from listinglens.llm.spelling_variants import group_variants, word_occurrences
from listinglens.llm.tables import is_held_out, read_table
from listinglens.llm.token_counts import length_histogram
from listinglens.llm.toxicity import fit_toxicity_model, score_toxicity
from listinglens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from listinglens.session import limit_arrow_batches

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.3
# Document grades: low quality, high quality but toxic, and suitable for training.
JUNK, OFFENSIVE, SOUND = range(3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select("doc_id", "contaminated", "leaks")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram with totals, quantiles and the effect of each limit."""
    return length_histogram(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    URLs that match a rule serve as labelled training examples. The remaining URLs are unlabelled
    and are classified by a tree model trained on those examples.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = apply_rules(pages, URL_RULES).withColumn(
        "blocked", F.col("verdict") == BLOCK
    )
    classified = classify_urls(pages, fit_url_model(labelled), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each document chunk."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the held-out fold from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base check and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, _read_training_labels(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdict_cols = ["base_failed", "kept", "rejected_by"]
    return apply_quality_rules(docs, rules).select("doc_id", *count_cols, *verdict_cols)


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear earlier in the corpus."""
    cleaned = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_chunks", "removed_lines")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be above ``JUNK``."""
    docs = read_table(spark, data_dir, "documents")
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, OFFENSIVE).when(toxic == 0, SOUND)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    model = fit_grade_model(
        docs, _read_training_labels(spark, data_dir).withColumn("grade", grade)
    )
    graded = grade_documents(docs, model, min_grade=OFFENSIVE).withColumn(
        "held_out", is_held_out()
    )
    return graded.select(
        "doc_id", "held_out", "expected_grade", "tail_probability", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding the held-out fold from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its overrepresented terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def spelling_groups(
    spark: SparkSession, data_dir: str, min_length: int = 7
) -> DataFrame:
    """Map each long word to the much more frequent word it is likely a misspelling of."""
    words = word_occurrences(
        read_table(spark, data_dir, "documents"), min_length=min_length
    )
    return group_variants(words, min_length=min_length)


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text.

    Each task holds a batch in two Python workers, so this sets an Arrow batch size limit if the
    session has none.
    """
    limit_arrow_batches(spark)
    model = PieceModel.load()
    docs = read_table(spark, data_dir, "documents")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
