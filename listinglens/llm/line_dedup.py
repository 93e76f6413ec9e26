"""Corpus-wide deduplication of repeated runs of lines, using only built-in Spark functions.

A rolling hash is computed over each text's line hashes, one *window* of a few lines at a time.
Spans whose window hashes repeat in the corpus are split into *chunks* wherever the hash is a
multiple of the mean chunk length. This content-defined chunking makes the boundaries independent
of a passage's offset. Only these chunks are shuffled, and later byte-identical ones are removed.

A duplicate may begin or end inside a longer chunk of its original. The few first-occurrence chunks
are therefore compared again, window by window, so that duplicates are removed in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.llm.columns import (
    index_range,
    let,
    named_struct,
    unique_column_name,
    with_struct_fields,
)
from listinglens.llm.identity import document_key
from listinglens.llm.lookups import with_lookup
from listinglens.operators.joins import salt_both_sides, broadcast_if_small
from listinglens.sources.workspace import materialize, materialize_as_parquet

MAX_COPIES_IN_ONE_LANE = 200


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    min_lines: int = 2,
    min_bytes: int = 50,
    mean_chunk_lines: int = 16,
) -> DataFrame:
    """Remove repeated runs of lines from ``text``; add ``removed_chunks`` and ``removed_lines``.

    Lines are delimited by ``\\n``. Blank lines are ignored when matching and are removed only from
    inside a run. A chunk has at least ``min_lines`` lines. Among byte-identical chunks, the first
    occurrence is the earliest in the document with the lowest ``doc_id`` (nulls last), and those
    that start after it ends are duplicates. Overlapping or adjacent duplicates are merged into one
    run, regardless of where their first occurrences are. A run is removed if it has at least
    ``min_bytes`` bytes excluding newlines, and ``removed_chunks`` counts those runs.
    ``mean_chunk_lines`` only affects performance.

    Every row is returned, and empty input gives empty output. Null, empty and single-line texts are
    unchanged, long texts are not truncated, and a duplicate of a whole text may become empty. Rows
    with the same id and text are treated as one document and get the same result.

    Texts with no repeated content are not shuffled; see :mod:`~listinglens.llm.lookups`.
    """
    if min_lines < 2 or mean_chunk_lines < 1:
        raise ValueError(
            "A chunk has at least two lines, and mean_chunk_lines must be positive"
        )
    texts = docs.select(
        document_key().alias("document"), F.lit(0).alias("offset"), "text"
    )
    chunks = _flag_duplicates_per_salt(
        _split_into_chunks(texts, min_lines, mean_chunk_lines)
    )
    first_occurrences = chunks.filter("NOT is_later").select(
        "document", "start", "content"
    )
    duplicate_windows = _find_duplicate_windows(
        first_occurrences.toDF(*texts.columns), min_lines
    )
    runs = _merge_runs_by_document(
        chunks.filter("is_later").unionByName(duplicate_windows), min_lines
    )

    removals_col = unique_column_name(docs, "removals")
    docs_with_runs = with_lookup(docs, document_key(), runs, removals_col)
    return with_struct_fields(
        docs_with_runs, _remove_runs(F.col(removals_col), min_bytes)
    ).drop(removals_col)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _hash(line: Column) -> Column:
    return F.xxhash64(line)


def _rolling_hash(hashes: Column, start: Column, length: int) -> Column:
    """Compute a cyclic polynomial hash: rotate left by one bit, then XOR in the next line hash."""

    def update_hash(acc: Column, line_hash: Column) -> Column:
        rotated = F.shiftleft(acc, 1).bitwiseOR(F.shiftrightunsigned(acc, 63))
        return rotated.bitwiseXOR(line_hash)

    return reduce(update_hash, (hashes[start + i].cast("long") for i in range(length)))


def _join_lines(lines: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(lines, start + 1, length), "\n")


def _hash_windows(texts: DataFrame, length: int, with_content: bool) -> DataFrame:
    """Return ``document, start, hash`` per window of ``text``, numbering lines from ``offset``."""

    def build_windows(lines: Column, hashes: Column) -> Column:
        def build_window(index: Column) -> Column:
            fields = {
                "start": F.col("offset") + index,
                "hash": _rolling_hash(hashes, index, length),
            }
            if with_content:
                fields |= {
                    "length": F.lit(length),
                    "content": _join_lines(lines, index, length),
                }
            return named_struct(**fields)

        return F.transform(index_range(F.size(lines) - length + 1), build_window)

    def to_windows(lines: Column) -> Column:
        return let(
            F.transform(lines, _hash), lambda hashes: build_windows(lines, hashes)
        )

    return texts.select(
        "document", F.inline(let(F.filter(_split_lines(), _is_non_blank), to_windows))
    )


def _salt_repeated_windows(windows: DataFrame) -> DataFrame:
    """Keep windows with a repeated hash, salted by ``lane``; a hot key of n rows gets sqrt(n) salts."""
    count = F.col("count")
    join_key = F.struct("hash", "lane")
    repeated_hashes = materialize(windows.groupBy("hash").count().filter(count > 1))
    hot_keys = repeated_hashes.filter(count > MAX_COPIES_IN_ONE_LANE)
    salt_counts = broadcast_if_small(
        hot_keys.select("hash", F.ceil(F.sqrt(count)).alias("lanes"))
    )
    salted_windows, salted_hashes = salt_both_sides(
        windows, repeated_hashes, ["hash"], salt_counts
    )
    return with_lookup(
        salted_windows,
        join_key,
        salted_hashes.select(join_key, count),
        "count",
        "inner",
    ).drop("count")


def _split_into_chunks(texts: DataFrame, min_lines: int, mean_lines: int) -> DataFrame:
    """Return ``document, start, length, content`` per chunk, plus its first window's ``hash, lane``."""
    windows = F.col("windows")

    def is_boundary(before: Column, after: Column) -> Column:
        should_split = (after.hash % mean_lines == 0) | (
            after.start != before.start + 1
        )
        return F.coalesce(should_split, F.lit(True))

    def build_chunk(first: Column, last: Column) -> Column:
        return first.withField("length", last.start + min_lines - first.start)

    def add_content(lines: Column) -> Column:
        return F.transform(
            "chunks",
            lambda chunk: chunk.withField(
                "content", _join_lines(lines, chunk.start, chunk.length)
            ),
        )

    repeated = _salt_repeated_windows(
        materialize_as_parquet(_hash_windows(texts, min_lines, with_content=False))
    )
    sorted_windows = F.sort_array(
        F.collect_set(F.struct("start", "hash", "lane"))
    ).alias("windows")
    first_windows = F.filter(
        windows, lambda window, i: is_boundary(F.get(windows, i - 1), window)
    )
    last_windows = F.filter(
        windows, lambda window, i: is_boundary(window, F.get(windows, i + 1))
    )
    by_document = repeated.groupBy("document").agg(sorted_windows)
    chunk_spans = by_document.select(
        "document", F.zip_with(first_windows, last_windows, build_chunk)
    )
    matched_texts = with_lookup(
        texts, F.col("document"), chunk_spans, "chunks", "inner"
    )
    return matched_texts.select(
        "document", F.inline(let(F.filter(_split_lines(), _is_non_blank), add_content))
    )


def _flag_duplicates_per_salt(chunks: DataFrame) -> DataFrame:
    """Add ``is_later`` within each salt and materialize, nulling the content of duplicates."""
    flagged = _flag_duplicates(chunks, "hash", "lane")
    return materialize_as_parquet(
        flagged.withColumn("content", F.when(~F.col("is_later"), F.col("content")))
    )


def _find_duplicate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return windows that duplicate an earlier one, checking within each salt, then across salts."""
    flagged = _flag_duplicates_per_salt(
        _salt_repeated_windows(_hash_windows(texts, length, with_content=True))
    )
    flagged_across_salts = _flag_duplicates(flagged.filter("NOT is_later"), "hash")
    return flagged.unionByName(flagged_across_salts).filter("is_later")


def _flag_duplicates(chunks: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``is_later``, which marks duplicates of an earlier chunk.

    A chunk that overlaps the first occurrence is not flagged, since removing it would also remove
    part of that occurrence.
    """
    window_spec = Window.partitionBy(*partition_cols, "content").orderBy(
        "document", "start"
    )
    in_later_document = F.col("document") != F.first("document").over(window_spec)
    after_first = F.col("start") >= F.first("start").over(window_spec) + F.col("length")
    return chunks.withColumn("is_later", in_later_document | after_first)


def _merge_runs_by_document(chunks: DataFrame, length: int) -> DataFrame:
    """Merge chunks into sorted, disjoint runs of non-blank lines, returned as ``document, value``."""
    starts = F.col("starts")

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(later - earlier > length, F.lit(True))

    def build_run(first: Column, last: Column) -> Column:
        return named_struct(start=first, length=last + length - first)

    first_starts = F.filter(
        starts, lambda start, i: has_gap(F.get(starts, i - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, i: has_gap(start, F.get(starts, i + 1))
    )
    window_start = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - length)
    )
    windows = chunks.select("document", window_start.alias("start"))
    grouped = windows.groupBy("document").agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    return grouped.select(
        "document", F.zip_with(first_starts, last_starts, build_run).alias("value")
    )


def _remove_runs(runs: Column, min_bytes: int) -> Column:
    """Remove runs of at least ``min_bytes``, returning a struct of the text and removal counts."""

    def clean_lines(lines: Column) -> Column:
        def meets_min_bytes(run: Column) -> Column:
            content = F.array_join(F.slice(lines, run.start + 1, run.length), "")
            return F.octet_length(content) >= min_bytes

        non_blank_indices = F.filter(
            index_range(F.size(lines)), lambda i: _is_non_blank(lines[i])
        )
        spans = let(
            non_blank_indices,
            lambda places: F.transform(runs, lambda run: _to_absolute_run(run, places)),
        )
        return let(
            F.filter(spans, meets_min_bytes),
            lambda removals: _apply_removals(lines, removals),
        )

    unchanged = named_struct(
        text=F.col("text"), removed_chunks=F.lit(0), removed_lines=F.lit(0)
    )
    return F.when(runs.isNull(), unchanged).otherwise(let(_split_lines(), clean_lines))


def _to_absolute_run(run: Column, places: Column) -> Column:
    """Convert a run of non-blank lines to absolute line indices, given their indices in ``places``."""
    first = places[run.start]
    last = places[run.start + run.length - 1]
    return named_struct(start=first, length=last - first + 1)


def _apply_removals(lines: Column, removals: Column) -> Column:
    starts = F.array_prepend(F.transform(removals, lambda r: r.start + r.length), 0)
    ends = F.array_append(removals.start, F.size(lines))
    retained_slices = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return named_struct(
        text=F.array_join(F.flatten(retained_slices), "\n"),
        removed_chunks=F.size(removals),
        removed_lines=F.aggregate(
            removals.length, F.lit(0), lambda total, length: total + length
        ),
    )
