"""Benchmark contamination detection in training documents by winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is its leftmost k-gram with the minimum hash. This depends only
on the window, so a window shared by a document and a benchmark item has the same fingerprint at the
same offset in both, and there are no false negatives. Adjacent windows usually select the same
k-gram, so only about a third of the positions are joined. Each candidate match is then extended to
the full window and verified word by word, so hash collisions don't affect the result. Everything
runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.columns import (
    document_key,
    bind_once,
    make_temp_column_name,
    sanitize_text,
)
from bidloom.llm.groups import MAX_BROADCAST_KEYS, prepare_join_keys
from bidloom.operators.skew import salted_left_join
from bidloom.sources.storage import stage_as_parquet

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 32 << 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = "".join(chr(code) for code in range(0x80) if not chr(code).isalnum())
# Longer k-grams produce fewer spurious matches, while shorter ones produce fewer fingerprints.
_GRAM_LENGTH_RATIO = 0.6
# Items shorter than this are searched separately, so common words don't fingerprint longer items.
_PHRASE_WORDS = 4
_WINDOW_OVERHEAD_BYTES = 256


def tokenize_ascii(text_col: str) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing only A to Z."""
    replacements = _ASCII_UPPERCASE.lower() + " " * len(_SEPARATORS)
    normalized = F.translate(
        sanitize_text(text_col), _ASCII_UPPERCASE + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the items in `benchmark` (item_id, text).

    A window is `window_size` consecutive words of an item, or the entire item if it is shorter.
    `hit_spans` holds the maximal word ranges covered by matching windows (0-based, end exclusive).
    `n_hit` is their total length, and `item_ids` holds the sorted, distinct IDs of matching items.

    Null text on either side is treated as empty. Items with a null ID still match but are omitted
    from `item_ids`. Duplicate rows get identical results, and rows that share an ID are each
    matched on their own text.
    """
    matches_by_document = _find_window_matches(
        documents, benchmark, window_size, doc_id, text_col
    ).groupBy("document")
    hits_df = matches_by_document.agg(
        F.struct(
            _merge_spans(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    key_col = make_temp_column_name(documents, "document")
    hits_col = make_temp_column_name(documents, "hits")
    keyed_df = documents.withColumn(key_col, document_key(doc_id, text_col))
    joined_df = keyed_df.join(hits_df.toDF(key_col, hits_col), key_col, "left")
    spans = F.coalesce(F.col(hits_col)["spans"], F.array())
    zero = F.lit(0).cast("long")
    output_cols = {
        "hit_spans": spans,
        "n_hit": F.aggregate(
            spans, zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
        "item_ids": F.coalesce(F.col(hits_col)["items"], F.array()),
    }
    return joined_df.withColumns(output_cols).drop(key_col, hits_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag. Null and empty texts are kept."""
    key_col = make_temp_column_name(documents, "document")
    contaminated_df = (
        _find_window_matches(documents, benchmark, window_size, doc_id, text_col)
        .select("document")
        .distinct()
    )
    keyed_df = documents.withColumn(key_col, document_key(doc_id, text_col))
    return keyed_df.join(
        prepare_join_keys(contaminated_df.toDF(key_col)), key_col, "left_anti"
    ).drop(key_col)


def _find_window_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    doc_id: str,
    text_col: str,
) -> DataFrame:
    """Return a (`document`, `item_id`, `span`) row for each occurrence of a benchmark window."""
    if window_size < 1:
        raise ValueError("A window must have at least one word")
    items_df = benchmark.select(
        "item_id", tokenize_ascii("text").alias("words")
    ).filter("size(words) > 0")
    widths = _choose_search_widths(items_df, window_size)
    tokenized_df = documents.select(
        document_key(doc_id, text_col).alias("document"),
        tokenize_ascii(text_col).alias("words"),
    )
    candidates_df = _join_benchmark_windows(
        _winnow_documents(tokenized_df, widths, window_size),
        _build_item_windows(items_df, widths, window_size),
    )

    start = F.col("position") - F.col("offset")
    length = F.size("passage")
    candidate_words = F.slice(
        "context", F.greatest(start - F.col("context_start") + 1, F.lit(1)), length
    )
    span = F.struct((start - 1).alias("start"), (start - 1 + length).alias("end"))
    matches_df = candidates_df.filter(
        (start >= F.col("context_start")) & (candidate_words == F.col("passage"))
    )
    return matches_df.select("document", "item_id", span.alias("span"))


def _choose_search_widths(items_df: DataFrame, window_size: int) -> list[int]:
    """Choose winnowing widths: `window_size` for long items, and up to two for shorter items."""
    length = F.least(F.size("words"), F.lit(window_size))
    min_lengths_df = items_df.groupBy(length < _PHRASE_WORDS, length < window_size).agg(
        F.min(length)
    )
    return sorted(row[-1] for row in min_lengths_df.collect()) or [window_size]


def _select_by_width(widths: list[int], values: list[int]) -> Column:
    return F.coalesce(*(F.when(F.col("width") == w, v) for w, v in zip(widths, values)))


def _with_gram_hashes(rows: DataFrame, widths: list[int]) -> DataFrame:
    """Add the hashes of all k-grams and the number of k-grams per window for the row's `width`."""
    k = _select_by_width(
        widths, [math.ceil(_GRAM_LENGTH_RATIO * width) for width in widths]
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - F.col("k") + 1, F.lit(1))
    )
    gram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, F.col("k")))
    )
    output_cols = {
        "grams": gram_hashes,
        "grams_per_window": F.col("width") - F.col("k") + 1,
    }
    return rows.withColumn("k", k).withColumns(output_cols)


def _fingerprint_position(start: Column) -> Column:
    """Return the 1-based position of the fingerprint for the window at `start`."""
    gram_hashes = F.slice("grams", start, F.col("grams_per_window"))
    return (
        start + F.array_position(gram_hashes, F.array_min(gram_hashes)).cast("int") - 1
    )


def _fingerprint(position: Column) -> Column:
    return F.xxhash64("width", F.get("grams", position - 1)).alias("fingerprint")


def _explode_window_starts(length: Column) -> Column:
    return F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    )


def _winnow_documents(
    documents: DataFrame, widths: list[int], window_size: int
) -> DataFrame:
    """Return document fingerprints, each with a `context` covering all windows that may use it."""
    start = F.col("start")
    hashed_df = _with_gram_hashes(
        documents.withColumn("width", F.explode(F.lit(widths))), widths
    )
    windows_df = hashed_df.withColumn("start", _explode_window_starts(F.col("width")))
    is_new_fingerprint = (start == 1) | (
        _fingerprint_position(start)
        != _fingerprint_position(F.greatest(start - 1, F.lit(1)))
    )
    winnowed_df = windows_df.filter(is_new_fingerprint).withColumn(
        "position", _fingerprint_position(start)
    )
    return winnowed_df.select(
        "document",
        "position",
        _fingerprint(F.col("position")),
        start.alias("context_start"),
        F.slice("words", start, F.col("position") - start + window_size).alias(
            "context"
        ),
    )


def _build_item_windows(
    items_df: DataFrame, widths: list[int], window_size: int
) -> DataFrame:
    """Return each item's distinct windows, with the fingerprint and its `offset` in the window."""
    start = F.col("start")
    max_width = F.array_max(
        F.filter(F.lit(widths), lambda width: width <= F.size("words"))
    )
    hashed_df = _with_gram_hashes(items_df.withColumn("width", max_width), widths)
    windows_df = hashed_df.withColumn(
        "start", _explode_window_starts(F.lit(window_size))
    ).select(
        "item_id",
        _fingerprint(_fingerprint_position(start)),
        (_fingerprint_position(start) - start).alias("offset"),
        F.slice("words", start, F.lit(window_size)).alias("passage"),
    )
    return stage_as_parquet(windows_df.distinct())


def _join_benchmark_windows(
    fingerprints_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Join document fingerprints to benchmark windows, broadcasting the windows if they fit.

    Otherwise use a salted join, prefiltered by a broadcast semi-join if the join keys alone fit.
    """
    row_bytes = F.octet_length(F.array_join("passage", " ")) + _WINDOW_OVERHEAD_BYTES
    total_bytes, num_keys = windows_df.agg(
        F.sum(row_bytes), F.count_distinct("fingerprint")
    ).first()
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        return fingerprints_df.join(F.broadcast(windows_df), "fingerprint")
    if num_keys <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(windows_df.select("fingerprint").distinct())
        fingerprints_df = stage_as_parquet(
            fingerprints_df.join(keys_df, "fingerprint", "left_semi")
        )
    return salted_left_join(
        fingerprints_df, windows_df, "fingerprint", row_id="document"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge short spans that overlap or are adjacent into sorted, disjoint spans.

    The result is derived from the covered positions, since a fold would copy its accumulator once
    per span.
    """

    def build_spans(covered: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                covered, lambda pos, i: ~F.get(covered, i + step).eqNullSafe(pos + step)
            )

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    positions = F.flatten(
        F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1))
    )
    return bind_once(F.sort_array(F.array_distinct(positions)), build_spans)
