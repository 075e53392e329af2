"""Bottom-k document sketches, implemented with Spark's built-in array functions.

A sketch is the sorted k smallest hashes of a text's distinct word shingles. Merging is lossless:
the sketch of a union is the bottom k of the combined sketches. Estimates are exact for texts with
fewer than k shingles, and otherwise have a standard error of about 1 / sqrt(k) or less
(Broder, 1997; Beyer et al., 2007). Sketches that are merged or compared must have the same k.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.llm.columns import bind_once, make_temp_column_name, sanitize_text

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Long texts are sketched in chunks of this many shingles to bound the size of each sort.
_SHINGLES_PER_CHUNK = 2048
_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


def build_sketch(
    text_col: str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the sketch of a text column, ignoring case, punctuation and whitespace.

    A text with fewer than `shingle_words` words counts as one shingle, as does a non-empty text
    with no words. Null or empty text produces an empty sketch.
    """
    text = sanitize_text(text_col)
    empty_sketch = F.array().cast("array<long>")

    def sketch_words(words: Column) -> Column:
        num_shingles = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start,
                F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, num_shingles),
            )
            hashes = F.transform(
                starts, lambda pos: F.xxhash64(F.slice(words, pos, shingle_words))
            )
            return merge(acc, hashes, k)

        sketch = F.aggregate(
            F.sequence(F.lit(1), num_shingles, F.lit(_SHINGLES_PER_CHUNK)),
            empty_sketch,
            merge_chunk,
        )
        fallback_sketch = F.when(text == "", empty_sketch).otherwise(
            F.array(F.xxhash64(text))
        )
        return F.when(F.size(words) > 0, sketch).otherwise(fallback_sketch)

    return bind_once(
        F.array_remove(F.split(F.lower(text), _NON_WORD_PATTERN), ""), sketch_words
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group, such as a book's chapters or a source's documents.

    Spark applies the limit before the shuffle, so each task sends at most k hashes per group, even
    for very large groups. Null keys form their own group, and null sketches are treated as empty.
    """
    rank_col = make_temp_column_name(df, "place")
    hashes_df = df.select(
        *keys, F.explode_outer(sketch_col).alias(sketch_col)
    ).distinct()
    rank_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(sketch_col))
    bottom_k_df = hashes_df.withColumn(
        rank_col, F.row_number().over(rank_window)
    ).filter(F.col(rank_col) <= k)
    return bottom_k_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(sketch_col)).alias(sketch_col)
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from hash density. Exact if the sketch isn't full."""
    hash_space_fraction = F.array_max(sketch) / 2.0**64 + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch)).otherwise(
        F.try_divide(F.lit(k - 1), hash_space_fraction)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Returns 1 if both are empty."""
    union_size = _count_in_common_range(F.array_union(left, right), left, right, k)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), union_size), F.lit(1.0)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the query text's shingles that occur in the reference text.

    Returns 1 for an empty query. Returns null if the query is so much smaller than the reference
    that none of its hashes fall within the range covered by the reference sketch.
    """
    sample_size = _count_in_common_range(query, query, reference, k)
    containment = F.try_divide(F.size(F.array_intersect(query, reference)), sample_size)
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hexadecimal string."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Decode a sketch encoded by `sketch_to_hex`."""
    hex_values = F.regexp_extract_all(hex_string, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_values, lambda value: F.conv(value, 16, -10).cast("long"))


def compare_texts(
    df: DataFrame, text_col: str, other_cols: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Fingerprint several text columns and compare `text_col` with each of `other_cols`.

    Adds NAME_fingerprint and NAME_shingles for every such column NAME. Each of `other_cols` also
    gets NAME_resemblance (Jaccard similarity) and NAME_containment (the fraction of `text_col` it
    contains). Rows are processed independently with no shuffle, so identical texts get identical
    fingerprints. Null text is treated as empty.
    """
    temp_cols = {
        name: make_temp_column_name(df, f"sketch_{i}")
        for i, name in enumerate([text_col, *other_cols])
    }
    sketches = {name: F.col(temp_col) for name, temp_col in temp_cols.items()}
    output_cols = {}
    for name, sketch in sketches.items():
        output_cols[f"{name}_fingerprint"] = sketch_to_hex(sketch)
        output_cols[f"{name}_shingles"] = estimate_distinct_shingles(sketch, k)
    for name in other_cols:
        output_cols[f"{name}_resemblance"] = estimate_jaccard(
            sketches[text_col], sketches[name], k
        )
        output_cols[f"{name}_containment"] = estimate_containment(
            sketches[text_col], sketches[name], k
        )
    sketched_df = df.withColumns(
        {temp_col: build_sketch(name, k) for name, temp_col in temp_cols.items()}
    )
    return sketched_df.withColumns(output_cols).drop(*temp_cols.values())


def _count_in_common_range(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Count the hashes at or below the truncation threshold of both sketches."""
    threshold = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))
    return F.size(F.filter(hashes, lambda value: value <= threshold))
