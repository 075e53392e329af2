"""Exact substring deduplication: remove long byte sequences that occur in an earlier document.

A suffix array over the whole corpus would not fit on one machine, and shuffling every suffix would
move many times the corpus size. However, only identical windows need to be co-located, and those
share an anchor (see `snippets`). The stages are:

1. Documents are stored in packs of a few megabytes, and each pack emits its anchors for a global
   count.
2. Each pack sends the snippets whose anchor occurs more than once to that anchor's bucket.
3. Each bucket suffix-sorts its snippets so that identical windows are adjacent, and reports back
   to the packs which of their windows also occur in a document with a smaller id.
4. Each pack removes those windows.

To limit skew, packs deduplicate snippets before sending them, and snippets with a hot anchor are
partitioned by individual window. However common a passage is, a bucket therefore receives at most
one copy of a window per pack. Anchors, snippets and match results are shuffled as compressed
batches (see `mail`).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidloom.llm.arrays import (
    iter_byte_slices,
    flatten_bytes,
    group_indices_by_key,
    build_struct_lists,
    lengths_to_offsets,
    find_parent_indices,
    take_records,
    concat_ranges,
    run_start_mask,
    unflatten_bytes,
)
from bidloom.llm.columns import MAX_ID
from bidloom.llm.mail import MESSAGE_SCHEMA, Post, deserialize_messages
from bidloom.llm.snippets import (
    MAX_WINDOW_BYTES,
    split_into_snippets,
    max_snippet_bytes,
    explode_windows,
    snippet_bytes,
)
from bidloom.llm.suffix_sort import group_equal_windows
from bidloom.operators.skew import task_count
from bidloom.sources.storage import stage_as_parquet

PACK_BYTES = 2 << 20
CORPUS_BYTES_PER_BUCKET = 8 << 20
# An anchor is treated as a hot key when more than this many snippets in the corpus share it.
HOT_SNIPPETS = 2000

_SNIPPETS_PER_STEP = 1 << 17
_SNIPPETS_PER_SORT = 2048
_PACK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "size": pa.int64(),
        "data": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u8"), ("count", "<u2")])
# A run of windows that inherits its duplicate flags from the equally long run starting at `source`.
# If `source` is _REPEATED, every window in the run is a duplicate.
_MATCH_RESULT_DTYPE = np.dtype(
    [("start", "<i4"), ("windows", "<i4"), ("source", "<i4")]
)
_REPEATED = -1


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every substring of length `min_bytes` that occurs in a document with a smaller id.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal `removed` spans of its UTF-8
    bytes, and the `kept` bytes. A span boundary can split a character, so `kept` is binary. Matches
    are computed on the original input and never cross document boundaries. Substrings repeated only
    within one document are retained.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and a null id counts as the largest. Other columns are ignored.
    """
    if not 8 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 8 to {MAX_WINDOW_BYTES}")
    packs = _materialize_packs(docs, doc_id, text)
    corpus_bytes = packs.agg(F.sum("size")).first()[0] or 0
    num_tasks = task_count(docs.sparkSession)
    num_buckets = max(math.ceil(corpus_bytes / CORPUS_BYTES_PER_BUCKET), num_tasks)
    router = Post.serving(num_buckets, num_tasks)
    stages = _DedupStages(min_bytes, num_buckets, HOT_SNIPPETS, router)

    def map_buckets(stage: Callable, messages: DataFrame) -> DataFrame:
        grouped = router.deliver(messages)
        return grouped.applyInArrow(
            lambda group: stage(group), from_arrow_schema(MESSAGE_SCHEMA)
        )

    def map_packs(stage: Callable, messages: DataFrame, schema: pa.Schema) -> DataFrame:
        cogrouped = (
            packs.repartition(num_tasks, "pack")
            .groupBy("pack")
            .cogroup(router.deliver(messages))
        )
        return cogrouped.applyInArrow(
            lambda pack, group: stage(pack, group), from_arrow_schema(schema)
        )

    anchors = packs.mapInArrow(stages.report_anchors, from_arrow_schema(MESSAGE_SCHEMA))
    snippets = map_packs(
        stages.send_snippets, map_buckets(stages.count_anchors, anchors), MESSAGE_SCHEMA
    )
    return map_packs(
        stages.cut_repeats, map_buckets(stages.judge_snippets, snippets), _RESULT_SCHEMA
    )


def _materialize_packs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Pack the documents and stage them, so pack ids and offsets stay stable in later stages."""
    pack_bytes = PACK_BYTES

    def build_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for row_slice in iter_byte_slices(texts, pack_bytes):
                data, offsets = flatten_bytes(texts[row_slice])
                compressed = zstandard.compress(data)
                row = (
                    doc_ids[row_slice].to_pylist(),
                    np.diff(offsets),
                    len(data),
                    compressed,
                )
                yield pa.record_batch([[value] for value in row], _PACK_SCHEMA)

    text_bytes = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes")
    texts = docs.select(F.col(doc_id).cast("long"), text_bytes)
    packs = texts.mapInArrow(build_packs, from_arrow_schema(_PACK_SCHEMA))
    return stage_as_parquet(packs.withColumn("pack", F.monotonically_increasing_id()))


class _Pack:
    """A decompressed pack of documents, read from the first row of a packs table."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["pack"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.offsets = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        self.data = np.frombuffer(
            zstandard.decompress(row["data"][0].as_py()), np.uint8
        )

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(MAX_ID).to_numpy()[
            find_parent_indices(self.offsets, positions)
        ]


@dataclass(frozen=True)
class _DedupStages:
    """Per-pack and per-bucket stages, in execution order. None depends on message arrival order."""

    window: int
    buckets: int
    hot_snippets: int
    post: Post

    def report_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack = _Pack(batch.slice(row))
                snippets = split_into_snippets(pack.data, pack.offsets, self.window)
                anchors, counts = np.unique(
                    self._short_anchors(snippets), return_counts=True
                )
                anchor_counts = self._counted(anchors, counts)
                yield from self.post.send(
                    pack.number, anchors >> 32, anchor_counts
                ).to_batches()

    def count_anchors(self, messages: pa.Table) -> pa.Table:
        partial_counts, _, senders = deserialize_messages(messages, _ANCHOR_COUNT_DTYPE)
        codes = (
            pa.array(partial_counts["anchor"]).dictionary_encode().indices.to_numpy()
        )
        totals = np.bincount(codes, partial_counts["count"])[codes]
        shared_anchors = self._counted(partial_counts["anchor"], totals)[totals > 1]
        return self.post.send(
            messages["to"][0].as_py(), senders[totals > 1], shared_anchors
        )

    def send_snippets(self, packs: pa.Table, messages: pa.Table) -> pa.Table:
        pack = _Pack(packs)
        shared_anchors = deserialize_messages(messages, _ANCHOR_COUNT_DTYPE).items
        padded = np.pad(pack.data, (0, max_snippet_bytes(self.window) + 8))
        snippets = split_into_snippets(pack.data, pack.offsets, self.window)
        is_hot = shared_anchors["count"] > self.hot_snippets
        outgoing = [MESSAGE_SCHEMA.empty_table()]
        regular_snippets = self._anchored_by(
            snippets, shared_anchors["anchor"][~is_hot]
        )
        for chunk in _iter_chunks(regular_snippets, _SNIPPETS_PER_STEP):
            outgoing += self._distinct_snippets(pack, padded, chunk)
        skewed_snippets = self._anchored_by(snippets, shared_anchors["anchor"][is_hot])
        for chunk in _iter_chunks(skewed_snippets, _SNIPPETS_PER_STEP // 8):
            outgoing += self._distinct_snippets(
                pack, padded, explode_windows(padded, chunk, self.window)
            )
        return pa.concat_tables(outgoing)

    def judge_snippets(self, messages: pa.Table) -> pa.Table:
        bucket = messages["to"][0].as_py()
        if bucket < 0:
            local_results, _, senders = deserialize_messages(
                messages, _MATCH_RESULT_DTYPE
            )
            return self.post.send(bucket, senders, local_results)
        snippets, _, senders = deserialize_messages(messages, self._sent_type())
        num_groups = math.ceil(len(snippets) / _SNIPPETS_PER_SORT)
        pack_ids, starts = [], []
        for _, indices in group_indices_by_key(
            snippets["anchor"].astype(np.int64) % num_groups
        ):
            indices = indices[np.argsort(snippets["id"][indices], kind="stable")]
            rows, offsets = np.nonzero(
                self._repeated_windows(take_records(snippets, indices))
            )
            pack_ids.append(senders[indices][rows])
            starts.append(snippets["start"][indices][rows] + offsets)
        pack_ids = np.concatenate(pack_ids)
        starts = np.concatenate(starts)
        runs = np.flatnonzero(run_start_mask(pack_ids, starts - np.arange(len(starts))))
        fields = (
            starts[runs],
            np.diff(runs, append=len(starts)),
            np.full(len(runs), _REPEATED),
        )
        return self.post.send(
            bucket, pack_ids[runs], np.rec.fromarrays(fields, _MATCH_RESULT_DTYPE)
        )

    def cut_repeats(self, packs: pa.Table, messages: pa.Table) -> pa.Table:
        pack = _Pack(packs)
        match_results = deserialize_messages(messages, _MATCH_RESULT_DTYPE).items
        is_duplicate = np.zeros(len(pack.data), bool)
        is_direct = match_results["source"] == _REPEATED
        for direct in _iter_chunks(match_results[is_direct], _SNIPPETS_PER_STEP):
            is_duplicate[concat_ranges(direct["start"], direct["windows"])] = True
        for inherited in _iter_chunks(match_results[~is_direct], _SNIPPETS_PER_STEP):
            source_flags = is_duplicate[
                concat_ranges(inherited["source"], inherited["windows"])
            ]
            is_duplicate[concat_ranges(inherited["start"], inherited["windows"])] = (
                source_flags
            )

        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] + self.window - 1
        doc_indices = find_parent_indices(pack.offsets, starts)
        is_new_span = run_start_mask(doc_indices) | (starts > np.roll(ends, 1))
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        doc_indices = doc_indices[is_new_span]

        run_lengths = np.diff(
            np.stack([starts, ends], 1).ravel(), prepend=0, append=len(pack.data)
        )
        retained_bytes = pack.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, pack.offsets)
        ]
        retained = unflatten_bytes(retained_bytes, pack.offsets - removed_before)
        base = pack.offsets[doc_indices]
        removed = build_struct_lists(
            doc_indices, len(pack.doc_ids), start=starts - base, end=ends - base
        )
        return pa.table(
            [pack.doc_ids, np.diff(pack.offsets), removed, retained],
            schema=_RESULT_SCHEMA,
        )

    def _short_anchors(self, snippets: np.ndarray) -> np.ndarray:
        """Return keys with the bucket in the high 32 bits and the anchor hash in the low 32.

        A collision only causes a snippet to be shuffled unnecessarily.
        """
        return (snippets["anchor"] >> 32) % self.buckets << 32 | snippets[
            "anchor"
        ] & 0xFFFFFFFF

    def _counted(self, anchors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.rec.fromarrays(
            [anchors, np.minimum(counts, self.hot_snippets + 1)], _ANCHOR_COUNT_DTYPE
        )

    def _anchored_by(
        self, snippets: np.ndarray, short_anchors: np.ndarray
    ) -> np.ndarray:
        is_match = pc.is_in(self._short_anchors(snippets), pa.array(short_anchors))
        return snippets[is_match.to_numpy(zero_copy_only=False)]

    def _sent_type(self) -> np.dtype:
        """Return the dtype of a serialized snippet.

        One byte of the anchor is enough to partition a bucket into sort groups.
        """
        bytes_field = ("bytes", "u1", max_snippet_bytes(self.window))
        return np.dtype(
            [
                bytes_field,
                ("id", "<i8"),
                ("start", "<i4"),
                ("windows", "<i2"),
                ("anchor", "u1"),
            ]
        )

    def _distinct_snippets(
        self, pack: _Pack, padded: np.ndarray, snippets: np.ndarray
    ) -> list:
        """Deduplicate snippets, sending only the copy with the smallest id.

        Match results for the other copies are derived from that one. They are sent to a negative
        bucket id, which routes them back to the pack.
        """
        snippets = snippets[np.argsort(pack.ids_at(snippets["start"]), kind="stable")]
        starts = snippets["start"]
        window_counts = snippets["windows"]
        ids = pack.ids_at(starts)
        texts = snippet_bytes(
            padded, snippets, self.window, max_snippet_bytes(self.window)
        )
        first_indices = _find_first_occurrences(texts, window_counts)
        is_first = first_indices == np.arange(len(first_indices))

        records = np.rec.fromarrays(
            [texts, ids, starts, window_counts, snippets["anchor"]], self._sent_type()
        )
        sources = np.where(ids > ids[first_indices], _REPEATED, starts[first_indices])
        local_results = np.rec.fromarrays(
            [starts, window_counts, sources], _MATCH_RESULT_DTYPE
        )[~is_first]
        return [
            self.post.send(
                pack.number,
                self._short_anchors(snippets)[is_first] >> 32,
                records[is_first],
            ),
            self.post.send(
                pack.number,
                np.full(len(local_results), -1 - pack.number),
                local_results,
            ),
        ]

    def _repeated_windows(self, snippets: np.ndarray) -> np.ndarray:
        """Flag the windows that also occur under a smaller id. `snippets` must be sorted by id.

        Identical snippets have identical suffixes, so only the first goes into the suffix array.
        """
        first_indices = _find_first_occurrences(snippets["bytes"], snippets["windows"])
        is_first = first_indices == np.arange(len(first_indices))
        lengths = np.where(is_first, snippets["windows"] + (self.window - 1), 0)
        columns = np.arange(max_snippet_bytes(self.window), dtype=np.int16)
        is_data = columns < lengths[:, None]
        is_start = columns < snippets["windows"][:, None]
        starts, is_new_group = group_equal_windows(
            snippets["bytes"][is_data], is_start[is_data], self.window
        )

        ids = snippets["id"]
        window_ids = np.repeat(ids, lengths).take(starts)
        min_ids = np.minimum.reduceat(window_ids, np.flatnonzero(is_new_group))
        is_duplicate = np.zeros_like(is_data)
        duplicate_starts = starts[
            window_ids > min_ids.take(np.cumsum(is_new_group) - 1)
        ]
        is_duplicate.put(np.flatnonzero(is_data).take(duplicate_starts), True)
        return (
            is_duplicate[first_indices] | is_start & (ids > ids[first_indices])[:, None]
        )


def _iter_chunks(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (items[start : start + size] for start in range(0, len(items), size))


def _find_first_occurrences(texts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Return, for each snippet, the index of the first snippet with the same bytes."""
    rows = np.hstack(
        [texts, window_counts.copy().view(np.uint8).reshape(len(window_counts), -1)]
    )
    values = unflatten_bytes(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
    codes = values.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes]
