"""Test that shards are balanced, contiguous, deterministic and stratified by source."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidloom.llm.queries import read_corpus_table, shard_manifest
from bidloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import assert_rows_preserved, uses_python_udf

MIXTURE = {"hot": 1500, "warm": 700, None: 250, "rare": 53}


@pytest.fixture(scope="module")
def mixed(frame):
    return frame(
        "doc_id long, source string", list(enumerate(Counter(MIXTURE).elements()))
    )


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_shards_and_batches_preserve_source_proportions(mixed):
    rows = assign_shards(mixed, 7).orderBy("shard", "slot").collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    shards = [[row for row in rows if row.shard == shard] for shard in range(7)]
    for batch in [
        *shards,
        *(rows[start : start + 50] for start in range(0, len(rows), 50)),
    ]:
        counts = Counter(row.source for row in batch)
        assert all(
            abs(counts[s] - n * len(batch) / len(rows)) < 2 for s, n in MIXTURE.items()
        )


def test_order_depends_on_seed_but_not_partitioning(mixed):
    baseline = set(assign_shards(mixed, 7).collect())
    assert baseline == set(assign_shards(mixed.repartition(5), 7).collect())
    assert len(baseline & set(assign_shards(mixed, 7, seed=1).collect())) < 20


def test_single_row_sources_are_distributed_across_shards(mixed):
    source_col = F.when(
        F.col("source") == "warm", F.col("doc_id").cast("string")
    ).otherwise("big")
    rows = (
        assign_shards(mixed.withColumn("source", source_col), 7)
        .filter("source != 'big'")
        .collect()
    )
    assert all(
        70 < count < 130 for count in Counter(row.shard for row in rows).values()
    )


def test_written_shards_are_sorted_by_slot(mixed, tmp_path):
    write_shards(assign_shards(mixed, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(1251)]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_handles_edge_cases(odd_docs, shards):
    rows = assign_shards(
        odd_docs.withColumn("source", F.col("doc_id") % 2), shards
    ).collect()
    assert_rows_preserved(rows)
    assert_shards_balanced_and_contiguous(rows, shards)


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 3, stratum="text").collect() == []


def test_manifest_covers_every_document_without_python_udf(spark, sample_dir):
    manifest_df = shard_manifest(spark, sample_dir)
    rows = manifest_df.collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    assert {row[:3] for row in rows} == {
        (doc.doc_id, len(doc.text.encode()) + 16, zlib.crc32(doc.text.encode()))
        for doc in read_corpus_table(spark, sample_dir).collect()
    }
    assert not uses_python_udf(manifest_df)
