"""Tests for reading, overwriting, appending to and upserting into tables."""

import logging
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidloom.sources.daily_table import DailyTable
from bidloom.sources.keyed_table import KeyedTable
from bidloom.sources.replay import split_by_arrival
from bidloom.sources.schemas import DATE, LONG, TEXT, columns
from bidloom.sources.storage import new_staging_path, get_checkpoint_dir
from bidloom.sources.tables import (
    append_once,
    compute_fingerprint,
    read_table,
    write_table,
)
from tests.comparing import assert_same_rows
from tests.tables import DAY, MONDAY

KEY_VALUE_SCHEMA = "key string, n long"
FIRST = date(2025, 11, 3)
SECOND = date(2025, 11, 4)


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), columns(key=TEXT, n=LONG), ["key"])


@pytest.fixture
def daily(spark, tmp_path):
    return DailyTable(spark, str(tmp_path / "daily"), columns(id=LONG, day=DATE), "id")


def test_read_table_raises_on_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent"))
    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns name"):
        read_table(spark, str(tmp_path), columns(id=LONG, name=TEXT))


def test_write_table_overwrites_table_and_logs_row_count(spark, tmp_path, caplog):
    write_table(
        spark.range(5).withColumn("odd", F.col("id") % 2), str(tmp_path), ["odd"]
    )
    with caplog.at_level(logging.INFO, "bidloom"):
        assert write_table(spark.range(3), str(tmp_path)).count() == 3
    assert "Wrote 3 rows" in caplog.text


def test_write_table_does_not_overwrite_inputs_or_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    with pytest.raises(ValueError, match="overlaps"):
        write_table(
            spark.range(1),
            str(tmp_path / "out"),
            protect=[f"file:{tmp_path}/out/input"],
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_append_once_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id, df in [
        (0, spark.range(2)),
        ("a/b", spark.range(2, 3)),
        (0, spark.range(99)),
    ]:
        append_once(df, str(tmp_path), batch_id)
    assert sorted(row.id for row in read_table(spark, str(tmp_path)).collect()) == [
        0,
        1,
        2,
    ]


def test_fingerprint_depends_on_content_not_row_order(spark):
    df = spark.range(100)
    assert (
        compute_fingerprint(df)
        == compute_fingerprint(df.repartition(3))
        != compute_fingerprint(spark.range(1, 101))
    )


def test_upserts_match_dict_updates_across_versions(keyed, frame):
    expected = {}
    assert keyed.read().collect() == []
    for batch_id in range(7):
        updates = {
            key: batch_id for key in (None, f"own{batch_id}", f"shared{batch_id % 3}")
        }
        keyed.upsert(frame(KEY_VALUE_SCHEMA, updates.items()), batch_id)
        expected |= updates
        assert_same_rows(keyed.read().collect(), expected.items())
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) == 1
    assert [batch_id for batch_id in range(9) if keyed.has_batch(batch_id)] == list(
        range(7)
    )


def test_version_is_full_parquet_snapshot_committed_by_success_marker(
    spark, keyed, frame
):
    keyed.upsert(frame(KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)]), "load-1")
    keyed.upsert(frame(KEY_VALUE_SCHEMA, [("b", 2)]), "load-2")
    _, latest_version_dir = sorted(Path(keyed.path).iterdir())
    assert dict(spark.read.parquet(str(latest_version_dir)).collect()) == {
        "a": 1,
        "b": 2,
    }
    (latest_version_dir / "_SUCCESS").unlink()
    assert dict(keyed.read().collect()) == {"a": 1, "b": 1}
    assert list(filter(keyed.has_batch, ["load-1", "load-2", "load-*", 1])) == [
        "load-1"
    ]


def test_keyed_table_rejects_layered_store(spark, keyed):
    Path(keyed.path, "_finished").mkdir()
    with pytest.raises(ValueError, match="layered"):
        KeyedTable(spark, keyed.path, keyed.schema, keyed.keys)


def test_seed_and_upsert_batch_are_applied_only_once(keyed, frame):
    for n in (1, 2):
        keyed.seed(frame("key string", [(f"seeded{n}",)]))
        keyed.upsert(frame(KEY_VALUE_SCHEMA, [("a", n)]), "load 1/3")
    assert dict(keyed.read().collect()) == {"seeded1": None, "a": 1}


def test_failed_upsert_preserves_previous_version_and_can_be_retried(
    spark, keyed, frame
):
    keyed.upsert(frame(KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    with pytest.raises(PySparkException):
        keyed.upsert(
            spark.range(9).selectExpr("string(id) AS key", "8 div (8 - id) AS n"), 1
        )
    assert keyed.read().collect() == [("a", 1)]
    keyed.upsert(frame(KEY_VALUE_SCHEMA, [("a", 2)]), 1)
    assert keyed.read().collect() == [("a", 2)]


def test_merge_inserts_only_new_keys_and_preserves_other_partitions(daily, frame):
    daily.merge(frame("id long, day date", [(1, FIRST), (2, SECOND), (2, SECOND)]))
    mtimes_before = get_parquet_mtimes(f"{daily.path}/day={FIRST}")
    assert daily.merge(frame("id long, day date", [(2, SECOND), (3, SECOND)])) == [
        SECOND
    ]
    assert sorted(daily.read().collect()) == [(1, FIRST), (2, SECOND), (3, SECOND)]
    assert (
        mtimes_before
        and get_parquet_mtimes(f"{daily.path}/day={FIRST}") == mtimes_before
    )


def test_completed_load_is_skipped(daily, frame):
    df = frame("id long, day date", [(1, FIRST)])
    assert [daily.load(df, "until 12:00") for _ in range(2)] == [True, False]


@pytest.mark.parametrize(
    "kind, arrivals",
    [
        ("long", [-(2**63), 0, 1, 2**63 - 1]),
        ("timestamp_ntz", [MONDAY + n * DAY for n in range(7)]),
    ],
)
def test_split_by_arrival_returns_each_row_once_in_order(frame, kind, arrivals):
    batches = split_by_arrival(frame(f"at {kind}", zip(arrivals)), "at").values()
    assert len(batches) == 3
    assert [row.at for batch_df in batches for row in batch_df.collect()] == arrivals


def test_staging_path_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/application"
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert new_staging_path(session, "trial").startswith(
        "hdfs:///shared/bidloom/trial-"
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
