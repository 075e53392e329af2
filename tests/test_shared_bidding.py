"""Batch and streaming jobs update a shared profile store exactly once. Requests are synthetic."""

import pytest

from bidloom.jobs import shared_bidding
from bidloom.jobs.shared_bidding import SHARED_REJECTS_SCHEMA, run_shared_bidding
from bidloom.jobs.stores import profile_store
from bidloom.models.registry import ModelNotFoundError
from bidloom.sources.keyed_table import KeyedTable
from bidloom.sources.replay import deliver
from bidloom.sources.tables import read_table, table_path
from bidloom.streaming.bidding import start_shared_bidding
from tests.tables import MONDAY, email_to_uid, write_tables

ANN, BOB = "ann@example.com", "bob@example.com"


@pytest.fixture
def paths(odd_dir, tmp_path):
    seed_profiles = [
        {
            "uid": email_to_uid(email),
            "electronics": 0.005,
            "automotive": 0.1,
            "general": 0.3,
        }
        for email in (ANN, BOB)
    ]
    seed_path = table_path(
        write_tables(tmp_path / "seed", stored_profiles=seed_profiles),
        "stored_profiles",
    )
    job_paths = {f"{role}_path": str(tmp_path / role) for role in ("store", "output")}
    return {**job_paths, "seed_path": seed_path, "registry_path": odd_dir}


@pytest.fixture
def log(tmp_path):
    """Return a function that writes a log of Ann's car searches. Request 2 has a null query."""

    def write_log(*ids):
        rows = [
            {
                "request_id": n,
                "ts": MONDAY,
                "email": ANN,
                "query": None if n == 2 else "car",
            }
            for n in ids
        ]
        return table_path(
            write_tables(tmp_path / f"log{sum(ids)}", bid_requests=rows), "bid_requests"
        )

    return write_log


def test_interrupted_run_resumes_and_stream_continues_from_its_state(
    spark, frame, paths, log, monkeypatch, tmp_path
):
    def interrupt(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "upsert", interrupt)
        run_shared_bidding(spark, log(1, 2), **paths)
    with pytest.raises(ValueError, match="stopped"):
        run_shared_bidding(spark, log(9), **paths)
    for _ in range(2):
        run_shared_bidding(spark, log(1, 2, 3), **paths)

    source_path = str(tmp_path / "inbox")
    checkpoint_path = str(tmp_path / "checkpoint")
    payloads = [
        (1, MONDAY, f'{{"email": "{ANN}", "query": "tesla"}}'),
        (2, MONDAY, "{"),
    ]
    deliver(
        frame("payload_id long, ts timestamp_ntz, body string", payloads),
        source_path,
        lambda: start_shared_bidding(
            spark, source_path, checkpoint_path=checkpoint_path, **paths
        ),
    )
    decisions = read_table(spark, paths["output_path"]).select(
        "source", "arrival_id", "automotive"
    )
    assert sorted(decisions.collect()) == [
        ("batch", 1, 0.3),
        ("batch", 3, 0.5),
        ("stream", 1, 0.7),
    ]
    profiles = (
        profile_store(spark, paths["store_path"]).read().select("uid", "automotive")
    )
    assert dict(profiles.collect()) == {email_to_uid(ANN): 0.7, email_to_uid(BOB): 0.1}
    rejects = read_table(
        spark, paths["output_path"] + "_rejected", SHARED_REJECTS_SCHEMA
    )
    assert sorted(rejects.select("source", "email", "body", "error").collect()) == [
        ("batch", ANN, None, "bad_query"),
        ("stream", None, "{", "not_json"),
    ]


def test_missing_model_fails_before_creating_store(spark, paths, log, tmp_path):
    with pytest.raises(ModelNotFoundError):
        run_shared_bidding(
            spark, log(1), **paths | {"registry_path": str(tmp_path / "none")}
        )
    assert not (tmp_path / "store").exists()


def track_rows_read(df, rows_read):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_run_with_hot_key_reads_requests_and_initial_scores_once(
    spark, paths, log, monkeypatch
):
    requests_path = log(*range(1, 301))
    read_store = KeyedTable.read
    requests_read, profiles_read = (spark.sparkContext.accumulator(0) for _ in range(2))

    def tracked_read_table(spark, path, schema):
        df = read_table(spark, path, schema)
        return track_rows_read(df, requests_read) if path == requests_path else df

    monkeypatch.setattr(shared_bidding, "read_table", tracked_read_table)
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda store: track_rows_read(read_store(store), profiles_read),
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert run_shared_bidding(spark, requests_path, **paths).count() == 299
    # The store's two rows are read once for the initial scores and once to write its next version.
    assert (requests_read.value, profiles_read.value) == (300, 4)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_run_handles_edge_case_requests(spark, frame, paths, tmp_path):
    requests_path = str(tmp_path / "requests")
    rows = [
        (None, MONDAY, ANN, "car", 1.0),
        (None, MONDAY, ANN, None, 1.0),
        *[(1, MONDAY, ANN, "car", 1.0)] * 2,
        (2, None, "", "", None),
        (3, MONDAY, None, "car", 1.0),
    ]
    ddl = "request_id long, ts timestamp_ntz, email string, query string, floor_price double"
    frame(ddl, rows).write.parquet(requests_path)
    assert run_shared_bidding(spark, requests_path, until_id=0, **paths).isEmpty()
    decisions = run_shared_bidding(spark, requests_path, **paths)
    assert sorted(
        decisions.select("arrival_id", "automotive", "general").collect()
    ) == [
        (1, 0.3, 0.3),
        (1, 0.5, 0.3),
        (2, 0.005, 0.015),
    ]
    rejects = read_table(
        spark, paths["output_path"] + "_rejected", SHARED_REJECTS_SCHEMA
    )
    assert rejects.select("arrival_id", "error").collect() == [(3, "bad_email")]
    assert profile_store(spark, paths["store_path"]).has_batch("requests-until-3")
