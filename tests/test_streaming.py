"""Streams recover from crashes without losing or duplicating rows, and load new models on start."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from bidloom.models.registry import ModelNotFoundError, Registry
from bidloom.models.trees import Node, TreeModel
from bidloom.operators.bidding import BidPolicy
from bidloom.plans import streams
from bidloom.plans.streams_sql import BID_COUNTERS
from bidloom.sources import replay
from bidloom.sources.replay import deliver
from bidloom.sources.tables import load, read_table
from bidloom.streaming.bidding import (
    get_bid_counters_table,
    get_recent_decisions_table,
    start_bid_counters,
    start_bidding,
    start_newest_decisions,
)
from bidloom.streaming.impressions import get_hourly_ctr_table, start_hourly_ctr
from bidloom.streaming.profiles import start_profile_history
from bidloom.streaming.runner import Pace
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.statements import REFERENCE_SQL
from tests.tables import DAY, MONDAY

STREAMING_QUERIES = [
    query for query in REFERENCE_SQL if query.__module__ == streams.__name__
]
PAYLOADS_SCHEMA = "payload_id long, ts timestamp_ntz, body string, floor_price double"
REQUESTS_SCHEMA = "request_id long, email string, query string"


@pytest.fixture
def paths(tmp_path):
    return {
        f"{role}_path": str(tmp_path / role)
        for role in ("source", "output", "checkpoint")
    }


@pytest.fixture
def crashes(monkeypatch):
    """Crash a replay's second micro-batch between write and commit, then restart the stream."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_batch_ids = []

    def crashing_foreach_batch(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("planned crash")

        return original_foreach_batch(writer, write_then_crash)

    def deliver_and_resume(df, source_path, start_stream):
        try:
            deliver(df, source_path, start_stream)
        except StreamingQueryException as error:
            assert "planned crash" in str(error)
            start_stream().awaitTermination()

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)
    monkeypatch.setattr(replay, "deliver", deliver_and_resume)
    return crashed_batch_ids


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_batch_replay_is_idempotent(spark, odd_dir, crashes, query):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)
    assert crashes


def collect_profile_history(spark, frame, paths, *batches):
    for batch in batches:
        batch_df = frame(REQUESTS_SCHEMA, batch)
        deliver(
            batch_df,
            paths["source_path"],
            lambda: start_profile_history(spark, **paths),
        )
    history = read_table(spark, paths["output_path"])
    return history.select("request_id", "automotive", "general").collect()


def test_profile_batch_is_not_reaggregated_by_user(spark, frame, paths, written_plans):
    # Synthetic requests from a single user, who becomes a hot key.
    rows = [(n, "a@example.com", "rain boots") for n in range(1, 100)]
    history = collect_profile_history(spark, frame, paths, rows[:9], rows[9:])
    assert_same_rows(history, [(n, 0.005, 0.005 + n * 0.01) for n in range(1, 100)])
    plan = written_plans[-1]
    assert "_slice" in plan and plan.count("InMemoryTableScan") == 2
    assert not re.search(r"HashAggregate\(keys=\[uid#\d+\]", plan)


def test_profile_stream_handles_edge_case_requests(spark, frame, paths):
    # Synthetic requests with extreme, duplicate and null IDs, and with null and empty strings.
    ann = "ann@example.com"
    min_id = -(2**63)
    max_id = 2**63 - 1
    first = [
        (min_id, ann, "car"),
        (1, ann, "car"),
        (1, ann, "car"),
        (None, ann, ""),
        (2, "", ""),
    ]
    invalid = [(3, None, "car"), (4, ann, None)]
    assert sorted(
        collect_profile_history(
            spark, frame, paths, first, invalid, [(max_id, ann, "")]
        )
    ) == [
        (min_id, 0.205, 0.005),
        (1, 0.405, 0.005),
        (1, 0.605, 0.005),
        (2, 0.005, 0.015),
        (max_id, 0.605, 0.025),
    ]


def test_bidding_validates_requests_without_retagging(spark, frame, odd_dir, paths):
    # Synthetic requests; 2 to 4 have a null email or query.
    ann = "ann@example.com"
    first = [
        (1, ann, "car"),
        (2, None, "phone"),
        (3, ann, None),
        (4, "bob@example.com", None),
    ]
    for batch in (first, [(5, ann, ""), (6, "", ""), (6, "", "")]):
        frame(REQUESTS_SCHEMA, batch).write.mode("append").parquet(paths["source_path"])
        stream = start_bidding(spark, registry_path=odd_dir, raw_bodies=False, **paths)
        stream.awaitTermination()
    plan = stream._jsq.explainInternal(False)
    assert "sha2(" in plan and not re.search(r"Filter.*(sha2|lower)\(", plan)
    assert "ReadSchema: struct<email:string,query:string>" in plan
    decisions = read_table(spark, paths["output_path"]).select("request_id", "category")
    expected = [(1, "automotive"), (5, "automotive"), (6, "general"), (6, "general")]
    assert sorted(decisions.collect()) == expected
    quarantine = read_table(spark, paths["output_path"] + "_rejected").select(
        "request_id", "error"
    )
    assert sorted(quarantine.collect()) == [
        (2, "bad_email"),
        (3, "bad_query"),
        (4, "bad_query"),
    ]


def test_bidding_does_not_start_without_model(spark, paths, tmp_path):
    with pytest.raises(ModelNotFoundError):
        start_bidding(spark, registry_path=str(tmp_path / "registry"), **paths)
    assert list(tmp_path.iterdir()) == []


def test_restart_preserves_profiles_and_serves_latest_model(
    spark, frame, paths, tmp_path
):
    registry = Registry(spark, str(tmp_path / "registry"))
    # Synthetic payloads; the second has no query field.
    valid = '{"email": "a@example.com", "query": "laptop"}'
    invalid = '{"email": "a@example.com"}'
    run_ids = []
    for payload_id, threshold in [(1, 0.9), (3, 0.4)]:
        with registry.start_runs("click_model", {"trial": {}}) as (run,):
            root = Node("historical_user_ctr", threshold, below=1, above=2, missing=1)
            run.model = TreeModel(
                (root.feature,), {1: [root, Node(leaf=-9.0), Node(leaf=0.0)]}
            )
        run_ids.append(run.run_id)
        deliver(
            frame(
                PAYLOADS_SCHEMA,
                [
                    (payload_id, MONDAY, valid, 1.0),
                    (payload_id + 1, MONDAY, invalid, 1.0),
                ],
            ),
            paths["source_path"],
            lambda: start_bidding(spark, registry_path=registry.path, **paths),
        )
    decisions = read_table(spark, paths["output_path"]).select(
        "payload_id", "run_id", "bid"
    )
    assert sorted(decisions.collect()) == [
        (1, run_ids[0], False),
        (3, run_ids[1], True),
    ]
    quarantine = read_table(spark, paths["output_path"] + "_rejected")
    assert sorted(quarantine.select("payload_id", "body", "error").collect()) == [
        (2, invalid, "bad_query"),
        (4, invalid, "bad_query"),
    ]


def test_monitoring_streams_consume_bidding_output(spark, odd_dir, paths, tmp_path):
    policy = BidPolicy(threshold=2.0)
    deliver(
        load(spark, odd_dir, "bid_payloads"),
        paths["source_path"],
        lambda: start_bidding(spark, registry_path=odd_dir, policy=policy, **paths),
    )
    decisions = (
        read_table(spark, paths["output_path"]).select("ts", "payload_id").collect()
    )
    counters_path = str(tmp_path / "counters")
    recent_path = str(tmp_path / "newest")
    for start, sink in [
        (start_bid_counters, counters_path),
        (start_newest_decisions, recent_path),
    ]:
        start(
            spark, paths["output_path"], sink, f"{sink}_checkpoint"
        ).awaitTermination()
    totals = (
        get_bid_counters_table(spark, counters_path).read().filter("category IS NULL")
    )
    assert totals.collect() == [(None, len(decisions), 0, 0.0)]
    recent_df = (
        get_recent_decisions_table(spark, recent_path)
        .read()
        .orderBy("position")
        .select("ts", "auction_id")
    )
    assert recent_df.collect() == sorted(decisions, reverse=True)[:15]


def test_hourly_ctr_includes_late_rows_and_ignores_late_duplicates(spark, frame, paths):
    ddl = "impression_id long, event_timestamp timestamp_ntz, segment string, is_clicked long"
    first = (1, MONDAY, None, 1)
    much_later = (2, MONDAY + 400 * DAY, "general", None)
    for batch in ([first], [much_later], [first, (3, MONDAY, None, 0)]):
        deliver(
            frame(ddl, batch),
            paths["source_path"],
            lambda: start_hourly_ctr(spark, **paths),
        )
    assert get_hourly_ctr_table(spark, paths["output_path"]).read().orderBy(
        "hour_start"
    ).collect() == [
        (MONDAY, None, 2, 2, 1, 0.5),
        (MONDAY + 400 * DAY, "general", 1, 0, 0, None),
    ]


def test_running_stream_commits_one_batch_per_file(spark, odd_dir, paths):
    load(spark, odd_dir, "serving_log").repartition(3).write.parquet(
        paths["source_path"]
    )
    stream = start_bid_counters(
        spark, **paths, pace=Pace(every="0 seconds", max_files=1)
    )
    stream.processAllAvailable()
    stream.stop()
    table = get_bid_counters_table(spark, paths["output_path"])
    assert [table.has_batch(batch_id) for batch_id in range(4)] == [
        True,
        True,
        True,
        False,
    ]
    assert_matches_sql(table.read(), BID_COUNTERS, odd_dir)
