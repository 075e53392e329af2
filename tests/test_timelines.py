"""Running aggregates and joins give exact results and balanced partitions under key skew."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bidloom.operators.skew import (
    broadcast_if_small,
    estimate_distribution,
    salted_left_join,
)
from bidloom.operators.timelines import Timelines, as_of_join
from tests.comparing import assert_same_rows, physical_plan
from tests.tables import MONDAY

TIMELINE_SCHEMA = "key string, at long, id long, n long"


def skewed_rows(seed, offset=0):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", None, f"cold{rng.randrange(60)}"]),
            offset + rng.choice([50, rng.randrange(100)]),
            row_id,
            rng.randrange(10),
        )
        for row_id in rng.sample(range(10_000), 500)
    ]


@pytest.fixture
def plain_shuffles(spark):
    """Return a session with 16 shuffle partitions and no AQE or auto-broadcast to mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def largest_partition_fraction(df):
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


@pytest.mark.parametrize("offset", [0, 2**62], ids=["small", "beyond_doubles"])
@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_sums_match_brute_force(frame, strictly_before, offset):
    rows = skewed_rows(1, offset)
    df = frame(TIMELINE_SCHEMA, rows)
    sums_df = Timelines.of(df, "key", "at", "id").running(
        df, {"n": F.sum}, strictly_before
    )

    def expected_sum(key, ts, row_id):
        bound = (ts, -1) if strictly_before else (ts, row_id)
        window_values = [n for k, t, i, n in rows if k == key and (t, i) <= bound]
        return sum(window_values) if window_values else None

    assert_same_rows(
        sums_df.collect(), [(*row[:3], expected_sum(*row[:3])) for row in rows]
    )


@pytest.mark.parametrize("crowd", [0, 300])
def test_running_sums_deduplicate_rows(frame, crowd):
    rows = skewed_rows(2)
    unique_df = frame(TIMELINE_SCHEMA, rows)
    duplicated_df = frame(TIMELINE_SCHEMA, rows + rows[::9] + rows[:1] * crowd)
    timelines = Timelines.of(duplicated_df, "key", "at", "id")
    assert timelines.has_crowd_of_copies == bool(crowd)
    assert_same_rows(
        timelines.running(duplicated_df, {"n": F.sum}, drop_copies=True).collect(),
        timelines.running(unique_df, {"n": F.sum}).collect(),
    )


def test_seed_row_propagates_to_every_slice_of_hot_key(frame):
    df = frame(TIMELINE_SCHEMA, [("hot", ts, ts, 1) for ts in range(400)])
    seeded_df = df.union(frame(TIMELINE_SCHEMA, [("hot", None, None, 1000)]))
    sums_df = (
        Timelines.of(df, "key", "at", "id").running(seeded_df, {"n": F.sum}).dropna()
    )
    assert sorted(row.n - row.at for row in sums_df.collect()) == [1001] * 400


def test_as_of_join_matches_brute_force_and_keeps_duplicate_lookups(frame):
    events = [
        (k, MONDAY + timedelta(microseconds=ts), i) for k, ts, i, _ in skewed_rows(3)
    ]
    lookups = [
        (k, MONDAY + timedelta(microseconds=ts)) for k, ts, _, _ in skewed_rows(4)
    ]
    joined_df = as_of_join(
        frame("key string, asked timestamp_ntz", lookups),
        frame("key string, seen timestamp_ntz, id long", events + events[:50]),
        "key",
        "asked",
        "seen",
    )

    def get_latest_event(key, as_of):
        return max(
            ((t, i) for k, t, i in events if key and k == key and t <= as_of),
            default=None,
        )

    assert_same_rows(
        joined_df.collect(), [(*row, get_latest_event(*row)) for row in lookups]
    )


@pytest.mark.parametrize(
    "position", ["id", "0L"], ids=["spread_in_time", "all_at_once"]
)
def test_running_sums_spread_hot_key_across_partitions(plain_shuffles, position):
    df = plain_shuffles.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"{position} AS at", "id", "1L AS n"
    )
    sums_df = Timelines.of(df, "key", "at", "id").running(df, {"n": F.sum})
    assert largest_partition_fraction(sums_df) < 0.12
    assert sums_df.agg(F.max("n")).first()[0] == 30_000


def test_salted_join_spreads_hot_key_and_matches_unsalted_join(plain_shuffles):
    df = plain_shuffles.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = plain_shuffles.range(30_000).selectExpr("id AS key", "id + 1 AS found")
    joined_df = salted_left_join(df, lookup_df, "key", "id")
    assert largest_partition_fraction(joined_df) < 0.15
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())


def test_uniformly_distributed_keys_are_not_hot(spark):
    df = spark.range(50_000).selectExpr("id % 1000 AS key")
    assert estimate_distribution(df, key="key").hot_keys == {}


def test_unique_keys_are_not_hot_at_high_task_count(spark, monkeypatch):
    monkeypatch.setattr("bidloom.operators.skew.task_count", lambda _spark: 16_000)
    assert estimate_distribution(spark.range(20_000), key="id").hot_keys == {}


def test_only_small_tables_are_broadcast(plain_shuffles):
    df = plain_shuffles.range(10)
    assert "Broadcast" in physical_plan(df.join(broadcast_if_small(df, 10), "id"))
    assert "Broadcast" not in physical_plan(
        df.join(broadcast_if_small(df, 10**9), "id")
    )
