"""Builders for small test tables. All email addresses and text values are synthetic."""

import hashlib
import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bidloom.functions.impressions import MODEL_FEATURES
from bidloom.functions.intent import CATEGORIES
from bidloom.sources.schemas import TABLE_SCHEMAS
from bidloom.sources.tables import table_path

NAN, INF = math.nan, math.inf
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)
MONDAY = datetime(2025, 11, 24)

THRESHOLDS = [0, 0.1, 0.5, 1, 2.5]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, -1.0, 1e-300, 250.0]
EDGE_CASE_STRINGS = [None, "", " ", " mobile", "Shopping", "ELECTRONICS", "ニュース"]
EDGE_CASE_LABELS = [None, 2, -1, 2**40]
# DST transitions in New York make the third timestamp nonexistent and the fourth ambiguous.
EDGE_CASE_TIMESTAMPS = [
    MONDAY - DAY,
    MONDAY - DAY - MICROSECOND,
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2400, 1, 1, 17),
    MONDAY + MICROSECOND,
]
LONG_QUERY = "x" * 20_000 + "laptop"
KEYWORD_QUERIES = ["HEADPHONES", "car phone", "scarf scarf", "tesla\ntires", LONG_QUERY]
NON_KEYWORD_QUERIES = ["weather", "", "ｐｈｏｎｅ", "cárdigan", "lap top"]
# Deliberately malformed or edge-case request bodies.
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    '"text"',
    "{}",
    "{'email': 'a', 'query': 'b'}",
    '[{"email": "a", "query": "b"}]',
    '{"email": "a", "query": "b",}',
    '{"email": "a", "query": "b"} x',
    '{"email": "a", "query": "b"}{}',
    '{"email": "a", "query": "b", "extra": NaN}',
    '{"email": "a", "query": 7}',
    '{"email": "a", "email": null, "query": "b"}',
    '{"email": 1, "email": "", "query": "7"}',
    '{"query": {"email": "a"}, "Email": "a"}',
    ' {"\\u0065mail": "a\\"", "query": "car", "more": [{"query": 1}]}\n',
]


def email_to_uid(email: str) -> str:
    """Return the user ID (SHA-256 hex digest) for an email address."""
    return hashlib.sha256(email.encode()).hexdigest()


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the named standard tables to `data_dir` as Parquet. Missing fields become null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        table = pa.Table.from_pylist(
            list(records), to_arrow_schema(TABLE_SCHEMAS[name])
        )
        # Parquet statistics ignore NaN, so predicate pushdown could skip rows containing it.
        pq.write_table(table, table_path(str(data_dir), name), write_statistics=False)
    return str(data_dir)


def random_tree(
    rng: random.Random, features: Iterable[str], max_depth: int
) -> list[dict]:
    """Generate a random tree whose split thresholds coincide with values in the test data.

    Missing values may be routed to a dedicated branch.
    """
    features, nodes = list(features), []

    def build_subtree(depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf": round(rng.uniform(-1.2, 0.3), 6)})
        if depth and rng.random() < 0.9:
            below = build_subtree(depth - 1)
            above = build_subtree(depth - 1)
            missing = (
                build_subtree(0) if rng.random() < 0.2 else rng.choice([below, above])
            )
            split = {
                "feature": rng.choice(features),
                "threshold": rng.choice(THRESHOLDS),
            }
            nodes[node_index] = {
                **split,
                "below": below,
                "above": above,
                "missing": missing,
            }
        return node_index

    build_subtree(max_depth)
    return nodes


class EdgeCaseRowGenerator(random.Random):
    """Generate random rows covering the edge cases allowed by key and nullability constraints.

    The data is skewed: about a third of the rows share one user, and a third share one timestamp.
    """

    def mostly(self, typical, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else typical

    def hot_or(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else other_value

    def ids(self, count: int) -> list[int]:
        return self.sample([*range(-count, count), *range(2**62, 2**62 + count)], count)

    def time(self) -> datetime:
        typical = MONDAY + timedelta(minutes=30 * self.randint(-150, 150))
        return self.hot_or(MONDAY, self.mostly(typical, EDGE_CASE_TIMESTAMPS))

    def user(self) -> int:
        return self.hot_or(7, 2**60 + self.randrange(40))

    def texts(self) -> dict:
        typical = self.hot_or(
            "guest@example.com", f"user{self.randrange(25)}@example.com"
        )
        return {
            "email": self.mostly(
                typical, [None, "", " guest@example.com", "GUÉST@example.com"]
            ),
            "query": self.mostly(
                self.choice(NON_KEYWORD_QUERIES), [None, *KEYWORD_QUERIES]
            ),
        }

    def label(self) -> int | None:
        return self.mostly(int(self.random() < 0.3), EDGE_CASE_LABELS)

    def price(self) -> float | None:
        return self.mostly(
            self.hot_or(2.5, round(self.uniform(1, 5), 2)), EDGE_CASE_NUMBERS
        )

    def ad(self) -> dict:
        ctr = self.hot_or(0.001, self.randrange(300) / 1000)
        return {
            "segment": self.mostly(self.choice(CATEGORIES), EDGE_CASE_STRINGS),
            "device_type": self.mostly(
                self.choice(["MOBILE", "mobile", "Desktop"]), EDGE_CASE_STRINGS
            ),
            "site_category": self.mostly(
                self.choice(["news", "shopping"]), EDGE_CASE_STRINGS
            ),
            "hour_of_day": self.mostly(self.randrange(24), [None, -1, 2**40]),
            "ad_spend_cpm": self.price(),
            "historical_user_ctr": self.mostly(ctr, EDGE_CASE_NUMBERS),
            "is_clicked": self.label(),
        }

    def impression(self, key: int) -> dict:
        timestamps = {"event_timestamp": self.time(), "logged_at": self.time()}
        user_id = self.mostly(self.user(), [None])
        return {"impression_id": key, "user_id": user_id, **timestamps, **self.ad()}

    def lookup(self, key: int) -> dict:
        return {
            "lookup_id": key,
            "user_id": self.mostly(self.user(), [None, 1]),
            "ts": self.time(),
        }

    def auction(self, **fields) -> dict:
        return {"ts": self.time(), "floor_price": self.price(), **fields}

    def payload(self, key: int) -> dict:
        return self.auction(
            payload_id=key, body=self.mostly(json.dumps(self.texts()), EDGE_CASE_BODIES)
        )

    def decision(self, key: int) -> dict:
        typical = self.hot_or(0.0625, self.randrange(2000) / 10_000)
        return self.auction(
            auction_id=key,
            uid=self.mostly(email_to_uid(str(self.user())), ["", "short"]),
            run_id=self.mostly(
                self.choice(["new", "old"]), ["", f"rare{self.randrange(30)}"]
            ),
            category=self.mostly(
                self.choice(["electronics", "general"]), ["", "50% off"]
            ),
            proba=self.mostly(typical, [*EDGE_CASE_NUMBERS, 0.05, 0.5, 0.75, 1.0]),
            is_clicked=self.label(),
        )

    def profile(self, email: str) -> dict:
        scores = [0.005, 0.20500000000000002, 0.20500000000000004, 0.3333, 0.995, 1.0]
        return {
            "uid": email_to_uid(email),
            **{name: self.choice(scores) for name in CATEGORIES},
        }


def make_edge_case_tables(seed: int = 1, num_rows: int = 600) -> dict[str, list[dict]]:
    """Build all standard tables with `EdgeCaseRowGenerator`.

    About a third of the impressions are duplicates of a single row.
    """
    rng = EdgeCaseRowGenerator(seed)
    impressions = [rng.impression(key) for key in rng.ids(num_rows)]
    archive = [{"user_id": rng.user(), **rng.ad()} for _ in range(num_rows)]
    known_emails = [
        "guest@example.com",
        *(f"user{n}@example.com" for n in range(10, 35)),
    ]
    return {
        "impressions": impressions
        + impressions[:20]
        + impressions[:1] * (num_rows // 2),
        "impression_archive": archive + archive[:1] * (num_rows // 2),
        "feature_lookups": [rng.lookup(key) for key in rng.ids(num_rows)],
        "online_features": [
            {
                "user_id": key,
                "event_timestamp": rng.time() + 2 * DAY,
                "ad_spend_cpm": rng.price(),
            }
            for key in range(2**60 + 20, 2**60 + 60)
        ],
        "bid_requests": [
            rng.auction(request_id=key, **rng.texts()) for key in rng.ids(num_rows)
        ],
        "bid_payloads": [rng.payload(key) for key in rng.ids(num_rows)],
        "stored_profiles": [rng.profile(email) for email in known_emails],
        "serving_log": [rng.decision(key) for key in rng.ids(num_rows)],
        **make_edge_case_registry(rng),
    }


def make_edge_case_registry(rng: random.Random) -> dict[str, list[dict]]:
    """Build model registry tables where `new` is the served run and `old` is its predecessor.

    The tables also include newer runs that are not eligible for serving.
    """
    five_features = [
        "ad_spend_cpm",
        "hour_of_day",
        "is_peak_hour",
        "is_mobile",
        "is_shopping_site",
    ]
    runs = [
        ("failed", "click_model", "FAILED", MONDAY + DAY, MODEL_FEATURES, None),
        (
            "other",
            "Click_Model",
            "FINISHED",
            MONDAY + DAY,
            five_features,
            {"roc_auc": NAN},
        ),
        ("new", "click_model", "FINISHED", MONDAY, MODEL_FEATURES, {"roc_auc": 0.7}),
        (
            "old",
            "click_model",
            "FINISHED",
            MONDAY,
            MODEL_FEATURES[::-1],
            {"accuracy": 0.9},
        ),
        ("lost", "click_model", "FINISHED", MONDAY - DAY, None, None),
        ("unfinished", "", "finished", datetime(2400, 1, 1), None, None),
    ]
    fields = ("run_id", "experiment", "status", "start_time", "signature", "metrics")
    tree_specs = [
        (run[0], tree_no, run[4])
        for run in runs
        if run[4]
        for tree_no in (1, 2, 3, 5, 8, 9)
    ]
    return {
        "training_runs": [dict(zip(fields, run)) for run in runs],
        "model_trees": [
            {
                "tree_id": i,
                "run_id": run,
                "tree_no": tree_no,
                "nodes": random_tree(rng, features, 4),
            }
            for i, (run, tree_no, features) in enumerate(tree_specs)
        ],
    }
