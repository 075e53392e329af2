"""Tests for feature views at their TTL boundaries."""

from dataclasses import replace
from datetime import timedelta

import pytest

from bidloom.operators.feature_views import (
    FeatureView,
    apply_feature_view,
    get_features_as_of,
    select_rows_to_upsert,
    point_in_time_join,
    with_prior_features,
)
from bidloom.sources.schemas import FLOAT, TEXT
from tests.tables import DAY, MICROSECOND, MONDAY, NAN

VIEW = FeatureView(
    "shops", "shop", "seen", "id", {"price": FLOAT}, DAY, entity_type=TEXT
)
SOURCE_SCHEMA = "shop string, seen timestamp_ntz, id long, price double"
ROWS = [
    ("now", MONDAY, 1, 1.0),
    ("day_old", MONDAY - DAY, 2, 2.0),
    ("expired", MONDAY - DAY - MICROSECOND, 3, 3.0),
    ("future", MONDAY + MICROSECOND, 4, 4.0),
    ("tied", MONDAY - MICROSECOND, 9, 5.0),
    ("tied", MONDAY, 6, NAN),
    ("tied", MONDAY, 5, 6.0),
    (None, MONDAY, 7, 7.0),
]


@pytest.fixture
def rows(frame):
    return apply_feature_view(frame(SOURCE_SCHEMA, ROWS), VIEW)


@pytest.fixture
def lookups(frame):
    return frame("shop string, ts timestamp_ntz", {(shop, MONDAY) for shop, *_ in ROWS})


def test_rejects_source_missing_a_declared_column(frame):
    with pytest.raises(ValueError, match="price"):
        apply_feature_view(frame(SOURCE_SCHEMA, ROWS).drop("price"), VIEW)


def test_point_in_time_join_returns_latest_unexpired_row_including_nulls(rows, lookups):
    actual = {
        r.shop: (r.id, r.price)
        for r in point_in_time_join(lookups, rows, VIEW).collect()
    }
    unmatched = dict.fromkeys(["expired", "future", None], (None, None))
    assert actual == {
        "now": (1, 1.0),
        "day_old": (2, 2.0),
        "tied": (6, None),
        **unmatched,
    }


def test_point_in_time_join_uses_feature_view_ttl(rows, lookups):
    joined_df = point_in_time_join(lookups, rows, replace(VIEW, ttl=timedelta(days=2)))
    assert joined_df.filter("shop = 'expired'").first().id == 3


def test_snapshot_excludes_expired_and_future_rows(rows):
    assert sorted(
        row.id for row in get_features_as_of(rows, VIEW, MONDAY).collect()
    ) == [1, 2, 6]


def test_prior_features_exclude_rows_with_same_timestamp(rows):
    prior_ids = dict(
        with_prior_features(rows, VIEW).select("id", "earlier.id").collect()
    )
    assert prior_ids == {**dict.fromkeys([1, 2, 3, 4, 7, 9]), 5: 9, 6: 9}


def test_upserts_unless_stored_row_is_newer_or_same_version(frame):
    shops = ["absent", "newer", "same", "unknown_origin"]
    candidates_df = frame(SOURCE_SCHEMA, [(shop, MONDAY, 5, 1.0) for shop in shops])
    stored = [
        ("newer", MONDAY + DAY, 1),
        ("same", MONDAY, 5),
        ("unknown_origin", MONDAY, None),
    ]
    upserts_df = select_rows_to_upsert(
        candidates_df, frame(SOURCE_SCHEMA, [(*row, 0.0) for row in stored]), VIEW
    )
    assert sorted(row.shop for row in upserts_df.collect()) == [
        "absent",
        "unknown_origin",
    ]
