"""Schema definitions for the standard tables. All timestamps are in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from bidloom.functions.impressions import BINARY_FEATURES, NUMERIC_FEATURES
from bidloom.functions.intent import CATEGORIES

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE, TIME = DateType(), TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_AD_CONTEXT = {
    "segment": TEXT,
    "device_type": TEXT,
    "site_category": TEXT,
    "hour_of_day": LONG,
    "ad_spend_cpm": DOUBLE,
    "historical_user_ctr": DOUBLE,
    "is_clicked": LONG,
}
_INPUTS_AND_LABEL = {
    **dict.fromkeys(NUMERIC_FEATURES, DOUBLE),
    **dict.fromkeys(BINARY_FEATURES, INT),
    "is_clicked": INT,
}

# Ad impressions, delivered at least once: rows with the same impression_id are duplicates.
IMPRESSIONS = columns(
    impression_id=LONG,
    user_id=LONG,
    event_timestamp=TIME,
    logged_at=TIME,
    **_AD_CONTEXT
)
# Legacy schema with no row ID or timestamp.
RAW_IMPRESSIONS = columns(user_id=LONG, **_AD_CONTEXT)
# Features for raw impressions, with event_timestamp set to the load time.
FEATURES = columns(user_id=LONG, event_timestamp=TimestampType(), **_INPUTS_AND_LABEL)
# Features for impressions that have their own ID and event timestamp.
EVENT_FEATURES = columns(
    impression_id=LONG,
    day=DATE,
    user_id=LONG,
    event_timestamp=TIME,
    **_INPUTS_AND_LABEL
)
FEATURE_LOOKUPS = columns(lookup_id=LONG, user_id=LONG, ts=TIME)
ONLINE_FEATURES = columns(
    user_id=LONG,
    event_timestamp=TIME,
    ad_spend_cpm=FLOAT,
    is_peak_hour=LONG,
    is_mobile=LONG,
)

BID_PAYLOADS = columns(payload_id=LONG, ts=TIME, body=TEXT, floor_price=DOUBLE)
BID_REQUESTS = columns(
    request_id=LONG, ts=TIME, email=TEXT, query=TEXT, floor_price=DOUBLE
)
PROFILES_SCHEMA = columns(uid=TEXT, **dict.fromkeys(CATEGORIES, DOUBLE))
SERVING_LOG_SCHEMA = columns(
    auction_id=LONG,
    ts=TIME,
    uid=TEXT,
    run_id=TEXT,
    category=TEXT,
    proba=DOUBLE,
    floor_price=DOUBLE,
    is_clicked=LONG,
)

RUN_METRICS_SCHEMA = columns(
    accuracy=DOUBLE, roc_auc=DOUBLE, f1_score=DOUBLE, precision=DOUBLE, log_loss=DOUBLE
)
# `params` and `metrics.log_loss` are null for runs recorded without them.
TRAINING_RUNS_SCHEMA = columns(
    run_id=TEXT,
    experiment=TEXT,
    run_name=TEXT,
    status=TEXT,
    start_time=TIME,
    end_time=TIME,
    metrics=RUN_METRICS_SCHEMA,
    signature=ArrayType(TEXT),
    input_example=TEXT,
    params=MapType(TEXT, TEXT),
)
TREE_NODE_SCHEMA = columns(
    feature=TEXT, threshold=DOUBLE, below=INT, above=INT, missing=INT, leaf=DOUBLE
)
MODEL_TREES_SCHEMA = columns(
    tree_id=LONG, run_id=TEXT, tree_no=INT, nodes=ArrayType(TREE_NODE_SCHEMA)
)

TABLE_SCHEMAS = {
    "impressions": IMPRESSIONS,
    "impression_archive": RAW_IMPRESSIONS,
    "feature_lookups": FEATURE_LOOKUPS,
    "online_features": ONLINE_FEATURES,
    "bid_payloads": BID_PAYLOADS,
    "bid_requests": BID_REQUESTS,
    "stored_profiles": PROFILES_SCHEMA,
    "serving_log": SERVING_LOG_SCHEMA,
    "training_runs": TRAINING_RUNS_SCHEMA,
    "model_trees": MODEL_TREES_SCHEMA,
}
