"""Streaming bidding service and monitoring of its bid decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bidloom.functions.impressions import MODEL_FEATURES
from bidloom.functions.payloads import ERROR
from bidloom.jobs.defaults import get_quarantine_path
from bidloom.jobs.shared_bidding import SharedBidder
from bidloom.models.registry import CLICK_EXPERIMENT, Registry
from bidloom.operators.bidding import (
    DECISION_COLUMNS,
    DECISION_IDS,
    DASHBOARD_ROW_LIMIT,
    BidPolicy,
    normalize_decisions,
    summarize_bids,
    get_recent_decisions,
    with_bid_response,
    with_serving_features,
)
from bidloom.operators.requests import (
    ORIGINAL,
    check_requests,
    parse_bid_requests,
    tag_checked_requests,
)
from bidloom.sources.keyed_table import KeyedTable
from bidloom.sources.schemas import (
    BID_PAYLOADS,
    BID_REQUESTS,
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    SERVING_LOG_SCHEMA,
    TEXT,
    TIME,
    columns,
)
from bidloom.sources.tables import append_once, from_records
from bidloom.streaming.profiles import start_profile_enrichment
from bidloom.streaming.runner import Pace, read_stream, start, start_upserts

BID_COUNTERS_SCHEMA = columns(category=TEXT, total=LONG, bids=LONG, win_rate=DOUBLE)
RECENT_DECISIONS_SCHEMA = columns(
    position=INT,
    auction_id=LONG,
    ts=TIME,
    uid=TEXT,
    category=TEXT,
    proba=DOUBLE,
    bid=BOOLEAN,
)


def start_bidding(
    spark: SparkSession,
    source_path: str,
    registry_path: str,
    output_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
    raw_bodies: bool = True,
    experiment: str = CLICK_EXPERIMENT,
    policy: BidPolicy = BidPolicy(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Validate and score incoming requests, appending the bid decisions to a table.

    The source contains raw payloads if `raw_bodies` is set, and parsed requests otherwise. The
    latest completed model is loaded at startup, and each decision records its `run_id`. Startup
    fails if there is no servable model. Profiles persist across restarts. Rejected rows are
    quarantined unchanged and do not update profiles.
    """
    quarantine_path = quarantine_path or get_quarantine_path(output_path)
    model = Registry(spark, registry_path).newest_model(experiment)
    model.check_inputs(MODEL_FEATURES)
    scoring_cols = {"proba": model.proba(), "run_id": F.lit(model.run_id)}
    schema, validate = (
        (BID_PAYLOADS, parse_bid_requests)
        if raw_bodies
        else (BID_REQUESTS, check_requests)
    )
    id_col = schema.names[0]

    def write_batch(
        enriched_df: DataFrame, invalid_df: DataFrame, batch_id: int
    ) -> None:
        rejected_df = invalid_df.select(f"{ORIGINAL}.*").select(*schema.names, ERROR)
        append_once(rejected_df, quarantine_path, batch_id)
        decisions = with_bid_response(
            with_serving_features(enriched_df).withColumns(scoring_cols), policy
        )
        append_once(
            decisions.select(id_col, *DECISION_COLUMNS, "run_id"), output_path, batch_id
        )

    tagged_df = tag_checked_requests(
        validate(read_stream(spark, source_path, schema, pace))
    )
    is_valid = F.col(ORIGINAL).isNull()
    return start_profile_enrichment(
        tagged_df, id_col, write_batch, checkpoint_path, pace, is_valid
    )


def start_shared_bidding(
    spark: SparkSession,
    source_path: str,
    store_path: str,
    registry_path: str,
    output_path: str,
    checkpoint_path: str,
    seed_path: str | None = None,
    experiment: str = CLICK_EXPERIMENT,
    policy: BidPolicy = BidPolicy(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Make bid decisions on raw payloads, reading and updating the batch jobs' profile store.

    The store is the stream's only state, so profiles are preserved when switching between
    scheduled batch runs and streaming. Stop one before starting the other.
    """
    registry = Registry(spark, registry_path)
    bidder = SharedBidder(
        registry, store_path, output_path, seed_path, experiment, policy
    )

    def write_batch(payloads: DataFrame, batch_id: int) -> None:
        bidder.decide(
            parse_bid_requests(payloads), "payload_id", "stream", f"stream-{batch_id}"
        )

    return start(
        read_stream(spark, source_path, BID_PAYLOADS, pace),
        write_batch,
        checkpoint_path,
        pace,
    )


def _read_decisions(spark: SparkSession, source_path: str, pace: Pace) -> DataFrame:
    """Stream normalized decisions from a serving log or a bidding stream's output."""
    schema = StructType(
        [
            *SERVING_LOG_SCHEMA,
            *columns(**dict.fromkeys(DECISION_IDS, LONG), bid=BOOLEAN),
        ]
    )
    return normalize_decisions(read_stream(spark, source_path, schema, pace))


def get_bid_counters_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_bid_counters`."""
    return KeyedTable(spark, path, BID_COUNTERS_SCHEMA, ["category"])


def start_bid_counters(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert auction count, bid count and win rate per category; a null category is the total."""
    table = get_bid_counters_table(spark, output_path)
    table.seed(
        from_records(
            spark, [{"total": 0, "bids": 0, "win_rate": 0.0}], BID_COUNTERS_SCHEMA
        )
    )
    rollup_category = F.explode(F.array_distinct(F.array("category", F.lit(None))))
    decisions = _read_decisions(spark, source_path, pace).withColumn(
        "category", rollup_category
    )
    return start_upserts(
        summarize_bids(decisions, ["category"]), table, checkpoint_path, pace
    )


def get_recent_decisions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_newest_decisions`."""
    return KeyedTable(spark, path, RECENT_DECISIONS_SCHEMA, ["position"])


def start_newest_decisions(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    length: int = DASHBOARD_ROW_LIMIT,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Publish the latest decisions after each batch. The output table is the only state."""
    table = get_recent_decisions_table(spark, output_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read().drop("position")
        candidates = batch_df.select(*existing_df.columns).unionByName(existing_df)
        table.replace(get_recent_decisions(candidates, n=length), batch_id)

    return start(
        _read_decisions(spark, source_path, pace), write_batch, checkpoint_path, pace
    )
