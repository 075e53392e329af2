"""Batch jobs that validate bid request logs and compute bid decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.impressions import MODEL_FEATURES
from bidloom.functions.payloads import ERROR
from bidloom.jobs.defaults import DECISIONS_PATH, REGISTRY_PATH, get_quarantine_path
from bidloom.jobs.stores import read_profiles
from bidloom.models.registry import CLICK_EXPERIMENT, Registry
from bidloom.operators.bidding import BidPolicy, score_bids
from bidloom.operators.requests import (
    ORIGINAL,
    filter_valid_requests,
    check_requests,
    parse_bid_requests,
    filter_rejected_requests,
    tag_checked_requests,
)
from bidloom.session import run_concurrently
from bidloom.sources.schemas import BID_PAYLOADS, BID_REQUESTS
from bidloom.sources.storage import stage_as_parquet
from bidloom.sources.tables import read_table, write_table


def run_validation(
    spark: SparkSession,
    payloads_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split raw payloads into a request table and a quarantine table, and return both.

    `payload_id` becomes `request_id`, so the bidding job can read the request table directly.
    Rejected bodies are stored unchanged, along with their `error`.
    """
    quarantine_path = quarantine_path or get_quarantine_path(output_path)
    parsed = parse_bid_requests(read_table(spark, payloads_path, BID_PAYLOADS))
    staged = stage_as_parquet(
        parsed.withColumn("body", F.when(F.col(ERROR).isNotNull(), F.col("body")))
    )
    valid = (
        filter_valid_requests(staged)
        .withColumnRenamed("payload_id", "request_id")
        .to(BID_REQUESTS)
    )
    invalid = filter_rejected_requests(staged).select(*BID_PAYLOADS.names, ERROR)
    requests, quarantine = run_concurrently(
        spark,
        lambda: write_table(
            valid, output_path, protect=[payloads_path, quarantine_path]
        ),
        lambda: write_table(
            invalid, quarantine_path, protect=[payloads_path, output_path]
        ),
    )
    return requests, quarantine


def run_bidding(
    spark: SparkSession,
    requests_path: str,
    registry_path: str = REGISTRY_PATH,
    output_path: str = DECISIONS_PATH,
    quarantine_path: str | None = None,
    experiment: str = CLICK_EXPERIMENT,
    policy: BidPolicy = BidPolicy(),
    profiles_path: str | None = None,
) -> DataFrame:
    """Score a full request log with the latest finished model and overwrite the bid decisions.

    Nothing is written if no model is available. Invalid requests are quarantined and don't affect
    profiles. Initial scores come from the profile table or store at `profiles_path`, if given,
    which is not modified.
    """
    quarantine_path = quarantine_path or get_quarantine_path(output_path)
    registry = Registry(spark, registry_path)
    model = registry.newest_model(experiment)
    model.check_inputs(MODEL_FEATURES)
    requests = read_table(spark, requests_path, BID_REQUESTS)
    saved_profiles = read_profiles(spark, profiles_path) if profiles_path else None
    tagged = stage_as_parquet(tag_checked_requests(check_requests(requests)))
    valid = tagged.filter("uid IS NOT NULL AND intent IS NOT NULL").drop(ORIGINAL)
    invalid = tagged.filter(F.col(ORIGINAL).isNotNull()).select(f"{ORIGINAL}.*")
    input_paths = [
        path for path in (requests_path, profiles_path, *registry.table_paths) if path
    ]

    def write_decisions() -> DataFrame:
        decisions = score_bids(valid, model.proba(), policy, saved_profiles)
        return write_table(
            decisions, output_path, protect=[*input_paths, quarantine_path]
        )

    def write_quarantine() -> DataFrame:
        return write_table(
            invalid, quarantine_path, protect=[*input_paths, output_path]
        )

    return run_concurrently(spark, write_decisions, write_quarantine)[0]
