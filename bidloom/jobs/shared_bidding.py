"""Bidding backed by a persistent profile store that both batch and streaming jobs update."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.functions.impressions import MODEL_FEATURES
from bidloom.functions.intent import CATEGORIES
from bidloom.functions.payloads import ERROR
from bidloom.jobs.defaults import DECISIONS_PATH, REGISTRY_PATH, get_quarantine_path
from bidloom.jobs.stores import profile_store
from bidloom.models.registry import CLICK_EXPERIMENT, Registry
from bidloom.operators.bidding import (
    BidPolicy,
    with_bid_response,
    with_serving_features,
)
from bidloom.operators.profiles import to_start_scores, with_running_profile
from bidloom.operators.requests import ORIGINAL, check_requests, tag_checked_requests
from bidloom.operators.skew import broadcast_if_small
from bidloom.session import cached
from bidloom.sources.schemas import (
    BID_REQUESTS,
    BOOLEAN,
    DOUBLE,
    LONG,
    PROFILES_SCHEMA,
    TEXT,
    TIME,
    columns,
)
from bidloom.sources.storage import (
    checkpoint_dataframe,
    join_path,
    create_marker,
    list_dir,
)
from bidloom.sources.tables import append_once, batch_path, read_or_empty, read_table

_ARRIVAL_SCHEMA = columns(source=TEXT, arrival_id=LONG, ts=TIME)
_RESPONSE_SCHEMA = columns(
    category=TEXT, proba=DOUBLE, bid=BOOLEAN, price=DOUBLE, adm=TEXT, run_id=TEXT
)
SHARED_DECISIONS_SCHEMA = StructType(
    [*_ARRIVAL_SCHEMA, *PROFILES_SCHEMA, *_RESPONSE_SCHEMA]
)
# Rejected requests populate `email` and `query`; rejected payloads populate `body`.
SHARED_REJECTS_SCHEMA = StructType(
    [
        *_ARRIVAL_SCHEMA,
        *columns(
            floor_price=DOUBLE, email=TEXT, query=TEXT, body=TEXT, **{ERROR: TEXT}
        ),
    ]
)


def _add_arrival_metadata(
    checked: DataFrame, arrival_id: str, source: str
) -> DataFrame:
    renamed = checked.withColumnRenamed(arrival_id, "arrival_id")
    return tag_checked_requests(renamed.withColumn("source", F.lit(source)))


class SharedBidder:
    """Processes named batches of bid requests sequentially, with exactly-once semantics.

    A batch's decisions are written first and include the updated scores, which are then upserted
    into the store. A retried batch therefore either sees the same store state or is already
    committed. Nothing is written without a servable model. A new store is seeded from the profiles
    at `seed_path`.
    """

    def __init__(
        self,
        registry: Registry,
        store_path: str,
        output_path: str,
        seed_path: str | None,
        experiment: str,
        policy: BidPolicy,
    ):
        self.model = registry.newest_model(experiment)
        self.model.check_inputs(MODEL_FEATURES)
        self.spark = registry.spark
        self.output_path = output_path
        self.policy = policy
        self.store = profile_store(self.spark, store_path)
        if seed_path:
            self.store.seed(read_table(self.spark, seed_path, PROFILES_SCHEMA))

    def decisions(self, batch: str | None = None) -> DataFrame:
        """Read the decisions for one batch, or for all batches if `batch` is None."""
        path = (
            self.output_path if batch is None else batch_path(self.output_path, batch)
        )
        return read_or_empty(self.spark, path, SHARED_DECISIONS_SCHEMA)

    def decide(
        self, checked: DataFrame, arrival_id: str, source: str, batch: str
    ) -> None:
        """Process checked or parsed requests in id order, unless the batch is already committed."""
        self.decide_tagged(_add_arrival_metadata(checked, arrival_id, source), batch)

    def decide_tagged(self, tagged: DataFrame, batch: str) -> None:
        """Like `decide`, for tagged rows (possibly cached) that have `source` and `arrival_id`."""
        if self.store.has_batch(batch):
            return
        with cached(tagged):
            rejects = tagged.filter(F.col(ORIGINAL).isNotNull()).select(f"{ORIGINAL}.*")
            append_once(
                rejects.to(SHARED_REJECTS_SCHEMA),
                get_quarantine_path(self.output_path),
                batch,
            )
            append_once(
                self._decided(tagged.filter(F.col(ORIGINAL).isNull())),
                self.output_path,
                batch,
            )
        # Scores never decrease, so a user's maximum scores are also their latest.
        max_scores = [F.max(category).alias(category) for category in CATEGORIES]
        latest_scores = self.decisions(batch).groupBy("uid").agg(*max_scores)
        self.store.upsert(latest_scores.withColumn("batch", F.lit(batch)), batch)

    def _decided(self, requests: DataFrame) -> DataFrame:
        users = broadcast_if_small(requests.select("uid").distinct(), requests.count())
        # Checkpoint to avoid repeating the join: start scores are read twice if a uid is a hot key.
        start_scores = checkpoint_dataframe(
            to_start_scores(self.store.read().join(users, "uid", "left_semi"))
        )
        features = with_serving_features(
            with_running_profile(requests, "arrival_id", None, start_scores)
        )
        prediction_cols = {
            "proba": self.model.proba(),
            "run_id": F.lit(self.model.run_id),
        }
        return with_bid_response(features.withColumns(prediction_cols), self.policy).to(
            SHARED_DECISIONS_SCHEMA
        )


def run_shared_bidding(
    spark: SparkSession,
    requests_path: str,
    store_path: str,
    registry_path: str = REGISTRY_PATH,
    output_path: str = DECISIONS_PATH,
    seed_path: str | None = None,
    until_id: int | None = None,
    experiment: str = CLICK_EXPERIMENT,
    policy: BidPolicy = BidPolicy(),
) -> DataFrame:
    """Compute bid decisions for requests received since the last run and update the profile store.

    Each run processes ids above the previous run's high-water mark, up to `until_id` if given. The
    new mark is recorded in the store before processing, so an interrupted run is completed first,
    with the same requests, even if the log has grown. New decisions are appended, and the full
    decisions table is returned.
    """
    requests = read_table(spark, requests_path, BID_REQUESTS)
    request_id = F.col("request_id")
    registry = Registry(spark, registry_path)
    bidder = SharedBidder(
        registry, store_path, output_path, seed_path, experiment, policy
    )

    def filter_id_range(after: int | None, until: int | None) -> DataFrame:
        new_requests = requests.filter(
            request_id.isNotNull() if after is None else request_id > after
        )
        return (
            new_requests if until is None else new_requests.filter(request_id <= until)
        )

    def get_tagged_requests(after: int | None, until: int | None) -> DataFrame:
        return _add_arrival_metadata(
            check_requests(filter_id_range(after, until)), "request_id", "batch"
        )

    runs_path = join_path(store_path, "_runs")
    format_batch_name = "requests-until-{}".format
    high_water_marks = [None, *sorted(map(int, list_dir(spark, runs_path)))]
    for after, until in pairwise(high_water_marks[-2:]):
        if (
            not bidder.store.has_batch(format_batch_name(until))
            and filter_id_range(until - 1, until).isEmpty()
        ):
            raise ValueError(
                f"The run up to request {until} stopped, and needs its requests again"
            )
        bidder.decide_tagged(
            get_tagged_requests(after, until), format_batch_name(until)
        )
    with cached(get_tagged_requests(high_water_marks[-1], until_id)) as tagged:
        max_id = tagged.agg(F.max("arrival_id")).first()[0]
        if max_id is not None:
            create_marker(spark, join_path(runs_path, str(max_id)))
            bidder.decide_tagged(tagged, format_batch_name(max_id))
    return bidder.decisions()
