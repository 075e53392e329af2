"""User intent profiles computed from a request stream.

Each user's state is a request count per intent, maintained by a built-in streaming aggregation.
Unlike a per-key state function, this pre-aggregates hot keys before the shuffle and needs no Python
workers. Requests are applied on arrival, however late, and profiles never expire.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bidloom.operators.profiles import (
    COUNT_COLUMNS,
    update_profiles,
    count_intents,
    with_running_profile,
)
from bidloom.operators.requests import filter_valid_requests, tag_requests
from bidloom.session import cached
from bidloom.sources.keyed_table import KeyedTable
from bidloom.sources.schemas import BID_REQUESTS, LONG, PROFILES_SCHEMA, TIME, columns
from bidloom.sources.storage import join_path
from bidloom.sources.tables import append_once, read_table, write_once
from bidloom.streaming.runner import (
    Pace,
    consume_batch,
    read_stream,
    start,
    start_upserts,
)

PROFILE_HISTORY_SCHEMA = StructType([*columns(request_id=LONG), *PROFILES_SCHEMA])
CURRENT_PROFILES_SCHEMA = StructType(
    [*PROFILES_SCHEMA, *columns(requests=LONG, last_ts=TIME)]
)


def start_profile_enrichment(
    tagged_df: DataFrame,
    id_col: str,
    write_batch: Callable[[DataFrame, DataFrame, int], None],
    checkpoint_path: str,
    pace: Pace,
    is_valid: Column | None = None,
) -> StreamingQuery:
    """Start a stream that enriches each tagged request with the user's profile after that request.

    `write_batch` receives the enriched requests, the invalid requests (null `uid` or `intent`) and
    the batch ID. Pass `is_valid` to split them without referencing those two columns, since
    filtering on them makes Spark hash and classify every text again.

    Each batch contains the requests plus one row of updated totals per active user. A request's
    running counts are those totals minus the user's later requests in the batch.
    """
    is_request = F.col(id_col).isNotNull()
    if is_valid is None:
        is_valid = F.col("uid").isNotNull() & F.col("intent").isNotNull()

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            consume_batch(batch_df)
            valid_with_totals = batch_df.filter(is_valid | ~is_request)
            enriched_df = with_running_profile(
                valid_with_totals, id_col, None, has_totals=True
            )
            invalid_df = batch_df.filter(is_request & ~is_valid).select(
                *tagged_df.columns
            )
            write_batch(enriched_df, invalid_df, batch_id)

    totals = count_intents(tagged_df.filter(is_valid)).select(
        "uid", *COUNT_COLUMNS.values()
    )
    requests_with_totals = tagged_df.unionByName(totals, allowMissingColumns=True)
    return start(requests_with_totals, split_batch, checkpoint_path, pace, "update")


def start_profile_history(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append a snapshot of the user's profile to a table after each valid request."""

    def write_batch(
        enriched_df: DataFrame, _invalid_df: DataFrame, batch_id: int
    ) -> None:
        append_once(
            enriched_df.select(*PROFILE_HISTORY_SCHEMA.names), output_path, batch_id
        )

    requests = tag_requests(
        filter_valid_requests(read_stream(spark, source_path, BID_REQUESTS, pace))
    )
    return start_profile_enrichment(
        requests, "request_id", write_batch, checkpoint_path, pace, is_valid=F.lit(True)
    )


def get_current_profiles_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_profile_store`."""
    return KeyedTable(spark, path, CURRENT_PROFILES_SCHEMA, ["uid"])


def start_profile_store(
    spark: SparkSession,
    source_path: str,
    seed_path: str,
    output_path: str,
    checkpoint_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain a table of current profiles, seeded from `seed_path`.

    Seed profiles are loaded into the streaming state in the first batch, so the cost of later
    batches depends only on their requests. Profiles are computed from seed scores and cumulative
    counts rather than per-batch increments, so a replayed batch is never double-counted.
    """
    snapshot_path = join_path(checkpoint_path, "saved_profiles")
    write_once(read_table(spark, seed_path, PROFILES_SCHEMA), snapshot_path)
    seed_profiles = read_stream(spark, snapshot_path, PROFILES_SCHEMA, Pace())
    requests = tag_requests(
        filter_valid_requests(read_stream(spark, source_path, BID_REQUESTS, pace))
    )
    store = get_current_profiles_table(spark, output_path)
    return start_upserts(
        update_profiles(requests, seed_profiles), store, checkpoint_path, pace
    )
