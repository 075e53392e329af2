"""Jobs that serve feature views and keep the intent profile store up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.operators.feature_views import (
    USER_AD_CONTEXT,
    FeatureView,
    apply_feature_view,
    select_rows_to_upsert,
    get_latest_per_entity,
    point_in_time_join,
)
from bidloom.operators.features import with_flags
from bidloom.operators.profiles import update_profiles
from bidloom.operators.requests import filter_valid_requests, tag_requests
from bidloom.sources.keyed_table import KeyedTable
from bidloom.sources.schemas import BID_REQUESTS, PROFILES_SCHEMA, TEXT, columns
from bidloom.sources.tables import compute_fingerprint, read_table, write_table

# Each stored profile also records the last request batch that modified it and the action taken.
PROFILE_STORE_SCHEMA = StructType([*PROFILES_SCHEMA, *columns(batch=TEXT, action=TEXT)])


def online_store(
    spark: SparkSession, path: str, view: FeatureView = USER_AD_CONTEXT
) -> KeyedTable:
    """Return the keyed table that holds the latest feature view row for each entity."""
    return KeyedTable(spark, path, view.schema, [view.entity])


def profile_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that holds each user's intent profile."""
    return KeyedTable(spark, path, PROFILE_STORE_SCHEMA, ["uid"])


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles from the store at `path`, falling back to reading it as a plain table."""
    store = profile_store(spark, path)
    return store.read() if store.exists() else read_table(spark, path, PROFILES_SCHEMA)


def run_materialization(
    spark: SparkSession,
    source_path: str,
    store_path: str,
    seed_path: str | None = None,
    view: FeatureView = USER_AD_CONTEXT,
) -> DataFrame:
    """Upsert each entity's latest source row into the online store, unless the stored row is newer.

    A new store is seeded from the table at `seed_path`, if given. The job is idempotent.
    """
    source_df = read_table(spark, source_path)
    latest_df = get_latest_per_entity(
        apply_feature_view(with_flags(source_df), view), view
    )
    store = online_store(spark, store_path, view)
    if seed_path:
        store.seed(read_table(spark, seed_path))
    store.upsert(select_rows_to_upsert(latest_df, store.read(), view))
    return store.read()


def run_feature_lookup(
    spark: SparkSession,
    lookups_path: str,
    source_path: str,
    output_path: str,
    time: str = "ts",
    view: FeatureView = USER_AD_CONTEXT,
) -> DataFrame:
    """Join each lookup to its entity's point-in-time feature values and write the result."""
    features_df = apply_feature_view(with_flags(read_table(spark, source_path)), view)
    joined_df = point_in_time_join(
        read_table(spark, lookups_path), features_df, view, time
    )
    return write_table(joined_df, output_path, protect=[lookups_path, source_path])


def run_profile_upsert(
    spark: SparkSession,
    requests_path: str,
    store_path: str,
    seed_path: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Apply a batch of requests to the profile store exactly once.

    A new store is seeded from the profiles at `seed_path`, if given. `batch` identifies the batch
    and defaults to a fingerprint of its request IDs and timestamps. Returns all stored profiles
    with an `action` column showing whether this batch `inserted`, `updated` or `kept` each one.
    """
    requests_df = read_table(spark, requests_path, BID_REQUESTS)
    batch = batch or compute_fingerprint(requests_df.select("request_id", "ts"))
    store = profile_store(spark, store_path)
    if seed_path:
        store.seed(read_table(spark, seed_path, PROFILES_SCHEMA))

    profiles_df = update_profiles(
        tag_requests(filter_valid_requests(requests_df)), store.read()
    )
    action = F.when(F.col("known"), "updated").otherwise("inserted")
    changes_df = profiles_df.filter("requests > 0").withColumns(
        {"batch": F.lit(batch), "action": action}
    )
    store.upsert(changes_df, batch)
    batch_action = F.when(F.col("batch") == batch, F.col("action")).otherwise("kept")
    return store.read().select(*PROFILES_SCHEMA.names, batch_action.alias("action"))
