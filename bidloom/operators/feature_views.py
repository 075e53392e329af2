"""Feature view definitions and point-in-time feature retrieval."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from bidloom.functions.numeric import ColumnLike, as_column, present
from bidloom.functions.times import (
    interval_literal,
    epoch_micros,
    timestamp_ntz_literal,
)
from bidloom.operators.features import conform_schema
from bidloom.operators.skew import salted_left_join
from bidloom.operators.timelines import Timelines, as_of_join
from bidloom.sources.schemas import DOUBLE, FLOAT, LONG, TIME, columns
from bidloom.sources.tables import require_columns


@dataclass(frozen=True)
class FeatureView:
    """Typed feature `fields` of an `entity`, valid from `time` for at most `ttl`.

    When an entity's rows share a timestamp, the one with the highest `row_id` is the latest.
    """

    name: str
    entity: str
    time: str
    row_id: str
    fields: Mapping[str, DataType]
    ttl: timedelta
    entity_type: DataType = LONG

    @property
    def schema(self) -> StructType:
        """The view's schema: entity key, timestamp and row ID, followed by the feature fields."""
        key_types = {self.entity: self.entity_type, self.time: TIME, self.row_id: LONG}
        return columns(**key_types, **self.fields)

    def version(self) -> Column:
        """Return a struct of all view columns except the entity key. Newer rows sort higher."""
        return F.struct(self.time, self.row_id, *self.fields)

    def is_live(self, feature_time: ColumnLike, as_of: ColumnLike) -> Column:
        """Return whether `feature_time` is at most `ttl` old at `as_of` (inclusive)."""
        return as_column(feature_time) >= as_column(as_of) - interval_literal(self.ttl)


USER_AD_CONTEXT = FeatureView(
    name="user_ad_context",
    entity="user_id",
    time="event_timestamp",
    row_id="impression_id",
    fields={"ad_spend_cpm": FLOAT, "is_peak_hour": LONG, "is_mobile": LONG},
    ttl=timedelta(days=1),
)


def apply_feature_view(
    source_df: DataFrame, view: FeatureView, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the view's columns and `extra_cols`, casting types and replacing NaN features with null.

    If the source has no row ID column, IDs are null and the higher field values break timestamp ties.
    """
    if view.row_id not in source_df.columns:
        source_df = source_df.withColumn(view.row_id, F.lit(None))
    require_columns(source_df, view.schema.names, f"The source of the view {view.name}")
    typed_df = conform_schema(
        source_df,
        StructType([*view.schema, *(source_df.schema[c] for c in extra_cols)]),
    )
    float_cols = [
        name for name, dtype in view.fields.items() if dtype in (FLOAT, DOUBLE)
    ]
    return typed_df.withColumns({name: present(name) for name in float_cols})


def get_latest_per_entity(df: DataFrame, view: FeatureView) -> DataFrame:
    """Return the latest row for each entity, with all fields taken from that row.

    Using an aggregate reduces hot keys on the map side and also supports streaming.
    """
    return (
        df.filter(F.col(view.entity).isNotNull())
        .groupBy(view.entity)
        .agg(F.max(view.version()).alias("newest"))
        .select(view.entity, "newest.*")
    )


def get_features_as_of(df: DataFrame, view: FeatureView, as_of: datetime) -> DataFrame:
    """Return the latest unexpired row for each entity at `as_of`."""
    as_of_time = timestamp_ntz_literal(as_of)
    valid_df = df.filter(
        (F.col(view.time) <= as_of_time) & view.is_live(view.time, as_of_time)
    )
    return get_latest_per_entity(valid_df, view)


def point_in_time_join(
    lookups_df: DataFrame,
    features_df: DataFrame,
    view: FeatureView,
    time_col: str = "ts",
) -> DataFrame:
    """Join each lookup to the features valid for its entity at `time_col`, or nulls if none are.

    Only feature rows that were valid at some point in the lookups' time range are read.
    """
    lookup_time = F.col(time_col).cast(TIME)
    min_time, max_time = lookups_df.agg(
        F.min(lookup_time).cast("string"), F.max(lookup_time).cast("string")
    ).first()
    min_time = F.lit(min_time).cast(TIME)
    max_time = F.lit(max_time).cast(TIME)
    in_range_df = features_df.filter(
        view.is_live(view.time, min_time) & (F.col(view.time) <= max_time)
    )
    matched_df = as_of_join(
        lookups_df,
        in_range_df.select(*view.schema.names),
        view.entity,
        time_col,
        view.time,
    )
    valid_match = F.when(view.is_live(f"match.{view.time}", time_col), F.col("match"))
    return matched_df.withColumn("match", valid_match).select(
        *lookups_df.columns, "match.*"
    )


def online_join(
    lookups_df: DataFrame,
    store_df: DataFrame,
    view: FeatureView,
    lookup_id_col: str,
    time_col: str = "ts",
) -> DataFrame:
    """Join each lookup to its entity's row in the online store and add the row's `status`.

    The store keeps no history, so only `live` rows provide feature values. Features are null when
    the row is `missing`, has `expired`, or was written `later` than the lookup's `time_col`.
    """
    features_df = store_df.select(view.entity, view.time, *view.fields)
    feature_time = F.col(view.time)
    status = (
        F.when(feature_time.isNull(), "missing")
        .when(feature_time > F.col(time_col), "later")
        .when(view.is_live(feature_time, time_col), "live")
        .otherwise("expired")
    )
    masked_features = {
        name: F.when(F.col("status") == "live", F.col(name)) for name in view.fields
    }
    joined_df = salted_left_join(lookups_df, features_df, view.entity, lookup_id_col)
    return joined_df.withColumn("status", status).withColumns(masked_features)


def with_prior_features(
    df: DataFrame, view: FeatureView, output_col: str = "earlier"
) -> DataFrame:
    """Deduplicate rows and add a struct of the features valid strictly before each one.

    Rows with the same timestamp are excluded to prevent data leakage into training examples.
    """
    version = F.when(F.col(view.entity).isNotNull(), view.version())
    timeline_df = df.withColumns({"_at": epoch_micros(view.time), output_col: version})
    joined_df = Timelines.of(timeline_df, view.entity, "_at", view.row_id).running(
        timeline_df, {output_col: F.max}, strictly_before=True, drop_copies=True
    )
    valid_prior = F.when(
        view.is_live(f"{output_col}.{view.time}", view.time), F.col(output_col)
    )
    return joined_df.withColumn(output_col, valid_prior).drop("_at")


def select_rows_to_upsert(
    candidates_df: DataFrame, store_df: DataFrame, view: FeatureView
) -> DataFrame:
    """Filter the candidates (one per entity) to those that should be upserted into the store.

    A stored row is kept if it is newer or has the same timestamp and row ID. On a timestamp tie,
    a stored row with no row ID (unknown origin) is replaced by a candidate that has one.
    """
    sort_key = F.struct(view.time, view.row_id)
    stored_versions_df = store_df.select(view.entity, sort_key.alias("_held"))
    return (
        candidates_df.join(stored_versions_df, view.entity, "left")
        .filter(F.col("_held").isNull() | (sort_key > F.col("_held")))
        .drop("_held")
    )
