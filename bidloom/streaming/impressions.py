"""Features and monitoring for an impression stream with late and duplicate events.

These streams use no watermark, since it would drop late rows and evict deduplication state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.impressions import (
    CLICK_COUNT_COLS,
    LABEL_COL,
    PRICE_COL,
    click_counts,
    click_rate,
)
from bidloom.functions.numeric import is_finite
from bidloom.functions.times import truncate_to_day, truncate_to_hour
from bidloom.jobs.features import daily_feature_table
from bidloom.jobs.stores import online_store
from bidloom.operators.drift import has_drifted
from bidloom.operators.feature_views import (
    USER_AD_CONTEXT,
    FeatureView,
    apply_feature_view,
    get_latest_per_entity,
)
from bidloom.operators.features import IMPRESSION_ID, build_event_features, with_flags
from bidloom.operators.period_drift import BinnedBaseline
from bidloom.operators.summaries import sum_columns
from bidloom.sources.daily_table import DAY, DailyTable
from bidloom.sources.keyed_table import KeyedTable
from bidloom.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    IMPRESSIONS,
    LONG,
    TEXT,
    TIME,
    columns,
)
from bidloom.sources.storage import join_path
from bidloom.sources.tables import read_table
from bidloom.streaming.runner import Pace, read_stream, start, start_upserts

HOURLY_CTR_SCHEMA = columns(
    hour_start=TIME,
    segment=TEXT,
    impressions=LONG,
    labelled=LONG,
    clicks=LONG,
    ctr=DOUBLE,
)
PRICE_ALERTS_SCHEMA = columns(
    day=DATE, prices=LONG, mean_cpm=DOUBLE, distance=DOUBLE, alert=BOOLEAN
)
_COUNTED_IMPRESSIONS_SCHEMA = columns(
    impression_id=LONG,
    day=DATE,
    hour_start=TIME,
    segment=TEXT,
    is_clicked=LONG,
    batch=LONG,
)


def start_feature_build(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    fill_price: float | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append each impression's features to the daily feature table exactly once."""
    table = daily_feature_table(spark, output_path)
    features = build_event_features(
        read_stream(spark, source_path, IMPRESSIONS, pace), fill_price
    )
    return start(
        features, lambda batch_df, _: table.merge(batch_df), checkpoint_path, pace
    )


def start_online_features(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    view: FeatureView = USER_AD_CONTEXT,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert the latest feature view row for each entity into an online store.

    Late rows never overwrite newer ones.
    """
    source_df = with_flags(read_stream(spark, source_path, IMPRESSIONS, pace))
    latest_df = get_latest_per_entity(apply_feature_view(source_df, view), view)
    return start_upserts(
        latest_df, online_store(spark, output_path, view), checkpoint_path, pace
    )


def get_hourly_ctr_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_hourly_ctr`."""
    return KeyedTable(spark, path, HOURLY_CTR_SCHEMA, ["hour_start", "segment"])


def start_hourly_ctr(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain distinct impression counts and CTR per hour and segment, including late data.

    A narrow daily deduplication table in the checkpoint directory records the batch in which each
    impression first arrived. A batch counts only the impressions recorded under its own ID, which
    makes retries idempotent.
    """
    dedup_table = DailyTable(
        spark,
        join_path(checkpoint_path, "counted"),
        _COUNTED_IMPRESSIONS_SCHEMA,
        IMPRESSION_ID,
    )
    table = get_hourly_ctr_table(spark, output_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = dedup_table.merge(batch_df.withColumn("batch", F.lit(batch_id)))
        new_impressions = dedup_table.read(days).filter(F.col("batch") == batch_id)
        increments = new_impressions.groupBy(*table.keys).agg(
            *click_counts(), F.lit(True).alias("changed")
        )
        hourly_totals = (
            increments.unionByName(table.read(), allowMissingColumns=True)
            .groupBy(*table.keys)
            .agg(*sum_columns(*CLICK_COUNT_COLS), F.max("changed").alias("changed"))
        )
        table.upsert(
            hourly_totals.filter("changed").withColumn("ctr", click_rate()), batch_id
        )

    impressions = read_stream(spark, source_path, IMPRESSIONS, pace).select(
        IMPRESSION_ID,
        truncate_to_day("event_timestamp").alias(DAY),
        truncate_to_hour("event_timestamp").alias("hour_start"),
        "segment",
        LABEL_COL,
    )
    return start(impressions, write_batch, checkpoint_path, pace)


def get_price_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_price_alerts`."""
    return KeyedTable(spark, path, PRICE_ALERTS_SCHEMA, [DAY])


def start_price_alerts(
    spark: SparkSession,
    source_path: str,
    baseline: str | BinnedBaseline,
    output_path: str,
    checkpoint_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert the price drift status of each day that receives new prices in a batch.

    `baseline` is an impression table path or its binned summary. The state holds one count per day
    and baseline bin, so a checkpoint must always be resumed with the same baseline.
    """
    if isinstance(baseline, str):
        baseline = BinnedBaseline.of(read_table(spark, baseline), PRICE_COL)
    prices = read_stream(spark, source_path, IMPRESSIONS, pace).filter(
        is_finite(PRICE_COL)
    )
    daily_stats = prices.groupBy(truncate_to_day("event_timestamp").alias(DAY)).agg(
        F.count("*").alias("prices"),
        F.avg(PRICE_COL).alias("mean_cpm"),
        baseline.distance(PRICE_COL).alias("distance"),
    )
    alerts = daily_stats.withColumn("alert", has_drifted())
    return start_upserts(
        alerts, get_price_alerts_table(spark, output_path), checkpoint_path, pace
    )
