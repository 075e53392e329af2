"""Transform raw impressions into model features."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.functions.impressions import (
    INDICATORS,
    LABEL_COL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    PRICE_COL,
    Indicator,
    indicator_flags,
    is_labelled,
    peak_hour_flag,
)
from bidloom.functions.numeric import ColumnLike, named, present
from bidloom.functions.times import truncate_to_day
from bidloom.operators.quantiles import approx_median, exact_medians
from bidloom.sources.schemas import EVENT_FEATURES, FEATURES
from bidloom.sources.storage import stage_as_parquet
from bidloom.sources.tables import require_columns

IMPRESSION_ID = "impression_id"
# Identifier and time columns, excluded from training and monitoring.
METADATA_COLUMNS = (IMPRESSION_ID, "user_id", "event_timestamp", "logged_at", "day")
_FILL_METADATA_KEY = "fill"


def with_flags(
    df: DataFrame, indicators: Mapping[str, Indicator] = INDICATORS
) -> DataFrame:
    """Add each flag whose source column exists. Feature tables are returned unchanged."""
    flags = (
        {"is_peak_hour": peak_hour_flag("hour_of_day")}
        if "hour_of_day" in df.columns
        else {}
    )
    derivable = {
        name: indicator
        for name, indicator in indicators.items()
        if indicator.column in df.columns
    }
    return df.withColumns(flags | indicator_flags(derivable))


def normalize_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lowercase string columns without trimming whitespace."""
    return df.withColumns({name: F.lower(name) for name in columns})


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN in each given column with its fill value, which may be None."""
    return df.withColumns(
        {
            name: F.coalesce(present(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def impute_median(
    df: DataFrame, columns: Sequence[str], rel_err: float = 0.0
) -> DataFrame:
    """Impute missing values with the median: exact, or single-pass within rank error `rel_err`.

    The median is stored in the column metadata, which Parquet preserves; see `get_fill_values`.
    """
    if rel_err == 0:
        medians = exact_medians(df, columns)
    else:
        medians = dict(
            approx_median(df, columns, rel_err).select("feature", "median").collect()
        )
    imputed_df = fill_missing(df, medians)
    for name, median in medians.items():
        imputed_df = imputed_df.withMetadata(
            name, {} if median is None else {_FILL_METADATA_KEY: repr(median)}
        )
    return imputed_df


def get_fill_values(df: DataFrame) -> dict[str, float]:
    """Return the fill values that `impute_median` stored in the column metadata."""
    return {
        f.name: float(f.metadata[_FILL_METADATA_KEY])
        for f in df.schema
        if _FILL_METADATA_KEY in f.metadata
    }


def stamp_event_time(df: DataFrame, event_time: datetime | None = None) -> DataFrame:
    """Set `event_timestamp` on all rows to `event_time`, defaulting to the query start time."""
    return df.withColumn(
        "event_timestamp",
        F.current_timestamp() if event_time is None else F.lit(event_time),
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Values that fail to cast become null."""
    require_columns(df, schema.names, "The input")
    return df.selectExpr(
        *(
            f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def drop_unlabeled(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Drop unlabeled rows and cast the label to int."""
    return df.filter(is_labelled(named(label_col))).withColumn(
        label_col, named(label_col).cast("int")
    )


def select_features(
    df: DataFrame, feature_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Select `feature_cols` and `extra_cols`, in order, from raw data or a feature table."""
    df = with_flags(df)
    require_columns(df, [*feature_cols, *extra_cols], "The input")
    return df.select(*map(named, [*feature_cols, *extra_cols]))


def columns_except(
    df: DataFrame, excluded_cols: Collection[str] = METADATA_COLUMNS
) -> list[str]:
    """Return the column names not in `excluded_cols`, in order. By default, the feature columns."""
    return [name for name in df.columns if name not in excluded_cols]


def deduplicate_impressions(
    impressions_df: DataFrame, *columns: ColumnLike
) -> DataFrame:
    """Deduplicate by impression ID, returning the ID and `columns`, which may include flags.

    Projecting first keeps raw string columns out of the shuffle and allows a hash aggregation
    that removes duplicates on the map side.
    """
    return (
        with_flags(impressions_df)
        .select(IMPRESSION_ID, *columns)
        .dropDuplicates([IMPRESSION_ID])
    )


def build_feature_table(
    raw_df: DataFrame, event_time: datetime | None = None, rel_err: float = 0.001
) -> DataFrame:
    """Build features for every raw impression, imputing missing prices and adding the load time."""
    features_df = conform_schema(
        stamp_event_time(with_flags(raw_df), event_time), FEATURES
    )
    return impute_median(features_df, [PRICE_COL], rel_err)


def build_event_features(
    impressions_df: DataFrame, fill_price: float | None
) -> DataFrame:
    """Build features with each impression's ID and event time. Stateless, so it supports streaming."""
    df = with_flags(fill_missing(impressions_df, {PRICE_COL: fill_price}))
    return conform_schema(
        df.withColumn("day", truncate_to_day("event_timestamp")), EVENT_FEATURES
    )


def build_feature_vectors(
    impressions_df: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Build an imputed `features` array and a `label` for each labeled impression.

    Medians are computed over all distinct impressions, including unlabeled ones. The array's
    metadata lists the input columns in order and is preserved in Parquet.
    """
    deduplicated_df = stage_as_parquet(
        deduplicate_impressions(impressions_df, *feature_cols, LABEL_COL)
    )
    imputed_df = impute_median(
        deduplicated_df, [name for name in feature_cols if name in NUMERIC_FEATURES]
    )
    vector = F.array(*feature_cols).cast("array<double>")
    return drop_unlabeled(imputed_df).select(
        IMPRESSION_ID,
        vector.alias("features", metadata={"inputs": list(feature_cols)}),
        F.col(LABEL_COL).alias("label"),
    )
