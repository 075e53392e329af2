"""Features computed from each user's impression history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.impressions import is_click, is_labelled
from bidloom.functions.numeric import flag
from bidloom.functions.times import epoch_micros
from bidloom.operators.features import IMPRESSION_ID
from bidloom.operators.timelines import Timelines

COLD_START_CTR = 0.001


def compute_prior_click_rates(
    impressions_df: DataFrame, default_ctr: float = COLD_START_CTR
) -> DataFrame:
    """Compute the user's prior labeled impressions, clicks and CTR for each distinct impression.

    Only strictly earlier impressions are counted, which prevents target leakage. Anonymous
    impressions have no history and get `default_ctr`, as do new users.
    """
    has_user_id = F.col("user_id").isNotNull()
    count_conditions = {"prior_impressions": is_labelled(), "prior_clicks": is_click()}
    timeline_df = impressions_df.select(
        IMPRESSION_ID,
        "user_id",
        epoch_micros("event_timestamp").alias("_at"),
        *(
            flag(has_user_id & condition).cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    cumulative_df = Timelines.of(timeline_df, "user_id", "_at", IMPRESSION_ID).running(
        timeline_df,
        dict.fromkeys(count_conditions, F.sum),
        strictly_before=True,
        drop_copies=True,
    )
    prior_ctr = F.coalesce(
        F.try_divide("prior_clicks", "prior_impressions"), F.lit(default_ctr)
    )
    return (
        cumulative_df.drop("_at")
        .fillna(0, list(count_conditions))
        .withColumn("prior_ctr", prior_ctr)
    )
