"""DuckDB reference SQL for the queries in `features`."""

from bidloom.plans.shared_sql import DISTINCT_IMPRESSIONS, FLAG_NAMES, median_imputed

DAILY_FEATURES = f"""
SELECT impression_id, event_timestamp::DATE AS day, user_id, event_timestamp,
       {median_imputed("ad_spend_cpm", "impression_archive")} AS ad_spend_cpm,
       historical_user_ctr, {FLAG_NAMES}, try_cast(is_clicked AS INT) AS is_clicked
FROM {DISTINCT_IMPRESSIONS}
"""

TRAINING_MATRIX = f"""
WITH shown AS {DISTINCT_IMPRESSIONS}
SELECT impression_id,
       [{median_imputed("ad_spend_cpm", "shown")}, {median_imputed("historical_user_ctr", "shown")},
        {FLAG_NAMES}]::DOUBLE[] AS features,
       is_clicked::INT AS label
FROM shown WHERE is_clicked IN (0, 1)
"""

PRIOR_CLICK_RATES = f"""
SELECT impression_id, user_id,
       count(user_id) FILTER (is_clicked IN (0, 1)) OVER earlier AS prior_impressions,
       count(user_id) FILTER (is_clicked = 1) OVER earlier AS prior_clicks,
       coalesce(prior_clicks / nullif(prior_impressions, 0), 0.001) AS prior_ctr
FROM {DISTINCT_IMPRESSIONS}
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY epoch_us(event_timestamp)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

IMPUTED_FROM_TRAINING_PERIOD = f"""
WITH shown AS (
    SELECT *, event_timestamp < TIMESTAMP '2025-11-24' AS is_training,
           (nullif(ad_spend_cpm, 'NaN') IS NULL)::INT
               + (nullif(historical_user_ctr, 'NaN') IS NULL)::INT AS gaps
    FROM {DISTINCT_IMPRESSIONS}
)
SELECT impression_id, is_training,
       {median_imputed("ad_spend_cpm", "shown WHERE is_training")} AS ad_spend_cpm,
       {median_imputed("historical_user_ctr", "shown WHERE is_training")} AS historical_user_ctr,
       gaps
FROM shown
"""
