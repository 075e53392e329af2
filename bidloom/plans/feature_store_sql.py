"""DuckDB reference SQL for the queries in `feature_store`."""

from bidloom.plans.shared_sql import DISTINCT_IMPRESSIONS, IS_LATEST_PER_USER, VIEW_ROWS

_DEDUPLICATED_VIEW_ROWS = f"""(
    SELECT * FROM {VIEW_ROWS}
    QUALIFY impression_id = max(impression_id) OVER (PARTITION BY user_id, event_timestamp)
)"""

FEATURE_VIEW_HISTORY = f"SELECT * FROM {VIEW_ROWS}"

MERGED_ONLINE_STORE = f"""
SELECT user_id, event_timestamp, ad_spend_cpm, is_peak_hour, is_mobile, impression_id
FROM (SELECT * FROM {VIEW_ROWS} UNION ALL BY NAME SELECT * FROM online_features)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY event_timestamp DESC, impression_id DESC NULLS LAST
) = 1
"""

ONLINE_SNAPSHOT = f"""
SELECT user_id, impression_id, event_timestamp, ad_spend_cpm, is_peak_hour, is_mobile
FROM {VIEW_ROWS}
WHERE event_timestamp BETWEEN TIMESTAMP '2025-11-23' AND TIMESTAMP '2025-11-24'
QUALIFY {IS_LATEST_PER_USER}
"""

ONLINE_FEATURE_LOOKUPS = """
WITH aged AS (
    SELECT *, epoch_us(ts) - epoch_us(event_timestamp) AS age
    FROM feature_lookups LEFT JOIN online_features USING (user_id)
)
SELECT lookup_id, aged.user_id, aged.ts,
       CASE WHEN aged.age IS NULL THEN 'missing' WHEN aged.age < 0 THEN 'later'
            WHEN aged.age > 86400000000 THEN 'expired' ELSE 'live' END AS status,
       live.ad_spend_cpm, live.is_peak_hour, live.is_mobile
FROM aged LEFT JOIN (FROM aged WHERE age BETWEEN 0 AND 86400000000) live USING (lookup_id)
"""

POINT_IN_TIME_FEATURES = f"""
WITH matches AS (
    SELECT lookup_id, impression_id, event_timestamp AS feature_ts,
           ad_spend_cpm, is_peak_hour, is_mobile
    FROM feature_lookups asked ASOF JOIN {_DEDUPLICATED_VIEW_ROWS} seen
        ON asked.user_id = seen.user_id AND ts >= event_timestamp
    WHERE epoch_us(ts) - epoch_us(event_timestamp) <= 86400000000
)
SELECT * FROM feature_lookups LEFT JOIN matches USING (lookup_id)
"""

POINT_IN_TIME_TRAINING_SET = f"""
WITH labelled AS (SELECT * FROM {DISTINCT_IMPRESSIONS} WHERE is_clicked IN (0, 1)),
matches AS (
    SELECT own.impression_id, seen.impression_id AS source_id,
           seen.ad_spend_cpm, seen.is_peak_hour, seen.is_mobile
    FROM labelled own ASOF JOIN {_DEDUPLICATED_VIEW_ROWS} seen
        ON own.user_id = seen.user_id AND own.event_timestamp > seen.event_timestamp
    WHERE epoch_us(own.event_timestamp) - epoch_us(seen.event_timestamp) <= 86400000000
)
SELECT * FROM (SELECT impression_id, is_clicked::INT AS is_clicked FROM labelled)
LEFT JOIN matches USING (impression_id)
"""

FEATURE_COVERAGE_BY_DAY = f"""
WITH aged AS (
    SELECT ts::DATE AS day, epoch_us(ts) - epoch_us(event_timestamp) AS age
    FROM feature_lookups asked ASOF LEFT JOIN {_DEDUPLICATED_VIEW_ROWS} seen
        ON asked.user_id = seen.user_id AND ts >= event_timestamp
)
SELECT day, count(*) AS lookups,
       count(*) FILTER (age <= 86400000000) AS fresh,
       count(*) FILTER (age > 86400000000) AS expired,
       count(*) FILTER (age IS NULL) AS unseen,
       avg(age / 1e6) FILTER (age <= 86400000000) AS mean_age_seconds
FROM aged GROUP BY day
"""
