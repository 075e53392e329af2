"""DuckDB SQL equivalents of the queries in `traffic`."""

from bidloom.plans.shared_sql import FLAGS, lower_median, median_imputed

SEGMENT_PEAK_REPORT = f"""
SELECT segment, is_peak_hour, count(*) AS impressions, count(*) FILTER (is_clicked = 1) AS clicks,
       avg(is_clicked) FILTER (is_clicked IN (0, 1)) AS ctr,
       avg(price) FILTER (isfinite(price)) AS mean_cpm
FROM (SELECT *, {FLAGS}, {median_imputed("ad_spend_cpm", "impressions")} AS price FROM impressions)
GROUP BY segment, is_peak_hour
"""

_CLICK_METRICS = """count(*) AS impressions, count(*) FILTER (is_clicked IN (0, 1)) AS labelled,
    count(*) FILTER (is_clicked = 1) AS clicks,
    avg(is_clicked) FILTER (is_clicked IN (0, 1)) AS ctr FROM impressions"""

CTR_BY_SLICE = f"""
SELECT 'all' AS slice, NULL::VARCHAR AS slice_value, {_CLICK_METRICS}
UNION ALL SELECT 'segment', segment, {_CLICK_METRICS} GROUP BY 2
UNION ALL SELECT 'device_type', lower(device_type), {_CLICK_METRICS} GROUP BY 2
UNION ALL SELECT 'site_category', site_category, {_CLICK_METRICS} GROUP BY 2
"""

MEDIAN_PRICE_BY_SLICE = f"""
WITH priced AS (SELECT *, {FLAGS} FROM impressions WHERE isfinite(ad_spend_cpm))
SELECT *, median_cpm / nullif({lower_median("ad_spend_cpm", "priced")}, 0) AS premium
FROM (
    SELECT event_timestamp::DATE AS day, is_peak_hour, is_mobile, count(*) AS prices,
           quantile_disc(ad_spend_cpm, 0.5) AS median_cpm
    FROM priced GROUP BY ALL
)
"""

IMPRESSION_QUALITY_BY_DAY = """
SELECT event_timestamp::DATE AS day, sum(copies)::BIGINT AS delivered, count(*) AS impressions,
       count(*) FILTER (logged_at::DATE > event_timestamp::DATE) AS late,
       count(*) FILTER (ad_spend_cpm IS NULL OR isnan(ad_spend_cpm)) AS missing_price,
       count(*) FILTER (historical_user_ctr IS NULL OR isnan(historical_user_ctr)) AS missing_ctr,
       count(*) FILTER ((is_clicked IN (0, 1)) IS NOT TRUE) AS unlabelled,
       count(*) FILTER ((hour_of_day BETWEEN 0 AND 23) IS NOT TRUE) AS bad_hour,
       count(*) FILTER ((segment IN ('electronics', 'automotive', 'general')) IS NOT TRUE)
           AS bad_segment,
       count(*) FILTER ((lower(device_type) IN ('mobile', 'desktop', 'tablet')) IS NOT TRUE)
           AS bad_device,
       count(*) FILTER ((site_category IN ('news', 'shopping', 'social', 'video')) IS NOT TRUE)
           AS bad_site
FROM (SELECT *, count(*) AS copies FROM impressions GROUP BY ALL)
GROUP BY day
"""
