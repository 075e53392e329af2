"""DuckDB SQL equivalents of the queries in `streams` after all input has been processed."""

from bidloom.plans.bidding_sql import VALIDATED_PAYLOADS
from bidloom.plans.features_sql import DAILY_FEATURES
from bidloom.plans.shared_sql import (
    DISTINCT_IMPRESSIONS,
    IS_BID,
    IS_LATEST_PER_USER,
    LATEST_RUN,
    RANKED_RUNS,
    RESPONSE,
    TAGGED_REQUESTS,
    VALID_REQUESTS,
    VIEW_ROWS,
    WIN_RATE,
    js_distance,
    profile_ctes,
    profile_scores,
    serving_inputs_cte,
    tree_margin_ctes,
)

PAYLOAD_DECISIONS = f"""
WITH RECURSIVE {RANKED_RUNS},
accepted AS (
    SELECT * FROM ({VALIDATED_PAYLOADS}) JOIN bid_payloads USING (payload_id) WHERE error IS NULL
),
{profile_ctes("accepted", "payload_id")},
{serving_inputs_cte("profiles")},
{tree_margin_ctes("serving", LATEST_RUN)}
SELECT payload_id, ts, uid, category, proba, {RESPONSE} FROM scored
"""

DECISIONS_ON_SHARED_PROFILES = f"""
WITH RECURSIVE {RANKED_RUNS},
arrivals AS (
    SELECT 'batch' AS source, request_id AS arrival_id, ts, email, query FROM {VALID_REQUESTS}
    UNION ALL
    SELECT 'stream', payload_id, ts, email, query
    FROM ({VALIDATED_PAYLOADS}) JOIN bid_payloads USING (payload_id) WHERE error IS NULL
),
{profile_ctes("arrivals", "source, arrival_id", "stored_profiles")},
{serving_inputs_cte("profiles")},
{tree_margin_ctes("serving", LATEST_RUN)}
SELECT source, arrival_id, uid, electronics, automotive, general, category, proba, {IS_BID} AS bid
FROM scored
"""

PROFILES_IN_ARRIVAL_ORDER = f"""
WITH {profile_ctes(VALID_REQUESTS, "request_id")}
SELECT request_id, uid, electronics, automotive, general FROM profiles
"""

CURRENT_PROFILES = f"""
SELECT coalesce(saved.uid, asked.uid) AS uid, {profile_scores()},
       count(request_id) AS requests, max(ts) AS last_ts
FROM {TAGGED_REQUESTS} asked FULL JOIN stored_profiles saved ON asked.uid = saved.uid
GROUP BY 1, saved.electronics, saved.automotive, saved.general
"""

BID_COUNTERS = f"""
SELECT *, {WIN_RATE} AS win_rate
FROM (
    SELECT category, count(*) AS total, count(*) FILTER ({IS_BID}) AS bids
    FROM serving_log GROUP BY ROLLUP (category)
)
"""

NEWEST_DECISIONS = f"""
SELECT (row_number() OVER (ORDER BY ts DESC, auction_id DESC))::INT AS position,
       auction_id, ts, uid, category, proba, {IS_BID} AS bid
FROM serving_log QUALIFY position <= 15
"""

IMPRESSION_FEATURES = f"SELECT * EXCLUDE (day) FROM ({DAILY_FEATURES})"

ONLINE_FEATURES = f"""
SELECT user_id, impression_id, event_timestamp, ad_spend_cpm, is_peak_hour, is_mobile,
       event_timestamp >= max(event_timestamp) OVER () - INTERVAL 24 HOURS AS live
FROM {VIEW_ROWS} QUALIFY {IS_LATEST_PER_USER}
"""

HOURLY_CTR = f"""
SELECT date_trunc('hour', event_timestamp) AS hour_start, segment, count(*) AS impressions,
       count(*) FILTER (is_clicked IN (0, 1)) AS labelled,
       count(*) FILTER (is_clicked = 1) AS clicks, clicks / nullif(labelled, 0) AS ctr
FROM {DISTINCT_IMPRESSIONS} GROUP BY hour_start, segment
"""

PRICE_ALERTS = f"""
WITH baseline AS (SELECT ad_spend_cpm AS x FROM impression_archive WHERE isfinite(x)),
priced AS (
    SELECT event_timestamp::DATE AS day, ad_spend_cpm AS x FROM impressions WHERE isfinite(x)
),
deciles AS (
    SELECT [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT list(x ORDER BY x) AS sorted FROM baseline)
),
shares AS (
    SELECT day, bin, count(*) / sum(count(*)) OVER (PARTITION BY day) AS part
    FROM (
        SELECT day, len([cut FOR cut IN cuts IF cut < x]) AS bin
        FROM (
            SELECT *, (SELECT cuts FROM deciles) AS cuts
            FROM (SELECT * FROM priced UNION ALL BY NAME SELECT * FROM baseline)
        )
    )
    GROUP BY day, bin
),
grid AS (
    SELECT days.*, coalesce(earlier.part, 0) AS p, coalesce(own.part, 0) AS q
    FROM (
        SELECT *, unnest(range(10)) AS bin
        FROM (SELECT day, count(*) AS prices, avg(x) AS mean_cpm FROM priced GROUP BY day)
    ) days
    LEFT JOIN shares own ON own.bin = days.bin AND own.day = days.day
    LEFT JOIN shares earlier ON earlier.bin = days.bin AND earlier.day IS NULL
)
SELECT day, prices, mean_cpm, CASE WHEN sum(p) > 0 THEN {js_distance("p", "q")} END AS distance,
       coalesce(distance >= 0.1, false) AS alert
FROM grid GROUP BY day, prices, mean_cpm
"""
