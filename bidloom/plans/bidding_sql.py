"""DuckDB SQL reference implementations of the queries in `bidding`."""

from bidloom.plans.shared_sql import (
    FLAG_NAMES,
    IS_BID,
    LATEST_RUN,
    RANKED_RUNS,
    RESPONSE,
    VALID_REQUESTS,
    WIN_RATE,
    profile_ctes,
    serving_inputs_cte,
    tree_margin_ctes,
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject those first.
VALIDATED_PAYLOADS = r"""
WITH documents AS (
    SELECT payload_id, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN body END AS document
    FROM bid_payloads
),
members AS (
    SELECT payload_id, key, arg_max(struct_pack(type, text := value ->> '$'), id) AS member
    FROM documents, LATERAL json_each(document) GROUP BY payload_id, key
),
verdicts AS (
    SELECT documents.payload_id, email.member.text AS email, query.member.text AS query,
           CASE WHEN document IS NULL THEN 'not_json'
                WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
                WHEN email.member.type IS DISTINCT FROM 'VARCHAR' THEN 'bad_email'
                WHEN query.member.type IS DISTINCT FROM 'VARCHAR' THEN 'bad_query' END AS error
    FROM documents
    LEFT JOIN members email ON email.payload_id = documents.payload_id AND email.key = 'email'
    LEFT JOIN members query ON query.payload_id = documents.payload_id AND query.key = 'query'
)
SELECT payload_id, CASE WHEN error IS NULL THEN email END AS email,
       CASE WHEN error IS NULL THEN query END AS query, error
FROM verdicts
"""

SERVING_FEATURES = f"""
WITH {profile_ctes(VALID_REQUESTS, "ts, request_id", "stored_profiles")},
{serving_inputs_cte("profiles")}
SELECT request_id, ad_spend_cpm, historical_user_ctr, {FLAG_NAMES} FROM serving
"""

_SERVING_CTES = f"""{RANKED_RUNS},
{profile_ctes(VALID_REQUESTS, "ts, request_id")},
{serving_inputs_cte("profiles")}"""

SERVED_BIDS = f"""
WITH RECURSIVE {_SERVING_CTES}, {tree_margin_ctes("serving", LATEST_RUN)}
SELECT request_id, ts, uid, category, proba, {RESPONSE} FROM scored
"""

BIDS_FROM_SAVED_PROFILES = f"""
WITH RECURSIVE {RANKED_RUNS},
{profile_ctes(VALID_REQUESTS, "ts, request_id", "stored_profiles")},
{serving_inputs_cte("profiles")},
{tree_margin_ctes("serving", LATEST_RUN)}
SELECT request_id, ts, uid, category, proba, {RESPONSE} FROM scored
"""

BID_CHANGES_BETWEEN_MODELS = f"""
WITH RECURSIVE {_SERVING_CTES},
{tree_margin_ctes("serving", "SELECT run_id FROM ranked_runs WHERE age <= 2")}
SELECT category, old_bid, new_bid, count(*) AS requests, count(DISTINCT email) AS users
FROM (
    SELECT request_id, email, category,
           bool_or(age = 2 AND proba > 0.05) AS old_bid,
           bool_or(age = 1 AND proba > 0.05) AS new_bid
    FROM scored JOIN ranked_runs USING (run_id) GROUP BY ALL
)
GROUP BY ALL
"""

BID_RESPONSES = f"SELECT auction_id, {RESPONSE} FROM serving_log"

BID_DASHBOARD = f"""
SELECT position, auction_id, strftime(ts, '%H:%M:%S') AS clock, left(uid, 8) AS user_prefix,
       category, CASE WHEN {IS_BID} THEN 'WON' ELSE 'PASS' END AS result,
       CASE WHEN proba = 0 THEN '0.0%'
            WHEN isfinite(proba) THEN printf('%.1f%%', proba * 100) END AS confidence,
       total, bids, {WIN_RATE} AS win_rate
FROM (
    SELECT *, (row_number() OVER (ORDER BY ts DESC, auction_id DESC))::INT AS position,
           count(*) OVER () AS total, count(*) FILTER ({IS_BID}) OVER () AS bids
    FROM serving_log
)
WHERE position <= 15
"""

DAILY_BID_SUMMARY = f"""
SELECT day, category, total, bids, {WIN_RATE} AS win_rate, spend, clicks,
       spend / nullif(1000 * clicks, 0) AS cost_per_click
FROM (
    SELECT day, category, count(*) AS total, count(*) FILTER (bid) AS bids,
           coalesce(sum(1.15 * floor_price) FILTER (bid AND isfinite(floor_price)), 0) AS spend,
           count(*) FILTER (bid AND is_clicked = 1) AS clicks
    FROM (SELECT *, ts::DATE AS day, {IS_BID} AS bid FROM serving_log)
    GROUP BY ROLLUP (day, category)
)
"""

BID_THRESHOLD_SWEEP = """
SELECT percentage::INT AS threshold_pct, count(auction_id) AS bids,
       coalesce(sum(1.15 * floor_price) FILTER (isfinite(floor_price)), 0) AS spend,
       count(*) FILTER (is_clicked = 1) AS clicks,
       avg(is_clicked) FILTER (is_clicked IN (0, 1)) AS click_rate,
       clicks / (SELECT nullif(count(*), 0) FROM serving_log WHERE is_clicked = 1) AS click_share
FROM range(101) thresholds(percentage)
LEFT JOIN serving_log ON nullif(proba, 'NaN') > percentage / 100
GROUP BY percentage
"""
