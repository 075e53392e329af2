"""DuckDB reference SQL for the queries in `profiles`."""

from bidloom.plans.shared_sql import (
    INTENT,
    TAGGED_REQUESTS,
    VALID_REQUESTS,
    profile_ctes,
    profile_scores,
)

_PROFILES = profile_ctes(VALID_REQUESTS, "ts, request_id")

REQUEST_INTENTS = f"""
SELECT request_id, ts, sha256(email) AS uid, {INTENT} AS intent FROM bid_requests
"""

USER_PROFILES = f"""
WITH {_PROFILES}
SELECT uid, count(*) OVER (PARTITION BY uid) AS requests, electronics, automotive, general, category
FROM profiles QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, request_id DESC) = 1
"""

RUNNING_PROFILES = f"""
WITH {_PROFILES}
SELECT request_id, uid, electronics, automotive, general, category FROM profiles
"""

SAVED_PROFILE_LOOKUPS = f"""
SELECT *, CASE WHEN electronics >= automotive AND electronics >= general THEN 'electronics'
               WHEN automotive >= general THEN 'automotive' ELSE 'general' END AS category
FROM (
    SELECT request_id, uid, saved.uid IS NOT NULL AS known,
           coalesce(saved.electronics, 0.005) AS electronics,
           coalesce(saved.automotive, 0.005) AS automotive,
           coalesce(saved.general, 0.005) AS general
    FROM {TAGGED_REQUESTS} LEFT JOIN stored_profiles saved USING (uid)
)
"""

UPSERTED_PROFILES = f"""
SELECT coalesce(saved.uid, asked.uid) AS uid, {profile_scores()},
       CASE WHEN count(saved.uid) = 0 THEN 'inserted'
            WHEN count(asked.uid) = 0 THEN 'kept' ELSE 'updated' END AS action
FROM {TAGGED_REQUESTS} asked FULL JOIN stored_profiles saved ON asked.uid = saved.uid
GROUP BY 1, saved.electronics, saved.automotive, saved.general
"""

DAILY_AUDIENCE_SIZES = f"""
WITH {_PROFILES},
days AS (SELECT DISTINCT ts::DATE AS day FROM profiles),
standings AS (
    SELECT day, uid, arg_max(category, (ts, request_id)) AS category, max(ts)::DATE AS last_day
    FROM days JOIN profiles ON ts::DATE <= day GROUP BY day, uid
)
SELECT day, category, count(uid) AS users, count(uid) FILTER (last_day = day) AS active_users
FROM (SELECT day, unnest(['electronics', 'automotive', 'general']) AS category FROM days)
LEFT JOIN standings USING (day, category)
GROUP BY day, category
"""

CATEGORY_SWITCHES = f"""
WITH {_PROFILES}
SELECT from_category, category AS to_category, count(*) AS requests, count(DISTINCT email) AS users
FROM (
    SELECT *,
           lag(category, 1, 'none') OVER (PARTITION BY uid ORDER BY ts, request_id) AS from_category
    FROM profiles
)
GROUP BY ALL
"""

PROFILE_SATURATION = f"""
SELECT uid, intent, request_id, ts, min(ts) OVER own AS first_ts,
       count(*) OVER own - row_number() OVER in_order AS later_requests
FROM {TAGGED_REQUESTS}
WINDOW own AS (PARTITION BY uid, intent),
       in_order AS (PARTITION BY uid, intent ORDER BY ts, request_id)
QUALIFY row_number() OVER in_order = CASE WHEN intent = 'general' THEN 100 ELSE 5 END
"""

KEYWORD_RULE_AUDIT = f"""
WITH rules(keyword, category) AS (
    VALUES ('phone', 'electronics'), ('laptop', 'electronics'), ('macbook', 'electronics'),
           ('car', 'automotive'), ('tesla', 'automotive'), ('tires', 'automotive')
),
words AS (
    SELECT DISTINCT request_id, email, intent,
           unnest(regexp_extract_all(lower(query), '[a-z]+')) AS word
    FROM {TAGGED_REQUESTS}
)
SELECT keyword, word, category, count(*) AS requests, count(DISTINCT email) AS users,
       count(*) FILTER (category = 'automotive' AND intent = 'electronics') AS overruled
FROM words JOIN rules ON contains(word, keyword)
GROUP BY keyword, word, category
"""
