"""DuckDB reference SQL for the queries in `drift`."""

from bidloom.plans.shared_sql import (
    FLAG_NAMES,
    FLAGS,
    VALID_REQUESTS,
    js_distance,
    median_imputed,
    profile_ctes,
    serving_inputs_cte,
)

_SAMPLE_TABLES = ("impression_archive", "impressions")
_NUMERIC = ["ad_spend_cpm", "historical_user_ctr"]
_FEATURES = [*_NUMERIC, *FLAG_NAMES.split(", "), "is_clicked"]
_DERIVED = [
    "historical_user_ctr",
    "intent_electronics",
    "intent_automotive",
    "is_shopping_site",
]
_CATEGORIES = ["segment", "device_type", "site_category", "hour_of_day", "is_clicked"]


def _finite_values(table: str, features: list[str]) -> str:
    """Build a subquery that unpivots finite values into `feature` and `x`, keeping all columns."""
    return f"""(
    SELECT * FROM (
        SELECT *, unnest({features}) AS feature, unnest([{", ".join(features)}]::DOUBLE[]) AS x
        FROM {table}
    )
    WHERE isfinite(x) AND (feature <> 'is_clicked' OR x IN (0, 1))
)"""


def _with_flags(table: str) -> str:
    return f"(SELECT *, {FLAGS} FROM {table})"


def _comparison_ctes(keys: str, baseline: str, current: str) -> str:
    """Build CTEs ending in `compared`, which holds the two-sample statistics of `x` per group."""
    return f"""counts AS (
    SELECT {keys}, x, sum(old) AS old, sum(1 - old) AS new
    FROM (SELECT {keys}, x, 1 AS old FROM {baseline} UNION ALL SELECT {keys}, x, 0 FROM {current})
    GROUP BY ALL
),
curves AS (
    SELECT *, nullif(sum(old) OVER whole, 0) AS n, nullif(sum(new) OVER whole, 0) AS m,
           old / n AS p, new / m AS q, sum(x * old) OVER whole / n AS mean,
           abs(sum(old) OVER rising / n - sum(new) OVER rising / m) AS gap,
           coalesce(lead(x) OVER rising - x, 0) AS width
    FROM counts WINDOW whole AS (PARTITION BY {keys}), rising AS (PARTITION BY {keys} ORDER BY x)
),
compared AS (
    SELECT {keys}, sum(old)::BIGINT AS baseline_count, sum(new)::BIGINT AS current_count,
           max(gap) AS ks, sum(gap * width) AS wasserstein,
           wasserstein / greatest(sqrt(sum(p * (x - mean) ** 2)), 0.001) AS scaled,
           {js_distance("p", "q")} AS jensen_shannon
    FROM curves GROUP BY {keys}
)"""


_DISTANCE = f"CASE WHEN feature IN {_NUMERIC} THEN scaled ELSE jensen_shannon END"


def feature_drift_between(baseline: str, current: str) -> str:
    """Build the drift report query for two impression tables."""
    imputed = (
        f"(SELECT * REPLACE ({median_imputed('ad_spend_cpm', table)} AS ad_spend_cpm) FROM {table})"
        for table in (baseline, current)
    )
    return f"""
WITH {_comparison_ctes("feature", *(_finite_values(_with_flags(table), _FEATURES) for table in imputed))}
SELECT feature, ks, {_DISTANCE} AS distance, coalesce(distance >= 0.1, false) AS drifted,
       sum(drifted::INT) OVER () >= 4 AS dataset_drift
FROM (SELECT unnest({_FEATURES}) AS feature) LEFT JOIN compared USING (feature)
"""


DRIFT_REPORT = feature_drift_between(*_SAMPLE_TABLES)

_NUMERIC_SAMPLES = [_finite_values(table, _NUMERIC) for table in _SAMPLE_TABLES]

NUMERIC_DRIFT_TESTS = f"""
WITH {_comparison_ctes("feature", *_NUMERIC_SAMPLES)},
series AS (
    SELECT feature, 2 * sum((-1) ** (k - 1) * exp(
        -2 * k * k * ks * ks * baseline_count * current_count / (baseline_count + current_count)
    )) AS total
    FROM (SELECT *, unnest(range(1, 20000)) AS k FROM compared) GROUP BY feature
)
SELECT feature, coalesce(baseline_count, 0) AS baseline_count,
       coalesce(current_count, 0) AS current_count, ks,
       CASE WHEN ks = 0 THEN 1 WHEN total < 1e-100 THEN 0 ELSE total END AS p_value,
       wasserstein, scaled AS distance, coalesce(scaled >= 0.1, false) AS drifted
FROM (SELECT unnest({_NUMERIC}) AS feature)
LEFT JOIN compared USING (feature) LEFT JOIN series USING (feature)
"""

_CATEGORY_VALUES = f"""unnest({_CATEGORIES}) AS feature, unnest([
    segment, lower(device_type), site_category, hour_of_day::VARCHAR, is_clicked::VARCHAR
]) AS x"""

CATEGORICAL_DRIFT_TESTS = f"""
WITH counts AS (
    SELECT feature, x, sum(old) AS old, sum(1 - old) AS new
    FROM (
        SELECT {_CATEGORY_VALUES}, 1 AS old FROM impression_archive
        UNION ALL SELECT {_CATEGORY_VALUES}, 0 FROM impressions
    )
    GROUP BY ALL
),
cells AS (
    SELECT *, nullif(sum(old) OVER whole, 0) AS n, nullif(sum(new) OVER whole, 0) AS m,
           old / n AS p, new / m AS q, (old + new) / (n + m) AS pooled
    FROM counts WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(old) AS categories, count(*) FILTER (old = 0) AS new_categories,
       sum((old - n * pooled) ** 2 / (n * pooled) + (new - m * pooled) ** 2 / (m * pooled))
           AS chi_square,
       {js_distance("p", "q")} AS distance, coalesce(distance >= 0.1, false) AS drifted
FROM (SELECT unnest({_CATEGORIES}) AS feature) LEFT JOIN cells USING (feature)
GROUP BY feature
"""

DRIFT_HISTOGRAMS = f"""
WITH sides AS (
    SELECT feature, x, true AS old FROM {_NUMERIC_SAMPLES[0]}
    UNION ALL SELECT feature, x, false FROM {_NUMERIC_SAMPLES[1]}
),
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM sides GROUP BY feature),
binned AS (
    SELECT feature, old,
           CASE WHEN hi = lo THEN 0 ELSE least(floor((10 * (x - lo)) / (hi - lo)), 9) END AS bin
    FROM sides JOIN ranges USING (feature)
)
SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / 10 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
       count(*) FILTER (old) AS baseline_count, count(*) FILTER (NOT old) AS current_count
FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
"""

DAILY_DRIFT_SUMMARY = f"""
WITH days AS (SELECT list(DISTINCT event_timestamp::DATE) FROM impressions),
repeated AS (
    SELECT feature, x, unnest((SELECT * FROM days)) AS day
    FROM {_finite_values(_with_flags("impression_archive"), _FEATURES)}
),
dated AS (
    SELECT *, event_timestamp::DATE AS day FROM {_finite_values(_with_flags("impressions"), _FEATURES)}
),
{_comparison_ctes("day, feature", "repeated", "dated")}
SELECT day,
       coalesce(list(feature ORDER BY feature) FILTER ({_DISTANCE} >= 0.1), []) AS drifted_features,
       len(drifted_features)::INT AS drifted_count, drifted_count / 8 AS drifted_share,
       drifted_share >= 0.5 AS dataset_drift
FROM compared GROUP BY day
"""

_PRICE_SAMPLES = [_finite_values(table, ["ad_spend_cpm"]) for table in _SAMPLE_TABLES]

PRICE_DRIFT_BY_SLICE = f"""
WITH {_comparison_ctes("segment, site_category", *_PRICE_SAMPLES)}
SELECT segment, site_category, baseline_count, current_count, ks, scaled AS distance,
       coalesce(scaled >= 0.1, false) AS drifted
FROM compared
"""

TRAINING_SERVING_SKEW = f"""
WITH {profile_ctes(VALID_REQUESTS, "ts, request_id")},
{serving_inputs_cte("profiles")},
trained AS (SELECT feature, x FROM {_finite_values(_with_flags("impression_archive"), _DERIVED)}),
served AS (SELECT feature, round(x, 3) AS x FROM {_finite_values("serving", _DERIVED)}),
{_comparison_ctes("feature", "trained", "served")},
training AS (
    SELECT feature, avg(x) AS training_mean, list(x ORDER BY x)[(99 * count(*) + 99) // 100] AS p99
    FROM trained GROUP BY feature
)
SELECT feature, training_mean, avg(x) AS serving_mean, ks, avg((x > p99)::INT) AS above_p99_share
FROM (SELECT unnest({_DERIVED}) AS feature)
LEFT JOIN training USING (feature)
LEFT JOIN compared USING (feature)
LEFT JOIN served USING (feature)
GROUP BY feature, training_mean, ks
"""

DAILY_SCORE_DRIFT = f"""
WITH today AS (SELECT ts::DATE AS day, proba AS x FROM serving_log WHERE proba BETWEEN 0 AND 1),
{_comparison_ctes("day", "(SELECT day + 1 AS day, x FROM today)", "today")}
SELECT day, count(*) AS scored, avg((x > 0.05)::INT) AS bid_share, ks, wasserstein
FROM today JOIN compared USING (day) GROUP BY day, ks, wasserstein
"""

_LABELLED = [*_CATEGORIES, *FLAG_NAMES.split(", ")]
_LABELS = f"""unnest({_LABELLED}) AS feature,
    unnest([{", ".join(f"{name}::VARCHAR" for name in _LABELLED)}]) AS bucket"""

DRIFT_OF_ALL_COLUMNS = f"""
WITH counted AS (
    SELECT feature, bucket, sum(old)::BIGINT AS baseline_count,
           sum(1 - old)::BIGINT AS current_count
    FROM (
        SELECT {_LABELS}, 1 AS old FROM {_with_flags("impression_archive")}
        UNION ALL SELECT {_LABELS}, 0 FROM {_with_flags("impressions")}
    )
    GROUP BY ALL
),
shares AS (
    SELECT feature, baseline_count / nullif(sum(baseline_count) OVER whole, 0) AS p,
           current_count / nullif(sum(current_count) OVER whole, 0) AS q
    FROM counted WINDOW whole AS (PARTITION BY feature)
),
charts AS (
    FROM counted
    UNION ALL
    SELECT feature, bin::VARCHAR, baseline_count, current_count FROM ({DRIFT_HISTOGRAMS})
    WHERE baseline_count + current_count > 0
),
distances AS (
    SELECT feature, {js_distance("p", "q")} AS distance FROM shares GROUP BY feature
    UNION ALL SELECT feature, distance FROM ({NUMERIC_DRIFT_TESTS})
)
SELECT *, coalesce(distance >= 0.1, false) AS drifted FROM charts JOIN distances USING (feature)
"""
