"""Shared fragments of the DuckDB reference SQL that tests compare query results against.

Each rule is written in its most direct form and deliberately shares no code with the library.
"""

FLAGS = """
    CASE WHEN hour_of_day BETWEEN 17 AND 21 THEN 1 ELSE 0 END AS is_peak_hour,
    CASE WHEN lower(device_type) = 'mobile' THEN 1 ELSE 0 END AS is_mobile,
    CASE WHEN segment = 'electronics' THEN 1 ELSE 0 END AS intent_electronics,
    CASE WHEN segment = 'automotive' THEN 1 ELSE 0 END AS intent_automotive,
    CASE WHEN site_category = 'shopping' THEN 1 ELSE 0 END AS is_shopping_site"""
FLAG_NAMES = (
    "is_peak_hour, is_mobile, intent_electronics, intent_automotive, is_shopping_site"
)

DISTINCT_IMPRESSIONS = (
    f"(SELECT DISTINCT ON (impression_id) *, {FLAGS} FROM impressions)"
)

VIEW_ROWS = f"""(
    SELECT user_id, event_timestamp, impression_id,
           nullif(ad_spend_cpm, 'NaN')::FLOAT AS ad_spend_cpm,
           is_peak_hour::BIGINT AS is_peak_hour, is_mobile::BIGINT AS is_mobile
    FROM {DISTINCT_IMPRESSIONS} WHERE user_id IS NOT NULL
)"""
IS_LATEST_PER_USER = "row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, impression_id DESC) = 1"

VALID_REQUESTS = (
    "(SELECT * FROM bid_requests WHERE email IS NOT NULL AND query IS NOT NULL)"
)
INTENT = """CASE WHEN regexp_matches(lower(query), 'phone|laptop|macbook') THEN 'electronics'
                 WHEN regexp_matches(lower(query), 'car|tesla|tires') THEN 'automotive'
                 WHEN query IS NOT NULL THEN 'general' END"""
TAGGED_REQUESTS = (
    f"(SELECT *, sha256(email) AS uid, {INTENT} AS intent FROM {VALID_REQUESTS})"
)
EMPTY_PROFILES = "(SELECT * FROM stored_profiles WHERE false)"
TOP_CATEGORY = """CASE
    WHEN round(general, 3) > round(greatest(electronics, automotive), 3) THEN 'general'
    WHEN round(general, 3) = round(greatest(electronics, automotive), 3) AND round(general, 3) < 1
        THEN 'general'
    WHEN round(electronics, 3) >= round(automotive, 3) THEN 'electronics'
    ELSE 'automotive' END"""

IS_BID = "coalesce(nullif(proba, 'NaN') > 0.05, false)"
RESPONSE = f"""{IS_BID} AS bid,
    CASE WHEN {IS_BID} THEN nullif(floor_price, 'NaN') * 1.15 END AS price,
    '<aside class="offer"><strong>' || upper(category)
        || '</strong> picks of the day</aside>' AS adm"""
WIN_RATE = "round_even(1000 * bids / greatest(total, 1), 0) / 10"
USABLE_PREDICTIONS = (
    "(SELECT * FROM serving_log WHERE is_clicked IN (0, 1) AND proba BETWEEN 0 AND 1)"
)
LOG_LOSS = (
    "avg(-ln(greatest(CASE WHEN is_clicked = 1 THEN proba ELSE 1 - proba END, 1e-15)))"
)

RANKED_RUNS = """ranked_runs AS (
    SELECT run_id, row_number() OVER (ORDER BY start_time DESC, run_id) AS age
    FROM training_runs WHERE experiment = 'click_model' AND status = 'FINISHED'
)"""
LATEST_RUN = "SELECT run_id FROM ranked_runs WHERE age = 1"


def lower_median(column: str, table: str) -> str:
    """Build a subquery for a column's lower median, ignoring null and NaN."""
    return f"(SELECT quantile_disc(nullif({column}, 'NaN'), 0.5) FROM {table})"


def median_imputed(column: str, table: str) -> str:
    """Build an expression that imputes null and NaN with the column's lower median in `table`."""
    return f"coalesce(nullif({column}, 'NaN'), {lower_median(column, table)})"


def profile_scores(over_clause: str = "") -> str:
    """Build the three score expressions from `intent` counts and the profile joined as `saved`."""
    return ",\n".join(
        f"""least(1, coalesce(saved.{category}, 0.005)
                     + {increment} * count(*) FILTER (intent = '{category}') {over_clause}) AS {category}"""
        for category, increment in (
            ("electronics", 0.2),
            ("automotive", 0.2),
            ("general", 0.01),
        )
    )


def profile_ctes(
    requests: str, order_by: str, stored_profiles: str = EMPTY_PROFILES
) -> str:
    """Build the `profiles` CTE: each request with the scores and top category after applying it."""
    return f"""profiles AS (
    SELECT *, {TOP_CATEGORY} AS category FROM (
        SELECT tagged.*, {profile_scores("OVER so_far")}
        FROM (SELECT *, sha256(email) AS uid, {INTENT} AS intent FROM {requests}) tagged
        LEFT JOIN {stored_profiles} saved USING (uid)
        WINDOW so_far AS (PARTITION BY tagged.uid ORDER BY {order_by})
    )
)"""


def serving_inputs_cte(profiles: str) -> str:
    """Build the `serving` CTE, which adds the model's input features to profiled requests."""
    return f"""serving AS (
    SELECT *, 2.5::DOUBLE AS ad_spend_cpm, NULL::BIGINT AS hour_of_day,
           greatest(electronics, automotive, general) AS historical_user_ctr,
           (hour(ts) BETWEEN 17 AND 21)::INT AS is_peak_hour, 1 AS is_mobile,
           (category = 'electronics')::INT AS intent_electronics,
           (category = 'automotive')::INT AS intent_automotive,
           (category <> 'general')::INT AS is_shopping_site
    FROM {profiles}
)"""


def tree_margin_ctes(table: str, run_ids_query: str) -> str:
    """Build recursive CTEs ending in `scored`, which holds `margin` and `proba` per row and run.

    The intermediate `leaves` CTE holds the leaf each distinct `inputs` vector reaches in each tree.
    """
    features = [
        "ad_spend_cpm",
        "historical_user_ctr",
        "hour_of_day",
        *FLAG_NAMES.split(", "),
    ]
    return f"""inputs AS (
    SELECT *, [{", ".join(features)}]::DOUBLE[] AS vector,
           dense_rank() OVER (ORDER BY vector) AS vector_no
    FROM {table}
),
tree_nodes AS (
    SELECT run_id, tree_no, tree_id, generate_subscripts(nodes, 1) - 1 AS node,
           unnest(nodes, recursive := true)
    FROM model_trees WHERE run_id IN ({run_ids_query})
),
walk AS (
    SELECT vector_no, vector, tree_id, node
    FROM (SELECT DISTINCT vector_no, vector, 0 AS node FROM inputs) JOIN tree_nodes USING (node)
    UNION ALL
    SELECT vector_no, vector, tree_id,
           CASE WHEN nullif(vector[list_position({features}, feature)], 'NaN') IS NULL THEN missing
                WHEN vector[list_position({features}, feature)] < threshold THEN below
                ELSE above END
    FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NOT NULL
),
leaves AS (
    SELECT vector_no, run_id, tree_no, leaf
    FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL
),
scored AS (
    SELECT *, 1 / (1 + exp(-margin)) AS proba
    FROM inputs
    JOIN (SELECT vector_no, run_id, sum(leaf) AS margin FROM leaves GROUP BY ALL) USING (vector_no)
)"""


def js_distance(p: str, q: str) -> str:
    """Build a Jensen-Shannon distance aggregate over the category proportions `p` and `q`."""
    terms = (
        f"CASE WHEN {s} = 0 THEN 0 ELSE {s} * ln(2 * {s} / ({p} + {q})) END"
        for s in (p, q)
    )
    return f"sqrt(abs(sum({' + '.join(terms)}) / 2))"
