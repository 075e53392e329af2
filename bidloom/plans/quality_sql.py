"""DuckDB reference SQL for the queries in `quality`."""

from bidloom.plans.shared_sql import (
    DISTINCT_IMPRESSIONS,
    LOG_LOSS,
    LATEST_RUN,
    RANKED_RUNS,
    USABLE_PREDICTIONS,
    tree_margin_ctes,
)

_LABELLED = f"(SELECT * FROM {DISTINCT_IMPRESSIONS} WHERE is_clicked IN (0, 1))"
_FINISHED_RUNS = "SELECT run_id FROM training_runs WHERE status = 'FINISHED'"
# The Mann-Whitney form of the AUC, from each row's `mid_rank` within its run.
_AUC = """(sum(mid_rank * is_clicked) - sum(is_clicked) * (sum(is_clicked) + 1) / 2)
    / nullif(sum(is_clicked) * sum(1 - is_clicked), 0)"""


def _mid_rank(score: str) -> str:
    return f"""rank() OVER (PARTITION BY run_id ORDER BY {score})
        + (count(*) OVER (PARTITION BY run_id, {score}) - 1) / 2 AS mid_rank"""


LATEST_FINISHED_RUNS = """
SELECT experiment, run_id, start_time, signature,
       nullif(metrics.accuracy, 'NaN') AS accuracy, nullif(metrics.roc_auc, 'NaN') AS roc_auc,
       count(*) OVER (PARTITION BY experiment) AS finished_runs
FROM training_runs WHERE status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) = 1
"""

LATEST_MODEL_SCORES = f"""
WITH RECURSIVE {RANKED_RUNS}, {tree_margin_ctes(DISTINCT_IMPRESSIONS, LATEST_RUN)}
SELECT impression_id, run_id, proba, (proba > 0.5)::INT AS predicted FROM scored
"""

STORED_MODEL_QUALITY = f"""
WITH RECURSIVE {tree_margin_ctes(_LABELLED, _FINISHED_RUNS)},
figures AS (
    SELECT run_id, count(*) AS scored, avg(((proba > 0.5)::INT = is_clicked)::INT) AS accuracy,
           {LOG_LOSS} AS log_loss, {_AUC} AS roc_auc
    FROM (SELECT *, {_mid_rank("round(margin, 6)")} FROM scored) GROUP BY run_id
)
SELECT run_id, len(signature)::INT AS inputs, coalesce(scored, 0) AS scored,
       accuracy, log_loss, roc_auc
FROM training_runs LEFT JOIN figures USING (run_id)
WHERE run_id IN (SELECT run_id FROM tree_nodes)
"""

LOG_LOSS_BY_TREE_COUNT = f"""
WITH RECURSIVE {RANKED_RUNS}, {tree_margin_ctes(_LABELLED, LATEST_RUN)},
staged AS (
    SELECT vector_no, tree_no,
           1 / (1 + exp(-sum(leaf) OVER (PARTITION BY vector_no ORDER BY tree_no))) AS proba
    FROM leaves
)
SELECT tree_no, log_loss
FROM (SELECT DISTINCT tree_no FROM tree_nodes)
LEFT JOIN (
    SELECT tree_no, {LOG_LOSS} AS log_loss
    FROM inputs JOIN staged USING (vector_no) GROUP BY tree_no
) USING (tree_no)
"""

CLASSIFICATION_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT run_id, cutoff,
           count(*) FILTER (predicted AND is_clicked = 1) AS tp,
           count(*) FILTER (predicted AND is_clicked = 0) AS fp,
           count(*) FILTER (NOT predicted AND is_clicked = 1) AS fn,
           count(*) FILTER (NOT predicted AND is_clicked = 0) AS tn
    FROM (
        SELECT *, unnest(['class', 'bid']) AS cutoff,
               unnest([proba > 0.5, proba > 0.05]) AS predicted
        FROM {USABLE_PREDICTIONS}
    )
    GROUP BY run_id, cutoff
)
"""

ROC_AUC_BY_RUN = f"""
SELECT live.*, nullif(metrics.roc_auc, 'NaN') AS recorded_auc
FROM (
    SELECT run_id, sum(is_clicked)::BIGINT AS positives, sum(1 - is_clicked)::BIGINT AS negatives,
           {_AUC} AS roc_auc
    FROM (SELECT *, {_mid_rank("proba")} FROM {USABLE_PREDICTIONS}) GROUP BY run_id
) live
LEFT JOIN training_runs USING (run_id)
"""

ROC_CURVE = f"""
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
       tp / (tp + fp) AS precision
FROM (
    SELECT DISTINCT dense_rank() OVER falling AS position, proba,
           (sum(is_clicked) OVER falling)::BIGINT AS tp,
           (sum(1 - is_clicked) OVER falling)::BIGINT AS fp
    FROM {USABLE_PREDICTIONS} WINDOW falling AS (ORDER BY proba DESC)
)
"""

DAILY_LOG_LOSS = f"""
SELECT ts::DATE AS day, run_id,
       count(*) FILTER (usable) AS scored, count(*) FILTER (usable IS NOT TRUE) AS skipped,
       {LOG_LOSS} FILTER (usable) AS log_loss,
       avg(proba) FILTER (usable) AS mean_proba, avg(is_clicked) FILTER (usable) AS click_rate
FROM (SELECT *, is_clicked IN (0, 1) AND proba BETWEEN 0 AND 1 AS usable FROM serving_log)
GROUP BY day, run_id
"""

CALIBRATION_BY_DECILE = f"""
SELECT *, sum(clicks) OVER (PARTITION BY run_id ORDER BY decile)
              / nullif(sum(clicks) OVER (PARTITION BY run_id), 0) AS gain
FROM (
    SELECT run_id, (1 + 10 * (place - 1) // size)::INT AS decile, count(*) AS scored,
           sum(is_clicked)::BIGINT AS clicks, avg(proba) AS mean_proba,
           avg(is_clicked) AS click_rate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY proba DESC, auction_id) AS place,
               count(*) OVER (PARTITION BY run_id) AS size
        FROM {USABLE_PREDICTIONS}
    )
    GROUP BY run_id, decile
)
"""
