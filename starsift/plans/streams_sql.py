"""The final tables of :mod:`starsift.plans.streams`, stated in DuckDB's SQL."""

from starsift.plans.drift_sql import drift_scores
from starsift.plans.service_sql import CALLS_CTE, latency_percentiles_sql
from starsift.plans.serving_sql import SCORED_REQUESTS_CTE

STREAM_SCORE_REQUESTS = f"""{SCORED_REQUESTS_CTE}
    SELECT request_id, received_at, verdict, predictions, min_confidence
    FROM screened LEFT JOIN (
        SELECT request_id, list(predicted ORDER BY text_no) AS predictions, min(confidence) AS min_confidence
        FROM scored GROUP BY ALL) USING (request_id)"""

STREAM_REQUEST_RATE = f"""{CALLS_CTE}
    SELECT date_trunc('minute', called_at) AS window_start, scope, endpoint,
           count(*) AS n_calls, count(*) / 60 AS per_second
    FROM scoped GROUP BY ALL"""

STREAM_ERROR_MIX = f"""{CALLS_CTE}
    SELECT window_start, error_type, count(*) AS n_errors, count(*) / 300 AS per_second,
           count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share_of_errors
    FROM windowed WHERE error_type IS NOT NULL GROUP BY window_start, error_type"""

STREAM_SLO_ALERTS = f"""{CALLS_CTE},
    predict_calls AS (FROM windowed WHERE endpoint = '/predict')
    SELECT window_start, n_calls, n_errors, n_errors / n_calls AS error_ratio, p99_sec AS predict_p99_sec,
           CASE WHEN n_errors * 20 > n_calls THEN 'critical' WHEN p99_sec > 1 THEN 'warning' ELSE 'ok' END AS alert
    FROM (SELECT window_start, count(*) AS n_calls, count(error_type) AS n_errors FROM windowed GROUP BY ALL)
    LEFT JOIN ({latency_percentiles_sql('predict_calls', 'window_start')}) USING (window_start)"""

STREAM_LABEL_DISTRIBUTION = f"""{CALLS_CTE}
    SELECT *, sum(n_predictions) OVER (PARTITION BY model_name)::BIGINT AS n_model_total,
           n_predictions / n_model_total AS share
    FROM (SELECT coalesce(model_name, 'unknown') AS model_name, rating,
                 count(*) AS n_predictions, avg(confidence) AS mean_confidence
          FROM predictions GROUP BY ALL)"""

TASK_STATES = """
    SELECT dag_id, task_id, execution_date, event_id,
           round(coalesce(duration_sec, 0), 2)::DECIMAL(10, 2) AS duration_sec,
           coalesce(nullif(status, ''), 'success') AS status, min(logged_at) OVER task AS created_at
    FROM task_events WHERE execution_date IS NOT NULL
    WINDOW task AS (PARTITION BY dag_id, task_id, execution_date)
    QUALIFY row_number() OVER (task ORDER BY logged_at DESC, event_id DESC) = 1"""

STREAM_UPSERT_TASK_METRICS = f"SELECT * EXCLUDE (created_at) FROM ({TASK_STATES})"

STREAM_FEATURE_DRIFT = f"""
    WITH {drift_scores("SELECT 0 AS grp, feature, x FROM long WHERE split IN ('val', 'test')")}
    SELECT feature, n_actual, psi, drift, psi > 0.1 AS retrain FROM drift_scores"""
