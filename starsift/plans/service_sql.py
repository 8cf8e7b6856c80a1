"""The results of :mod:`starsift.plans.service`, stated in DuckDB's SQL."""

from starsift.operators.service import (
    CONFIDENCE_BUCKETS,
    DURATION_BUCKETS,
    HANDLER_BUCKETS,
)

CALLS_CTE = """
    WITH calls AS (SELECT DISTINCT ON (call_id) * FROM api_calls),
    windowed AS (
        SELECT *, date_trunc('minute', called_at) - to_minutes(unnest(range(5))) AS window_start FROM calls),
    scoped AS (
        SELECT *, 'endpoint' AS scope FROM calls UNION ALL SELECT * REPLACE ('*' AS endpoint), 'all' FROM calls),
    predictions AS (
        SELECT model_name, list_max(p) AS confidence, list_position(p, list_max(p)) AS rating
        FROM (SELECT model_name, unnest(probs) AS p FROM calls)
        WHERE len(p) = 5 AND len([x FOR x IN p IF isfinite(x)]) = 5)"""


def latency_percentiles_sql(calls_table: str, group_key: str) -> str:
    """Build SQL for each group's count ``n`` of finite durations and histogram-based percentiles."""
    upper_bounds = [*DURATION_BUCKETS.edges, DURATION_BUCKETS.edges[-1]]
    percentile_exprs = ", ".join(
        f"""arg_min(low + (high - low) * ({percentile} * n - 100 * earlier) / (100 * (upto - earlier)), edge)
                FILTER (100 * upto >= {percentile} * n) AS p{percentile}_sec"""
        for percentile in (50, 95, 99)
    )
    return f"""
        SELECT {group_key}, max(n) AS n, {percentile_exprs}
        FROM (SELECT *, lag(upto, 1, 0) OVER (PARTITION BY {group_key} ORDER BY edge) AS earlier
              FROM (SELECT {group_key}, edge, low, high, count(*) AS n, count(*) FILTER (duration_sec <= edge) AS upto
                    FROM (SELECT {group_key}, duration_sec, unnest({DURATION_BUCKETS.labels})::DOUBLE AS edge,
                                 unnest({[0, *DURATION_BUCKETS.edges]})::DOUBLE AS low,
                                 unnest({upper_bounds})::DOUBLE AS high
                          FROM {calls_table} WHERE isfinite(duration_sec))
                    GROUP BY ALL))
        GROUP BY {group_key}"""


def _histogram_sql(metric: str, bucket_labels: list[str], table: str) -> str:
    return f"""
        SELECT '{metric}' AS metric, le,
               (SELECT count(*) FROM {table} WHERE isfinite({metric}) AND {metric} <= le::DOUBLE) AS n_at_most,
               (SELECT count(*) FROM {table} WHERE isfinite({metric})) AS n_total,
               (SELECT coalesce(sum({metric}), 0) FROM {table} WHERE isfinite({metric})) AS sum_observed
        FROM unnest({bucket_labels}) edges(le)"""


REQUEST_COUNTERS = f"""{CALLS_CTE}
    SELECT http_method, endpoint, status, count(*) AS n_calls, max(called_at) AS last_called_at
    FROM calls GROUP BY ALL"""

ERROR_COUNTERS = f"""{CALLS_CTE}
    SELECT http_method, endpoint, error_type, coalesce(n, 0) AS n_errors, coalesce(expected, false) AS is_expected
    FROM (SELECT http_method, endpoint, error_type, count(*) AS n FROM calls
          WHERE error_type IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT 'POST' AS http_method, '/predict' AS endpoint, true AS expected,
                      unnest(['model_not_loaded', 'empty_input', 'validation_error']) AS error_type
              ) USING (http_method, endpoint, error_type)"""

LATENCY_BUCKETS = f"""{CALLS_CTE}
    SELECT http_method, endpoint, le, count(*) FILTER (duration_sec <= le::DOUBLE) AS n_at_most,
           count(*) AS n_total, sum(duration_sec) AS sum_sec
    FROM (SELECT *, unnest({DURATION_BUCKETS.labels}) AS le FROM calls WHERE isfinite(duration_sec))
    GROUP BY ALL"""

PREDICTION_HISTOGRAMS = f"""{CALLS_CTE}
    {_histogram_sql('confidence', CONFIDENCE_BUCKETS.labels, 'predictions')}
    UNION ALL
    {_histogram_sql('handler_sec', HANDLER_BUCKETS.labels, 'calls')}"""

LATENCY_QUANTILES_SLIDING = (
    f"{CALLS_CTE} {latency_percentiles_sql('windowed', 'window_start, endpoint')}"
)

ERROR_RATIO_BY_TYPE = f"""{CALLS_CTE}
    SELECT *, n_errors / n_calls AS error_ratio,
           CASE WHEN n_errors * 20 >= n_calls THEN 'red' WHEN n_errors * 100 >= n_calls THEN 'yellow'
                ELSE 'green' END AS level
    FROM (SELECT window_start, endpoint, error_type, count(*) AS n_errors FROM windowed
          WHERE error_type IS NOT NULL GROUP BY ALL)
    JOIN (SELECT window_start, endpoint, count(*) AS n_calls FROM windowed GROUP BY ALL)
    USING (window_start, endpoint)"""

SERVICE_SLO_REPORT = f"""{CALLS_CTE},
    daily AS (SELECT *, called_at::DATE AS day FROM scoped)
    SELECT day, scope, endpoint, n_calls, n_errors, n_errors / n_calls AS error_rate,
           1 - error_rate AS availability, p50_sec, p95_sec, p99_sec,
           list_filter([if(p95_sec >= 0.5, 'p95', NULL), if(p99_sec >= 1, 'p99', NULL),
                        if(n_errors * 200 >= n_calls, 'availability', NULL),
                        if(n_errors * 100 >= n_calls, 'error_rate', NULL)], lambda t: t IS NOT NULL) AS missed
    FROM (SELECT day, scope, endpoint, count(*) AS n_calls, count(error_type) AS n_errors FROM daily GROUP BY ALL)
    LEFT JOIN ({latency_percentiles_sql('daily', 'day, scope, endpoint')}) USING (day, scope, endpoint)"""
