"""Streaming metrics for the scoring service, computed from a stream of its calls.

By default there is no watermark, so deduplication and window state is retained indefinitely.
A deployment with known delays can pass a watermark delay as ``horizon``, such as "3 hours":
older state is evicted and calls arriving behind the watermark are dropped.
``LiveTable.run`` counts and logs the dropped calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, window

from starsift.functions.expressions import finite_sql, compare_ratio
from starsift.operators import service
from starsift.operators.requests import PREDICT
from starsift.streaming.live import (
    LiveTable,
    hour_partition_sql,
    materialize_aggregate,
    deduplicate_within_batch,
)

_HOUR_PARTITION = hour_partition_sql("window_start")


def _deduplicate_call_stream(
    calls: DataFrame, horizon: str | None, *select_exprs: str
) -> DataFrame:
    """Select the given SQL expressions and deduplicate the calls.

    ``called_at`` is converted from TIMESTAMP_NTZ to TIMESTAMP, which watermarks require.
    """
    epoch_seconds_sql = "cast(called_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6))"
    projected_df = deduplicate_within_batch(
        calls.selectExpr(
            "call_id",
            f"timestamp_seconds({epoch_seconds_sql}) called_at",
            *select_exprs,
        ),
        "call_id",
    )
    if horizon:
        projected_df = projected_df.withWatermark("called_at", horizon)
    return projected_df.dropDuplicates(["call_id", "called_at"])


def _with_window_start(windows: DataFrame) -> DataFrame:
    window_start_sql = (
        "TIMESTAMP_NTZ '1970-01-01' + unix_seconds(window.start) * INTERVAL 1 SECOND"
    )
    return windows.selectExpr(f"{window_start_sql} window_start", "* EXCEPT (window)")


def request_rates(
    calls: DataFrame, folder: str, horizon: str | None = None
) -> LiveTable:
    """Count calls per minute for each endpoint and for the whole service."""
    counts_df = (
        _deduplicate_call_stream(calls, horizon, "endpoint")
        .selectExpr("called_at", service.STACK_SCOPES_SQL)
        .groupBy(
            window("called_at", f"{service.STEP_SECONDS} seconds"), "scope", "endpoint"
        )
        .agg(expr("count(*) n_calls"))
    )
    return materialize_aggregate(
        _with_window_start(counts_df),
        folder,
        key=["window_start", "scope", "endpoint"],
        period=_HOUR_PARTITION,
        finish=lambda df: df.withColumn(
            "per_second", col("n_calls") / service.STEP_SECONDS
        ),
        schema="""window_start timestamp_ntz, scope string, endpoint string, n_calls bigint,
                  per_second double""",
    )


def error_mix(calls: DataFrame, folder: str, horizon: str | None = None) -> LiveTable:
    """Compute each error type's rate and share of all errors per sliding window."""
    counts_df = (
        _deduplicate_call_stream(
            calls.filter("error_type IS NOT NULL"), horizon, "error_type"
        )
        .groupBy(service.sliding_window("called_at"), "error_type")
        .agg(expr("count(*) n_errors"))
    )
    return materialize_aggregate(
        _with_window_start(counts_df),
        folder,
        key=["window_start", "error_type"],
        period=_HOUR_PARTITION,
        finish=lambda df: df.selectExpr(
            "*",
            f"n_errors / {service.WINDOW_SECONDS} per_second",
            "n_errors / sum(n_errors) OVER (PARTITION BY window_start) share_of_errors",
        ),
        schema="""window_start timestamp_ntz, error_type string, n_errors bigint, per_second double,
                  share_of_errors double""",
    )


def _with_alert(windows: DataFrame) -> DataFrame:
    n_errors = col("n_errors")
    n_calls = col("n_calls")
    alert = (
        when(
            compare_ratio(n_errors, n_calls, service.CRITICAL_ERROR_RATE) > 0,
            "critical",
        )
        .when(col("predict_p99_sec") > service.P99_TARGET_SEC, "warning")
        .otherwise("ok")
    )
    return windows.withColumns({"error_ratio": n_errors / n_calls, "alert": alert})


def alerts(calls: DataFrame, folder: str, horizon: str | None = None) -> LiveTable:
    """Compute the alert state per sliding window from the error ratio and p99 prediction latency."""
    predict_sec_sql = (
        f"if(endpoint = '{PREDICT}', {finite_sql('duration_sec')}, NULL) predict_sec"
    )
    metrics_df = (
        _deduplicate_call_stream(
            calls, horizon, "error_type IS NOT NULL failed", predict_sec_sql
        )
        .groupBy(service.sliding_window("called_at"))
        .agg(
            expr("count(*) n_calls"),
            expr("count_if(failed) n_errors"),
            service.DURATION_BUCKETS.count("predict_sec").alias("counts"),
        )
        .withColumn(
            "predict_p99_sec", service.DURATION_BUCKETS.quantile("counts", 0.99)
        )
        .drop("counts")
    )
    return materialize_aggregate(
        _with_window_start(metrics_df),
        folder,
        key=["window_start"],
        period=_HOUR_PARTITION,
        finish=_with_alert,
        schema="""window_start timestamp_ntz, n_calls bigint, n_errors bigint, error_ratio double,
                  predict_p99_sec double, alert string""",
    )


def label_distribution(
    calls: DataFrame, folder: str, horizon: str | None = None
) -> LiveTable:
    """Compute the count, share and mean confidence of each predicted rating per model."""
    model_name_sql = "coalesce(model_name, 'unknown') model_name"
    predictions_sql = f"{service.PREDICTIONS_SQL} predictions"
    counts_df = (
        _deduplicate_call_stream(
            calls.filter("probs IS NOT NULL"), horizon, model_name_sql, predictions_sql
        )
        .selectExpr("model_name", "inline(predictions)")
        .groupBy("model_name", "rating")
        .agg(expr("count(*) n_predictions"), expr("avg(confidence) mean_confidence"))
    )
    return materialize_aggregate(
        counts_df,
        folder,
        key=["model_name", "rating"],
        period="'all'",
        finish=lambda df: df.selectExpr(
            "*", "sum(n_predictions) OVER (PARTITION BY model_name) n_model_total"
        ).selectExpr("*", "n_predictions / n_model_total share"),
        schema="""model_name string, rating int, n_predictions bigint, mean_confidence double,
                  n_model_total bigint, share double""",
    )
