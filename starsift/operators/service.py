"""Traffic, error and latency metrics computed from the scoring service's call log.

The log can contain duplicate calls. Every report selects only the data it needs and then
deduplicates; after that only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
    window,
)

from starsift.bounded import create_small_dataframe
from starsift.functions.expressions import double_sql, finite_sql, compare_ratio
from starsift.functions.histograms import Buckets
from starsift.operators.requests import PREDICT
from starsift.schema import RATINGS

# Bucket boundaries of the service's histograms.
DURATION_BUCKETS = Buckets((0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0))
CONFIDENCE_BUCKETS = Buckets((0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99, 1.0))
HANDLER_BUCKETS = Buckets((0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0))

# The error types that dashboards show even before they first occur.
EXPECTED_ERRORS = ("model_not_loaded", "empty_input", "validation_error")

# Service level objectives (SLOs) and alert thresholds.
P95_TARGET_SEC = 0.5
P99_TARGET_SEC = 1.0
AVAILABILITY_TARGET = 0.995
ERROR_RATE_TARGET = 0.01
CRITICAL_ERROR_RATE = 0.05

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
STEP_SECONDS = 60
WINDOW_SECONDS = 300

VALID_DURATION_SQL = f"{finite_sql('duration_sec')} duration_sec"
# Maps each complete, finite probability array in a call to its predicted rating and confidence.
PREDICTIONS_SQL = f"""
    transform(
        filter(probs, p -> size(p) = {len(RATINGS)} AND forall(p, x -> {finite_sql('x')} IS NOT NULL)),
        p -> named_struct('rating', int(array_position(p, array_max(p))), 'confidence', array_max(p)))"""
# Emits each row twice: once for its endpoint and once for the service-wide total.
STACK_SCOPES_SQL = "stack(2, 'endpoint', endpoint, 'all', '*') AS (scope, endpoint)"

_SKETCH_ACCURACY = 10_000


def deduplicate_calls(calls: DataFrame, *exprs: str) -> DataFrame:
    """Select ``call_id`` and the given SQL expressions, then drop duplicate rows."""
    return calls.selectExpr("call_id", *exprs).distinct()


def sliding_window(time_col: str) -> Column:
    return window(time_col, f"{WINDOW_SECONDS} seconds", f"{STEP_SECONDS} seconds")


def _count_in_windows(
    calls: DataFrame, keys: Sequence[str], counts: Column, width: int
) -> DataFrame:
    """Compute the ``counts`` array per sliding window, pre-aggregating by minute to avoid replicating calls."""
    per_step = (
        calls.groupBy(window("called_at", f"{STEP_SECONDS} seconds"), *keys)
        .agg(counts.alias("counts"))
        .selectExpr("window.start step", *keys, "counts")
    )
    windows = per_step.groupBy(sliding_window("step"), *keys).agg(_sum_counts(width))
    return windows.selectExpr("window.start window_start", *keys, "counts")


def _sum_counts(width: int) -> Column:
    return expr(f"array({', '.join(f'sum(counts[{i}])' for i in range(width))}) counts")


def _latency_percentiles() -> list[Column]:
    return [
        DURATION_BUCKETS.quantile("counts", q).alias(f"{p}_sec")
        for p, q in PERCENTILES.items()
    ]


def request_counters(calls: DataFrame) -> DataFrame:
    labels = ("http_method", "endpoint", "status")
    by_labels = deduplicate_calls(calls, *labels, "called_at").groupBy(*labels)
    return by_labels.agg(
        expr("count(*) n_calls"), expr("max(called_at) last_called_at")
    )


def error_counters(calls: DataFrame) -> DataFrame:
    """Count errors by method, endpoint and type, including expected series with a count of 0."""
    labels = ("http_method", "endpoint", "error_type")
    expected_series = create_small_dataframe(
        calls.sparkSession,
        [("POST", PREDICT, error_type) for error_type in EXPECTED_ERRORS],
        "http_method string, endpoint string, error_type string",
    )
    return (
        deduplicate_calls(calls.filter("error_type IS NOT NULL"), *labels)
        .unionByName(expected_series, allowMissingColumns=True)
        .groupBy(*labels)
        .agg(
            expr("count(call_id) n_errors"),
            expr("bool_or(call_id IS NULL) is_expected"),
        )
    )


def latency_buckets(calls: DataFrame) -> DataFrame:
    """Compute the cumulative duration histogram for each method and endpoint."""
    return (
        deduplicate_calls(calls, "http_method", "endpoint", VALID_DURATION_SQL)
        .filter("duration_sec IS NOT NULL")
        .groupBy("http_method", "endpoint")
        .agg(
            DURATION_BUCKETS.count("duration_sec").alias("counts"),
            expr("count(*) n_total"),
            expr("sum(duration_sec) sum_sec"),
        )
        .select(
            "http_method",
            "endpoint",
            inline(DURATION_BUCKETS.labelled("counts")),
            "n_total",
            "sum_sec",
        )
    )


def prediction_histograms(calls: DataFrame) -> DataFrame:
    """Compute cumulative histograms of confidence (per prediction) and handler time (per call)."""
    observations = (
        deduplicate_calls(
            calls.filter("probs IS NOT NULL OR handler_sec IS NOT NULL"),
            f"{PREDICTIONS_SQL}.confidence confidences",
            f"{finite_sql('handler_sec')} handler_sec",
        )
        .selectExpr(
            "handler_sec", "posexplode_outer(confidences) AS (text_no, confidence)"
        )
        .selectExpr("confidence", "if(text_no > 0, NULL, handler_sec) handler_sec")
    )
    metrics = {"confidence": CONFIDENCE_BUCKETS, "handler_sec": HANDLER_BUCKETS}
    aggregates, histograms = [], []
    for name, buckets in metrics.items():
        aggregates += [
            buckets.count(name).alias(f"{name}_counts"),
            expr(f"sum({name}) {name}_sum"),
        ]
        histograms.append(
            struct(
                lit(name).alias("metric"),
                buckets.labelled(f"{name}_counts").alias("buckets"),
                expr(f"element_at({name}_counts, -1) n_total"),
                expr(f"coalesce({name}_sum, 0D) sum_observed"),
            )
        )
    per_metric = observations.agg(*aggregates).select(inline(array(*histograms)))
    return per_metric.selectExpr("metric", "inline(buckets)", "n_total", "sum_observed")


def sliding_latency(calls: DataFrame) -> DataFrame:
    """Estimate latency percentiles per endpoint and sliding window from histogram buckets."""
    durations = deduplicate_calls(
        calls, "called_at", "endpoint", VALID_DURATION_SQL
    ).filter("duration_sec IS NOT NULL")
    counts = DURATION_BUCKETS.count("duration_sec")
    return _count_in_windows(
        durations, ["endpoint"], counts, len(DURATION_BUCKETS.labels)
    ).select(
        "window_start",
        "endpoint",
        expr("element_at(counts, -1) n"),
        *_latency_percentiles(),
    )


def sliding_error_ratios(calls: DataFrame) -> DataFrame:
    """Compute each error type's share of its endpoint's calls per sliding window, with an alert level."""
    labels = ["endpoint", "error_type"]
    per_type = _count_in_windows(
        deduplicate_calls(calls, "called_at", *labels),
        labels,
        expr("array(count(*))"),
        width=1,
    ).selectExpr(
        "window_start",
        *labels,
        "counts[0] n_errors",
        "sum(counts[0]) OVER (PARTITION BY window_start, endpoint) n_calls",
    )
    errors = col("n_errors")
    total = col("n_calls")
    alert_level = (
        when(compare_ratio(errors, total, CRITICAL_ERROR_RATE) >= 0, "red")
        .when(compare_ratio(errors, total, ERROR_RATE_TARGET) >= 0, "yellow")
        .otherwise("green")
    )
    error_counts = per_type.filter("error_type IS NOT NULL")
    return error_counts.withColumns(
        {"error_ratio": errors / total, "level": alert_level}
    )


def approximate_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate latency and payload size percentiles per endpoint using mergeable sketches."""
    metrics = ["duration_sec", "request_bytes", "response_bytes"]
    percentiles_sql = ", ".join(map(double_sql, PERCENTILES.values()))
    return (
        deduplicate_calls(
            calls, "endpoint", *(f"{finite_sql(name)} {name}" for name in metrics)
        )
        .unpivot("endpoint", metrics, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("endpoint", "measure")
        .agg(
            expr("count(*) n"),
            expr(
                f"percentile_approx(value, array({percentiles_sql}), {_SKETCH_ACCURACY}) found"
            ),
        )
        .selectExpr(
            "endpoint",
            "measure",
            "n",
            *(f"found[{i}] {p}" for i, p in enumerate(PERCENTILES)),
        )
    )


def daily_service_levels(calls: DataFrame) -> DataFrame:
    """Compute daily per-endpoint and service-wide metrics, listing SLO violations in ``missed``."""
    per_endpoint = (
        deduplicate_calls(
            calls,
            "date(called_at) day",
            "endpoint",
            "error_type IS NOT NULL failed",
            VALID_DURATION_SQL,
        )
        .groupBy("day", "endpoint")
        .agg(
            expr("count(*) n_calls"),
            expr("count_if(failed) n_errors"),
            DURATION_BUCKETS.count("duration_sec").alias("counts"),
        )
    )
    daily_metrics = (
        per_endpoint.selectExpr(
            "day", STACK_SCOPES_SQL, "n_calls", "n_errors", "counts"
        )
        .groupBy("day", "scope", "endpoint")
        .agg(
            expr("sum(n_calls) n_calls"),
            expr("sum(n_errors) n_errors"),
            _sum_counts(len(DURATION_BUCKETS.labels)),
        )
        .selectExpr("*", "n_errors / n_calls error_rate", "1 - error_rate availability")
        .select("*", *_latency_percentiles())
    )
    errors = col("n_errors")
    total = col("n_calls")
    violations = {
        "p95": col("p95_sec") >= P95_TARGET_SEC,
        "p99": col("p99_sec") >= P99_TARGET_SEC,
        "availability": compare_ratio(total - errors, total, AVAILABILITY_TARGET) <= 0,
        "error_rate": compare_ratio(errors, total, ERROR_RATE_TARGET) >= 0,
    }
    missed_slos = array_compact(
        array(*(when(is_violated, slo) for slo, is_violated in violations.items()))
    )
    return daily_metrics.drop("counts").withColumn("missed", missed_slos)
