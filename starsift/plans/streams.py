"""Streaming queries that process all available rows of a table and return the output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.tasks import TASK_KEY
from starsift.plans.serving import load_saved_scorer
from starsift.runtime import scratch_dir
from starsift.schema import TABLE_SCHEMAS
from starsift.sources import files
from starsift.sources.tables import load, read_stream, table_path
from starsift.streaming import drift, scoring, service, tasks
from starsift.streaming.live import LiveTable

_BYTES_PER_STATE_PARTITION = 1 << 30


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def _run_calls_stream(
    spark: SparkSession,
    data_dir: str,
    build_table: Callable[[DataFrame, str], LiveTable],
) -> DataFrame:
    """Stream ``api_calls`` to completion. The input is bounded, so state partitions can be sized to it."""
    input_bytes = files.size_in_bytes(spark, table_path(data_dir, "api_calls"))
    state_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_STATE_PARTITION
    )
    return build_table(
        _read_table_stream(spark, data_dir, "api_calls"),
        scratch_dir(spark, build_table.__name__),
    ).catch_up(state_partitions)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, returning one response or rejection per request."""
    requests_df = _read_table_stream(spark, data_dir, "score_requests")
    return scoring.answers(
        requests_df, load_saved_scorer(spark, data_dir), scratch_dir(spark, "answers")
    ).catch_up()


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput in one-minute windows, per endpoint and overall."""
    return _run_calls_stream(spark, data_dir, service.request_rates)


def stream_error_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each error type over sliding five-minute windows."""
    return _run_calls_stream(spark, data_dir, service.error_mix)


def stream_slo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the service's alert state over sliding five-minute windows."""
    return _run_calls_stream(spark, data_dir, service.alerts)


def stream_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction count and mean confidence by model and predicted rating."""
    return _run_calls_stream(spark, data_dir, service.label_distribution)


def stream_upsert_task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert task events and return the latest duration and status of each task execution."""
    task_states = tasks.task_states(
        _read_table_stream(spark, data_dir, "task_events"), scratch_dir(spark, "tasks")
    )
    return task_states.catch_up().select(
        *TASK_KEY, "event_id", "duration_sec", "status"
    )


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative feature drift of streamed val and test rows against fixed train bins."""
    train_df = load(spark, data_dir, "split_rows").filter("split = 'train'")
    stream_df = _read_table_stream(spark, data_dir, "split_rows").filter(
        "split IN ('val', 'test')"
    )
    return drift.running_drift(
        stream_df, train_df, scratch_dir(spark, "running-drift")
    ).catch_up()
