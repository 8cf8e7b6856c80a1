"""Queries on the scoring service's API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.reports import report_service_levels
from starsift.operators import service
from starsift.runtime import scratch_dir
from starsift.sources.tables import load, table_path


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by method, endpoint and status."""
    return service.request_counters(load(spark, data_dir, "api_calls"))


def error_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by method, endpoint and type, zero-filling expected series with no errors."""
    return service.error_counters(load(spark, data_dir, "api_calls"))


def latency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative latency histogram per method and endpoint."""
    return service.latency_buckets(load(spark, data_dir, "api_calls"))


def prediction_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of prediction confidence and handler duration."""
    return service.prediction_histograms(load(spark, data_dir, "api_calls"))


def latency_quantiles_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles per endpoint over sliding five-minute windows."""
    return service.sliding_latency(load(spark, data_dir, "api_calls"))


def error_ratio_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error-to-call ratio by endpoint and error type over sliding five-minute windows."""
    return service.sliding_error_ratios(load(spark, data_dir, "api_calls"))


def approx_call_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of latency and payload sizes per endpoint."""
    return service.approximate_percentiles(load(spark, data_dir, "api_calls"))


def service_slo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the report of daily traffic, errors and latency against the SLOs."""
    return report_service_levels(
        spark, table_path(data_dir, "api_calls"), scratch_dir(spark, "service")
    )
