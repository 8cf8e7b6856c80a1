"""Derive the latest state of each task execution from scheduler events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

TASK_KEY = ("dag_id", "task_id", "execution_date")
TASK_STATE_SCHEMA = """
    dag_id string, task_id string, execution_date timestamp_ntz, duration_sec decimal(10,2),
    status string, created_at timestamp_ntz, logged_at timestamp_ntz, event_id bigint"""


def rejected_events(events: DataFrame) -> DataFrame:
    """Return events whose task key is incomplete because ``execution_date`` is null."""
    return events.filter("execution_date IS NULL")


def events_to_states(events: DataFrame) -> DataFrame:
    """Convert each event that has an ``execution_date`` to a task state record."""
    return events.filter("execution_date IS NOT NULL").selectExpr(
        *TASK_KEY,
        "cast(coalesce(duration_sec, 0) AS decimal(10,2)) duration_sec",
        "coalesce(nullif(status, ''), 'success') status",
        "logged_at created_at",
        "logged_at",
        "event_id",
    )


def merge_latest_states(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert task states, keeping the latest logged state and the earliest ``created_at`` per key.

    Using only max and min makes the merge idempotent and independent of update order or batching.
    It also lets Spark partially aggregate frequently retried tasks before the shuffle.
    """
    return (
        existing.unionByName(updates)
        .groupBy(*TASK_KEY)
        .agg(
            expr("max(struct(logged_at, event_id, duration_sec, status)) latest"),
            expr("min(created_at) created_at"),
        )
        .select(*TASK_KEY, "latest.*", "created_at")
    )
