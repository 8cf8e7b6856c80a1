"""Upsert a stream of task events into the task table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.jobs.history import merge_task_events, task_table
from starsift.streaming.live import LiveTable


def task_states(events: DataFrame, folder: str) -> LiveTable:
    """Track the latest duration and status of each task execution.

    The merge handles duplicate and out-of-order events, so the stream is stateless.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_task_events(batch_df, folder)

    return LiveTable(
        events,
        "append",
        folder,
        merge_batch,
        task_table(events.sparkSession, folder).read,
    )
