"""Shared utilities for running streaming queries and writing their output to tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from starsift.sources.keyed import KeyedTable
from starsift.sources.store import VersionedStore

log = logging.getLogger(__name__)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_REPORT_INTERVAL_SECONDS = 10


def hour_partition_sql(timestamp_col: str) -> str:
    """Return SQL for a timestamp's hourly partition value, the unit that most streaming tables rewrite."""
    return f"coalesce(replace(left(string({timestamp_col}), 13), ' ', 'T'), 'unknown')"


@contextmanager
def _stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the session settings for starting a streaming query.

    The state store defaults to RocksDB unless the session overrides it, since deduplication state outgrows the heap.
    """
    rocksdb_defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in rocksdb_defaults.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def deduplicate_within_batch(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by key within each Arrow batch, without state or a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so a row that is delivered millions of
    times would otherwise overload the task that handles its key. Only the keys are sent to Python.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]] = (
            True
        )
        return pa.array(mask)

    return stream_df.filter(is_first_occurrence.asNondeterministic()(key))


@dataclass(frozen=True)
class LiveTable:
    """A stream whose micro-batches are applied to the table in ``folder``, which ``read`` returns.

    Spark may replay the last micro-batch after a restart, so ``apply`` must be idempotent. The
    checkpoint is stored in the table's directory because the two must stay in sync.
    """

    stream: DataFrame
    output_mode: str
    folder: str
    apply: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or process the available data and stop.

        ``state_partitions`` defaults to the session's shuffle partitions. The first run fixes it
        for the lifetime of the checkpoint, so size it for the expected peak load.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_cached)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
        )
        with _stream_settings(self.stream.sparkSession, state_partitions):
            return writer.start()

    def run(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> int:
        """Run the query until it terminates. Log and return the number of late rows dropped by the watermark."""
        query = self.start(trigger_interval, state_partitions)
        total_dropped = 0
        last_logged_id = -1
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                num_dropped = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if num_dropped and progress.batchId > last_logged_id:
                    log.warning(
                        "Batch %d dropped %d rows that came after the horizon.",
                        progress.batchId,
                        num_dropped,
                    )
                    total_dropped = total_dropped + num_dropped
                    last_logged_id = progress.batchId
        return total_dropped

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data and return the table."""
        self.run(state_partitions=state_partitions)
        return self.read()

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        # count() fully consumes every partition exactly once, which triggers its state store commit.
        batch_df.persist().count()
        try:
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def materialize_aggregate(
    aggregate_df: DataFrame,
    folder: str,
    key: Sequence[str],
    period: str,
    finish: Callable[[DataFrame], DataFrame],
    schema: str,
) -> LiveTable:
    """Materialize a streaming aggregate, upserting only the groups that each micro-batch changed.

    ``finish`` receives all rows of the affected partitions and derives the remaining ``schema`` columns.
    """

    def upsert_groups(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(updates_df, list(key), "left_anti").select(
            updates_df.columns
        )
        return finish(unchanged_df.unionByName(updates_df))

    table = KeyedTable(
        VersionedStore(aggregate_df.sparkSession, folder), schema, period, upsert_groups
    )
    return LiveTable(
        aggregate_df,
        "update",
        folder,
        lambda updates_df, _: table.merge(updates_df),
        table.read,
    )
