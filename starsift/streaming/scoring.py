"""Score a stream of prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.jobs.score import Scorer
from starsift.sources.keyed import KeyedTable
from starsift.sources.store import VersionedStore
from starsift.streaming.live import LiveTable, hour_partition_sql

RESPONSE_SCHEMA = """request_id bigint, received_at timestamp_ntz, verdict string,
                   predictions array<int>, min_confidence double"""


def answers(requests: DataFrame, scorer: Scorer, folder: str) -> LiveTable:
    """Store exactly one response or rejection per request, however late it is redelivered.

    Duplicate requests share a timestamp, so they are deduplicated against that hour's stored
    responses and the stream is stateless. Each micro-batch rewrites the affected hourly partitions,
    which keeps them compacted into a few files regardless of the number of batches.
    """

    def append_new_responses(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        new_requests_df = batch_df.dropDuplicates(["request_id"]).join(
            existing_df, "request_id", "left_anti"
        )
        return existing_df.unionByName(scorer.answer(new_requests_df))

    table = KeyedTable(
        VersionedStore(requests.sparkSession, folder),
        RESPONSE_SCHEMA,
        hour_partition_sql("received_at"),
        append_new_responses,
    )
    return LiveTable(
        requests,
        "append",
        folder,
        lambda batch_df, _: table.merge(batch_df),
        table.read,
    )
