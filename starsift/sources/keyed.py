"""Persisted tables with one row per key, maintained by upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.sources.store import VersionedStore


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by calendar period; a merge rewrites only the affected partitions.

    ``period`` is a SQL expression that derives the partition value from the key columns. ``resolve``
    takes the existing rows of the affected partitions and the updates, and returns the merged rows.
    """

    store: VersionedStore
    schema: str
    period: str
    resolve: Callable[[DataFrame, DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.store.read(self.schema)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows by key, creating the table if it does not exist."""
        with self.store.publish(keep_others=True) as version_dir:
            existing_df = self.store.read(self.schema, self._touched_by(updates_df))
            merged_df = self.resolve(existing_df, updates_df).selectExpr(
                *existing_df.columns, f"{self.period} period"
            )
            merged_df.hint("rebalance", "period").write.partitionBy("period").parquet(
                version_dir
            )

    def _touched_by(self, updates_df: DataFrame) -> list[str]:
        existing_entries = list(self.store.entries())
        if not existing_entries:
            return []
        entries_df = updates_df.selectExpr(f"concat('period=', {self.period}) entry")
        return [
            row.entry
            for row in entries_df.filter(col("entry").isin(existing_entries))
            .distinct()
            .collect()
        ]
