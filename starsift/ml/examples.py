"""Labelled examples for training and evaluating models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.operators.statistics import common_features
from starsift.schema import RATINGS

# Partition count and size grow together, with rows per partition rising from the first value to the second.
_FIRST_TASK_ROWS = 500
_FULL_TASK_ROWS = 200_000


@dataclass(frozen=True)
class Examples:
    """A cached DataFrame and its row count."""

    rows: DataFrame
    count: int


def labelled(rows: DataFrame) -> DataFrame:
    """Filter to rows with non-null text and a valid rating, and select the columns that models use."""
    optional_cols = [name for name in ("split", "embedding") if name in rows.columns]
    valid_df = rows.filter(
        col("review_text").isNotNull() & col("overall").isin(*RATINGS)
    )
    return valid_df.selectExpr(
        "example_id",
        "review_text",
        "int(overall) overall",
        *common_features(rows),
        *optional_cols,
    )


@contextmanager
def held(
    rows: DataFrame,
    count: int | None = None,
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[Examples]:
    """Cache ``rows``, plus any columns added by ``extend``, for repeated passes within the context.

    Rows are partitioned and sorted by ``example_id``, and the partition count depends only on the
    row count. A seeded fit is therefore independent of both the storage layout and the cluster.
    """
    count = rows.count() if count is None else count
    n_partitions = max(
        1, math.isqrt(count // _FIRST_TASK_ROWS), count // _FULL_TASK_ROWS
    )
    rows = rows.repartition(n_partitions, "example_id").sortWithinPartitions(
        "example_id"
    )
    rows = (extend(rows) if extend else rows).persist()
    try:
        yield Examples(rows, count)
    finally:
        rows.unpersist()
