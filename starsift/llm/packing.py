"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each chunk longer than half a sequence opens a new one. Supersteps then run until all chunks are packed:

1. Range-sort pending chunks together with the *gaps* (free space) of open sequences, largest first.
2. A sequential sweep in that order would push gaps onto a stack, whose top is each chunk's best
   fit: the smallest free gap that can hold it. The stack height at any row can be derived from the
   row's rank and the per-range size counts, so all ranges are swept in parallel.
3. Match each chunk to the gap last pushed at its height. When chunks compete for a gap, the first
   by rank is assigned to it and the rest are assigned to the next larger gaps.
4. Shrink each gap by the size of its assigned chunks. Unmatched chunks remain pending.

New sequences are opened only when a lower bound proves them necessary. A gap is pushed once for
each copy of the largest pending chunk it could hold, so very small chunks need few supersteps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lag,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from starsift.bounded import create_small_dataframe
from starsift.llm.arrays import to_binary_array, sizes_to_offsets, positions_in_runs
from starsift.llm.frames import select_id_and_text, stored, deduplicate_by_doc_id
from starsift.llm.tokenizing import TextEncoder
from starsift.runtime import checkpoint

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into ``(doc_id, piece, start, length, ids)`` chunks.

    Only documents longer than ``capacity`` are split, with the remainder in the first chunk. ``ids``
    holds little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    encoder = TextEncoder(tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encoder.encode(batches, end_id):
            n_extra_chunks, first_chunk_last_idx = np.divmod(
                np.diff(doc_offsets) - 1, capacity
            )
            doc_idx = np.repeat(np.arange(len(batch)), n_extra_chunks + 1)
            chunk_idx = positions_in_runs(doc_idx)
            lengths = np.where(
                chunk_idx == 0, first_chunk_last_idx[doc_idx] + 1, capacity
            )
            chunk_offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                    "length": lengths,
                    "ids": to_binary_array(token_ids.astype("<u4"), chunk_offsets),
                }
            )

    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk with a ``length`` from 1 to ``capacity``.

    Chunks in a sequence are contiguous from offset 0. Sequence ids are arbitrary, and chunks of
    equal length are interchangeable. Every row is packed, including duplicates. Existing ``sequence_id``
    and ``offset`` columns are replaced; all others are preserved. An invalid length raises an error.
    """
    is_valid_length = col("length").between(1, capacity)
    size = when(is_valid_length, col("length")).otherwise(
        raise_error(f"Piece lengths must be 1 to {capacity}.")
    )
    indexed_chunks = stored(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("id"),
            size.cast("long").alias("size"),
            struct("*").alias("piece"),
        ),
        "pieces",
    )
    is_long = f"2 * size > {capacity}"
    assignment_dfs = [
        indexed_chunks.filter(is_long).selectExpr("id", "id sequence_id", "0L offset")
    ]
    pending = indexed_chunks.selectExpr(
        "id", f"{is_long} is_gap", f"least(size, {capacity} - size) size"
    )
    next_id, n_pending_chunks = indexed_chunks.selectExpr(
        "max(id) + 1", f"count_if(NOT {is_long})"
    ).first()

    while n_pending_chunks:
        ranked = _range_sort(pending.filter("size > 0"))
        stack = _Stack.of(_count_runs(ranked), capacity)
        step_result = checkpoint(
            _fill_gaps(_sweep(ranked, stack, next_id, capacity), capacity)
        )
        assignment_dfs.append(
            step_result.filter("offset IS NOT NULL").select(
                "id", "sequence_id", "offset"
            )
        )
        pending = step_result.filter("offset IS NULL").select("id", "is_gap", "size")
        # Each unmatched chunk popped an empty stack, taking the minimum height one further below zero.
        next_id = next_id + stack.n_opened
        n_pending_chunks = max(0, -stack.lowest)

    assignments = reduce(DataFrame.unionByName, assignment_dfs)
    return indexed_chunks.join(assignments, "id").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build ``(sequence_id, doc_ids, lengths, ids)`` from packed chunks, which must include the ``ids`` column."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id doc_ids",
            "pieces.length lengths",
            "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids)) ids",
        )
    )


def _range_sort(df: DataFrame) -> DataFrame:
    """Sort by descending size, adding a ``range`` partition id and a ``rank`` that is consecutive within each range."""
    sort_keys = [desc("size"), desc("is_gap"), "id"]
    rank_columns = {
        "range": spark_partition_id(),
        "rank": monotonically_increasing_id(),
    }
    return checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(rank_columns)
    )


class _Run(NamedTuple):
    """A run of equal-sized gaps or chunks in one range partition, with consecutive ranks starting at ``first``."""

    first: int
    range: int
    is_gap: bool
    size: int
    n: int


def _count_runs(ranked: DataFrame) -> list[_Run]:
    """Collect the runs in sweep order. The result is bounded by one run per range plus two per size."""
    runs = ranked.groupBy("range", "is_gap", "size").agg(
        F.min("rank").alias("first"), count("*").alias("n")
    )
    return sorted(_Run(**run.asDict()) for run in runs.collect())


def _min_new_sequences(runs: list[_Run], capacity: int) -> int:
    """Return a lower bound on the new sequences needed, based on the pending chunks' total size and count."""
    chunk_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        (gap_counts if run.is_gap else chunk_counts)[run.size] += run.n

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    excess_tokens = reverse_cumsum(
        (chunk_counts - gap_counts) * np.arange(capacity + 1)
    ).max()
    cumulative_chunks = reverse_cumsum(chunk_counts)
    cumulative_gaps = reverse_cumsum(gap_counts)
    lower_bound = max(0, math.ceil(excess_tokens / capacity))
    for size in np.flatnonzero(chunk_counts):
        excess_chunks = cumulative_chunks[size] - cumulative_gaps[size::size].sum()
        lower_bound = max(lower_bound, math.ceil(excess_chunks / (capacity // size)))
    return lower_bound


class _Stack(NamedTuple):
    """Precomputed stack heights for one sweep.

    The stack starts with ``n_opened`` empty sequences, each pushed ``opening_pushes`` times. ``steps``
    holds each run with its starting height and the height change per row. Gaps too small for any
    pending chunk are omitted, which closes their sequences.
    """

    n_opened: int
    opening_pushes: int
    steps: list[tuple[_Run, int, int]]

    @classmethod
    def of(cls, runs: list[_Run], capacity: int) -> _Stack:
        chunk_sizes = [run.size for run in runs if not run.is_gap]
        min_size = min(chunk_sizes)
        max_size = max(chunk_sizes)
        stack = cls(_min_new_sequences(runs, capacity), capacity // max_size, [])
        height = stack.n_opened * stack.opening_pushes
        for run in runs:
            if run.size >= min_size:
                delta = max(1, run.size // max_size) if run.is_gap else -1
                stack.steps.append((run, height, delta))
                height += run.n * delta
        return stack

    @property
    def lowest(self) -> int:
        """The minimum stack height after any chunk is processed."""
        return min(
            start_height - run.n
            for run, start_height, _ in self.steps
            if not run.is_gap
        )


def _sweep(ranked: DataFrame, stack: _Stack, next_id: int, capacity: int) -> DataFrame:
    """Return gaps and chunks with their matched ``gap``. Gaps match themselves; unmatched chunks get null."""
    spark = ranked.sparkSession
    steps = create_small_dataframe(
        spark,
        [(*run, start_height, delta) for run, start_height, delta in stack.steps],
        "first long, range int, is_gap boolean, size long, n long, before long, change long",
    )
    existing_rows = ranked.join(
        broadcast(steps), ["range", "is_gap", "size"]
    ).selectExpr(
        "id",
        "is_gap",
        "size",
        "rank",
        "change",
        "before + (rank - first + 1) * change height",
    )
    n_pushes = stack.opening_pushes
    new_gaps = spark.range(stack.n_opened).selectExpr(
        f"{next_id} + id",
        "true",
        f"{capacity}L",
        "-1L",
        f"{n_pushes}L",
        f"(id + 1) * {n_pushes}",
    )
    all_rows = existing_rows.union(new_gaps)

    # Skip pushes below the minimum height reached by any chunk, since they would never be popped.
    push_levels = f"sequence(greatest(height - change + 1, least(height, {stack.lowest + 1})), height)"
    levels = all_rows.withColumn(
        "level", explode(expr(f"if(is_gap, {push_levels}, array(height + 1))"))
    )
    # Pushes and pops alternate within a level, so each window partition has at most two rows per size.
    gap_struct = when(col("is_gap"), struct("id", "size"))
    previous_gap = lag(gap_struct).over(Window.partitionBy("level").orderBy("rank"))
    return levels.withColumn("gap", coalesce(gap_struct, previous_gap)).filter(
        "NOT is_gap OR level = height"
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign an ``offset`` to each matched chunk and reduce each gap's ``size`` by the total size of its chunks."""
    gap_window = Window.partitionBy(coalesce("gap.id", "id")).orderBy("is_gap", "rank")
    return matched.withColumn(
        "taken", F.sum(expr("if(is_gap, 0, size)")).over(gap_window)
    ).selectExpr(
        "id",
        "is_gap",
        "if(is_gap, size - taken, size) size",
        "gap.id sequence_id",
        f"if(is_gap, NULL, {capacity} - gap.size + taken - size) offset",
    )
