"""Exact substring deduplication using a depth-limited radix sort of suffixes.

A *window* is the first ``min_bytes`` bytes of a suffix. After a most-significant-digit radix sort
to that depth, the suffixes that are still tied are exactly the repeated windows.

One row per suffix would be many times the size of the corpus, so suffixes are shuffled in groups:

1. Each window has an *anchor*, a short substring determined only by the window's content.
   Consecutive windows with the same anchor form a *segment*. The anchor is the first radix digit
   and partitions segments into buckets, so equal windows are always in the same bucket.
2. Buckets are counted using only anchor hashes. A segment in a singleton bucket is unique and
   is never shuffled. Identical segments are deduplicated before the shuffle.
3. Oversized buckets are split on further digits, the bytes around the anchor, until small enough.
4. Tasks finish sorting each bucket locally, eight bytes per pass.

Hashes only select candidates for comparison. Every duplicate is verified on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit

from starsift.bounded import broadcast_if_small
from starsift.llm.arrays import (
    sizes_to_offsets,
    split_batches_by_bytes,
    expand_ranges,
    positions_in_runs,
    to_byte_buffer,
    run_start_mask,
    align_batches_to_groups,
)
from starsift.llm.frames import (
    attach,
    select_id_and_text,
    stored,
    deduplicate_by_doc_id,
)

MIN_BYTES = 400
MAX_BUCKET_SEGMENTS = 512

# Long documents are split into overlapping blocks of this many windows.
_BLOCK_WINDOWS = 1 << 16
_POSITION_BITS = 24
_SORT_BATCH_SIZE = 1 << 17
_FAN_OUT = 7


class _Segments(NamedTuple):
    """Parallel arrays of each segment's block index, start offset, window count, anchor offset and anchor hash."""

    block: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray


def _anchor_bytes(min_bytes: int) -> int:
    return max(min(8, min_bytes), min_bytes // 6)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a big-endian integer."""
    return np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _find_segments(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> _Segments:
    """Group windows into segments by anchor, which starts at a window's leftmost minimum eight-byte hash."""
    anchor_bytes = _anchor_bytes(min_bytes)
    hashes = (_sliding_uint64(data) >> 8 * max(0, 8 - anchor_bytes)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(data), dtype=np.uint64
    )
    n_covered = 1
    n_candidates = min_bytes - anchor_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    # Windows that cross a block boundary are split into separate segments and dropped.
    stops = offsets[1:] - min_bytes + 1
    is_boundary = np.append(run_start_mask(minimizers), True)
    is_boundary[offsets[:-1]] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    block = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_block = boundaries[:-1] < stops[block]
    starts = boundaries[:-1][in_block]
    anchor_pos = (minimizers[starts] & ((1 << _POSITION_BITS) - 1)).astype(np.int64)
    hash_coeffs = np.random.RandomState(0).randint(1, 1 << 62, anchor_bytes, np.int64)
    bucket = sliding_window_view(data, anchor_bytes)[anchor_pos] @ hash_coeffs
    return _Segments(
        block[in_block],
        starts,
        np.diff(boundaries)[in_block],
        anchor_pos - starts,
        bucket,
    )


def _find_shared_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(bucket, lead, data, doc_id, start, windows)`` for segments whose anchor occurs more than once."""

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, "data", _BLOCK_WINDOWS):
            segments = _find_segments(*to_byte_buffer(chunk["data"]), min_bytes)
            block_keys = {
                name: chunk[name].take(segments.block) for name in ("doc_id", "offset")
            }
            segment_idx = positions_in_runs(segments.block).astype(np.int32)
            yield pa.record_batch(
                {"bucket": segments.bucket, **block_keys, "number": segment_idx}
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, "data", _BLOCK_WINDOWS):
            data, offsets = to_byte_buffer(chunk["data"])
            segments, singletons = (
                _find_segments(data, offsets, min_bytes),
                chunk["lone"],
            )
            block_starts = np.flatnonzero(run_start_mask(segments.block))
            is_shared = np.ones(len(segments.block), bool)
            is_shared[
                block_starts[singletons.value_parent_indices().to_numpy()]
                + singletons.flatten().to_numpy()
            ] = False
            block, starts, n_windows, anchor_offsets, bucket = (
                column[is_shared] for column in segments
            )
            text, stops = data.tobytes(), starts + n_windows + min_bytes - 1
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "lead": anchor_offsets.astype(np.int32),
                    "data": pa.array(
                        [text[a:b] for a, b in zip(starts.tolist(), stops.tolist())],
                        pa.binary(),
                    ),
                    "doc_id": chunk["doc_id"].take(block),
                    "start": (
                        chunk["offset"].to_numpy()[block] + starts - offsets[block]
                    ).astype(np.int32),
                    "windows": n_windows.astype(np.int32),
                }
            )

    blocks = (
        texts.selectExpr("doc_id", "binary(text) data")
        .filter(f"length(data) >= {min_bytes}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(data) - {min_bytes}, {_BLOCK_WINDOWS})) offset",
        )
        .withColumn(
            "data",
            expr(f"substring(data, offset + 1, {_BLOCK_WINDOWS + min_bytes - 1})"),
        )
    )
    # A singleton bucket identifies its only segment, which avoids a skewed join of counts back onto hot anchors.
    singleton_segments = (
        blocks.mapInArrow(
            hash_anchors, "bucket long, doc_id long, offset int, number int"
        )
        .groupBy("bucket")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("doc_id", "offset", "number")),
        )
        .filter("n = 1")
        .groupBy("doc_id", "offset")
        .agg(collect_list("number").alias("lone"))
    )
    joined = blocks.join(
        stored(singleton_segments, "lone-segments"), ["doc_id", "offset"], "left"
    )
    return joined.mapInArrow(
        extract_segments,
        "bucket long, lead int, data binary, doc_id long, start int, windows int",
    )


def _rebucket_by_context(segments: DataFrame, min_bytes: int, span: int) -> DataFrame:
    """Split segments by the anchor's offset within each window, into parts covering ``span`` offsets.

    All possible windows in a part share some bytes around the anchor, which are hashed to get its new bucket.
    """
    last_anchor_offset = f"(lead - length(data) + {min_bytes})"
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence({last_anchor_offset} - {last_anchor_offset} % {span}, lead, {span})) low",
        )
        .selectExpr(
            "*",
            f"least(lead, low + {span - 1}) high",
            f"greatest({last_anchor_offset}, low) last",
        )
        .selectExpr(
            f"xxhash64({span}, low, substring(data, lead - low + 1, {min_bytes - span + 1})) bucket",
            "high lead",
            f"substring(data, lead - high + 1, high - last + {min_bytes}) data",
            "doc_id",
            "start + lead - high start",
            "copies",
        )
    )


def _build_bounded_buckets(
    segments: DataFrame, min_bytes: int, max_segments: int
) -> DataFrame:
    """Deduplicate segments and split oversized buckets. ``doc_id`` and ``start`` are valid only if ``copies`` is 1."""
    segments = segments.withColumn("copies", lit(1))
    span = min_bytes - _anchor_bytes(min_bytes) + 1
    completed = []
    while True:
        agg_exprs = (
            expr("min(doc_id) doc_id"),
            expr("min(start) start"),
            expr("sum(copies) copies"),
        )
        deduplicated = stored(
            segments.groupBy("bucket", "lead", "data").agg(*agg_exprs),
            "distinct-segments",
        )
        oversized_buckets = (
            deduplicated.groupBy("bucket").count().filter(f"count > {max_segments}")
        )
        if span == 1 or oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, completed, deduplicated)
        with_counts = attach(deduplicated, oversized_buckets, ["bucket"], "doc_id")
        completed.append(with_counts.filter("count IS NULL").drop("count"))
        span = -(-span // _FAN_OUT)
        segments = _rebucket_by_context(
            with_counts.filter("count IS NOT NULL"), min_bytes, span
        )


def find_equal_suffixes(
    data: np.ndarray, positions: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Radix-sort suffixes within each group by their first ``depth`` bytes and return the positions of ties."""
    digits = _sliding_uint64(data)
    order = np.argsort(groups, kind="stable")
    positions = positions[order]
    is_group_start = run_start_mask(groups[order])
    for byte_offset in range(0, depth, 8):
        digit = digits[positions + byte_offset] >> 8 * max(0, byte_offset + 8 - depth)
        is_split = run_start_mask(digit) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[is_split]] = True
            unsorted_idx = np.flatnonzero(needs_sort[group_ids])
            order = unsorted_idx[
                np.lexsort((digit[unsorted_idx], group_ids[unsorted_idx]))
            ]
            positions[unsorted_idx] = positions[order]
            is_group_start[unsorted_idx] |= run_start_mask(digit[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        is_group_start = is_group_start[is_tied]
    return positions


def _find_unique_windows(buckets: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(doc_id, start, windows)`` for each run of windows that occur only once."""

    def find_unique_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = to_byte_buffer(batch["data"])
        n_windows = np.diff(offsets) - min_bytes + 1
        segment_idx = np.repeat(np.arange(len(batch)), n_windows)
        positions = expand_ranges(offsets[:-1], n_windows)
        anchors = (
            np.cumsum(run_start_mask(batch["bucket"].to_numpy())) * min_bytes
            + batch["lead"].to_numpy()
            + offsets[:-1]
        )
        is_unique = np.zeros(len(data), bool)
        is_unique[positions] = (batch["copies"].to_numpy() == 1)[segment_idx]
        is_unique[
            find_equal_suffixes(
                data, positions, anchors[segment_idx] - positions, min_bytes
            )
        ] = False

        run_starts = np.flatnonzero(run_start_mask(segment_idx, is_unique[positions]))
        sizes = np.diff(run_starts, append=len(positions))
        is_unique_run = is_unique[positions[run_starts]]
        row_idx = segment_idx[run_starts[is_unique_run]]
        run_positions = positions[run_starts[is_unique_run]]
        start = batch["start"].to_numpy()[row_idx] + run_positions - offsets[row_idx]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": start,
                "windows": sizes[is_unique_run],
            }
        )

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, ["bucket"]):
            window_offsets = sizes_to_offsets(
                np.diff(to_byte_buffer(batch["data"])[1]) - min_bytes + 1
            )[offsets[:-1]]
            for start, stop in pairwise(
                [
                    *offsets[:-1][run_start_mask(window_offsets // _SORT_BATCH_SIZE)],
                    len(batch),
                ]
            ):
                yield find_unique_runs(batch[start:stop])

    partitioned = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(sort_buckets, "doc_id long, start long, windows long")


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, max_bucket_segments: int
) -> DataFrame:
    """Return ``(doc_id, spans)``, the byte ranges covered by the non-unique windows of shared segments."""
    segments = stored(_find_shared_segments(texts, min_bytes), "shared-segments")
    unique_windows = _find_unique_windows(
        _build_bounded_buckets(segments, min_bytes, max_bucket_segments), min_bytes
    )

    def to_boundary_deltas(runs: DataFrame, sign: int) -> DataFrame:
        return runs.selectExpr(
            "doc_id",
            f"stack(2, start, {sign}, start + windows, {-sign}) AS (position, change)",
        )

    # Positions with a non-zero net delta alternate between the starts and ends of runs of repeated windows.
    run_boundaries = (
        to_boundary_deltas(segments, 1)
        .union(to_boundary_deltas(unique_windows, -1))
        .groupBy("doc_id", "position")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(int(position))) turns"))
    )
    tail_bytes = min_bytes - 1
    starts_expr = f"filter(turns, (at, i) -> i % 2 = 0 AND coalesce(at > get(turns, i - 1) + {tail_bytes}, true))"
    ends_expr = f"filter(turns, (at, i) -> i % 2 = 1 AND coalesce(get(turns, i + 1) > at + {tail_bytes}, true))"
    span_expr = f"named_struct('start', first, 'end', last + {tail_bytes})"
    return run_boundaries.selectExpr(
        "doc_id",
        f"zip_with({starts_expr}, {ends_expr}, (first, last) -> {span_expr}) spans",
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove repeated substrings and return ``(doc_id, n_bytes, spans, kept)`` for each document.

    A byte of UTF-8 text is removed if it is in a ``min_bytes``-byte window that also occurs at another
    position, even an overlapping one in the same document. All occurrences are removed. ``spans`` holds
    the maximal removed ranges, with exclusive ends. ``kept`` is binary because a span may split a character.
    ``max_bucket_segments`` affects only partitioning, not the result.

    Null texts are treated as empty, rows with a null id are dropped, and other columns are ignored. Rows
    with the same id are deduplicated first (see ``deduplicate_by_doc_id``), so they do not count as repeats.
    """
    if not 0 < min_bytes <= _BLOCK_WINDOWS:
        raise ValueError(f"min_bytes must be 1 to {_BLOCK_WINDOWS}.")
    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    spans = broadcast_if_small(
        stored(
            _find_repeated_spans(texts, min_bytes, max_bucket_segments),
            "repeated-spans",
        )
    )
    # Bind the bytes to a lambda argument to avoid copying them for every span.
    kept_parts_expr = """transform(array(binary(text)), data -> zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, length(data)),
        (first, stop) -> string(substring(data, first + 1, stop - first))))[0]"""
    return texts.join(spans, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(octet_length(text)) n_bytes",
        "coalesce(spans, array()) spans",
        f"binary(if(spans IS NULL, text, array_join({kept_parts_expr}, ''))) kept",
    )
