"""Conversions between Arrow batches and numpy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_bounded_slices(
    values: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Cut strings or binaries into consecutive ranges of bounded size. A larger value is a range alone."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(values):
        fitting = int(
            np.searchsorted(
                ends, max_bytes + (ends[first - 1] if first else 0), "right"
            )
        )
        stop = min(max(fitting, first + 1), first + max_rows)
        yield slice(first, stop)
        first = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches down by the bytes in one column, which bounds the working memory of a task."""
    for batch in batches:
        for rows in iter_bounded_slices(batch[column], max_bytes):
            yield batch[rows]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by ``keys`` so that no group straddles two. Gives each with its group bounds."""
    held = None
    for batch in batches:
        batch = batch if held is None else pa.concat_batches([held, batch])
        bounds = np.flatnonzero(
            run_start_mask(*(batch[key].to_numpy() for key in keys))
        )
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
        held = batch[bounds[-1] :] if len(bounds) else None
    if held is not None:
        yield held, np.array([0, len(held)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries laid end to end, and the bounds of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of an array between consecutive bounds, as binary values."""
    offsets = (bounds * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The stretches of an array between consecutive bounds, as lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row and those that differ from their predecessor in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, in its run of equal values."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * run_start_mask(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """As ``np.unique``, whose hash table is several times slower than sorting for integers."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given sizes, concatenated."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
