"""Pack labelled vectors into blocks of NumPy arrays for iterative training."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row labels, followed by the vectors' stored entries in COO format: row indices, feature indices and values.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_BLOCK_DTYPES = {"labels": "u1", "rows": "i4", "positions": "i4", "values": "f8"}


def entries(examples: DataFrame) -> DataFrame:
    """Select ``label`` and unpack sparse or dense ``features`` into ``positions`` and ``values``."""
    return examples.select("label", unwrap_udt("features").alias("v")).selectExpr(
        "label",
        "coalesce(v.indices, sequence(0, size(v.values) - 1)) positions",
        "v.values",
    )


def _rebatch_to_tables(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= block_size:
            yield table[:block_size]
            table = table[block_size:]
        buffer = table.to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def blocks(examples: DataFrame, block_size: int) -> RDD[Block]:
    """Split each partition into blocks of up to ``block_size`` rows, preserving row order."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_to_tables(block_size, batches):
            labels, indices, values = (
                column.combine_chunks() for column in table.columns
            )
            arrays = (
                labels,
                values.value_parent_indices(),
                indices.flatten(),
                values.flatten(),
            )
            serialized = [
                [array.to_numpy().astype(dtype).tobytes()]
                for array, dtype in zip(arrays, _BLOCK_DTYPES.values())
            ]
            yield pa.record_batch(serialized, list(_BLOCK_DTYPES))

    schema = ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)
    return (
        entries(examples)
        .mapInArrow(serialize_blocks, schema)
        .rdd.map(lambda row: (*map(np.frombuffer, row, _BLOCK_DTYPES.values()),))
    )
