"""Size guards for collect and broadcast operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

MAX_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 16 << 20

_FIXED_WIDTH = (NumericType, BooleanType)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_if_small(
    rows: DataFrame, max_rows: int = MAX_SMALL_ROWS
) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if they exceed the broadcast row or byte limit."""
    limited_df = rows.limit(max_rows + 1)
    if all(isinstance(field.dataType, _FIXED_WIDTH) for field in rows.schema):
        table = limited_df.toArrow()
    else:
        # Estimate the size of variable-width rows in their single partition. If over the limit, only nulls reach the driver.
        estimated_bytes = F.sum(octet_length(col("row").cast("string"))).over(
            Window.partitionBy(spark_partition_id())
        )
        struct_df = limited_df.select(struct("*").alias("row"))
        struct_array = (
            struct_df.select(when(estimated_bytes <= MAX_SMALL_BYTES, col("row")))
            .toArrow()
            .column(0)
            .combine_chunks()
        )
        if struct_array.null_count:
            return None
        table = pa.Table.from_struct_array(struct_array)
    return (
        table
        if table.num_rows <= max_rows and table.nbytes <= MAX_SMALL_BYTES
        else None
    )


def collect_config_rows(rows: DataFrame, description: str) -> list[dict[str, Any]]:
    """Collect a job's configuration table as dicts. Raise ValueError if it exceeds the size limits."""
    table = collect_if_small(rows)
    if table is None:
        raise ValueError(
            f"{description} exceed {MAX_SMALL_ROWS} rows or {MAX_SMALL_BYTES} bytes."
        )
    return table.to_pylist()


def broadcast_if_small(rows: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Eagerly check the size of a join input and add a broadcast hint if it is small.

    Otherwise, Spark only learns the size of an aggregate after shuffling the other side.
    Large inputs are returned unchanged for a shuffle join.
    """
    table = collect_if_small(rows, max_rows)
    if table is None:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(table, rows.schema))
