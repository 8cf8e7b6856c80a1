"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, xxhash64

from starsift.functions.expressions import quote_identifier
from starsift.runtime import shuffle_partitions
from starsift.schema import TABLE_SCHEMAS
from starsift.sources import files
from starsift.sources.store import VersionedStore

# Repartitioning pays off only between these sizes per core: smaller tables finish quickly anyway,
# and larger ones have enough row groups to keep every core busy.
_MIN_REPARTITION_BYTES = 16 << 10
_MAX_REPARTITION_BYTES = 128 << 20
_DUPLICATES_PER_TASK = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file, a Parquet directory or a table published to a ``VersionedStore``."""
    store = VersionedStore(spark, path)
    if store.exists():
        return store.read(schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a plain Parquet scan across all cores if it is too small for Spark to split.

    Use before expensive per-row work. Large tables are not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if len(paths) >= num_cores:
        return df
    bytes_per_core = (
        sum(files.size_in_bytes(spark, unquote(path)) for path in paths) / num_cores
    )
    should_repartition = (
        _MIN_REPARTITION_BYTES <= bytes_per_core < _MAX_REPARTITION_BYTES
    )
    return (
        df.repartition(num_cores, "_metadata.row_index") if should_repartition else df
    )


def load(
    spark: SparkSession, data_dir: str, name: str, heavy: bool = False
) -> DataFrame:
    """Load a table with its declared schema. Set ``heavy`` if expensive per-row work follows."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_small_scan(df) if heavy else df


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only directories and glob patterns, so turn the path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def with_content_id(
    df: DataFrame,
    name: str,
    scope: str = "",
    copies_per_task: int = _DUPLICATES_PER_TASK,
) -> DataFrame:
    """Prepend an ID column: a 64-bit hash of ``scope``, the row's values and its index among duplicates.

    The IDs are independent of row order and file layout. This requires a shuffle, so persist the
    result. Duplicates are aggregated into counts before the shuffle and expanded after it, with
    large groups split across tasks to avoid skew.
    """
    columns = [quote_identifier(column) for column in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for column in sorted(columns) for expr in (isnull(column), col(column))
    ]
    # The union branches reuse one scan and shuffle only if their plans are identical. Spark keeps a union's
    # column aliases only in its first branch, so the columns are re-aliased after the shuffle.
    counts_df = df.groupBy(*columns).count().toDF(*df.columns, "_copies")
    regular_df = counts_df.filter(col("_copies") <= copies_per_task).selectExpr(
        "*", "0L _first"
    )
    skewed_df = counts_df.filter(col("_copies") > copies_per_task).selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {copies_per_task})) _first"
    )
    indexed_df = regular_df.union(
        skewed_df.repartition(shuffle_partitions(df.sparkSession), "_first", *columns)
    ).selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {copies_per_task}, _copies) - 1)) _copy",
    )
    return indexed_df.select(
        xxhash64(lit(scope), "_copy", *hash_inputs).alias(name), *columns
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reviews, adding a content-based ``row_id`` if the column is missing."""
    df = read_table(spark, path)
    return df if "row_id" in df.columns else with_content_id(df, "row_id")
