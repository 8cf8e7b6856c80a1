"""Shared DataFrame helpers for the corpus operators: id deduplication, materialization and skew joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starsift.bounded import broadcast_if_small
from starsift.runtime import scratch_dir, shuffle_partitions

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Limits the bitmap in ``prefilter_by_bitmap`` to a table of at most 2^20 64-bit words.
_BITMAP_SLOTS = 1 << 26


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already configures a size.

    Spark's default is 64 MB, and the JVM and Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "2m")


def deduplicate_by_key(rows: DataFrame, key: str, priority: Column) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the highest ``priority`` for each key.

    The uniqueness check reads only the key column. If all keys are unique, the rows are not shuffled.
    """
    non_null_rows = rows.filter(col(key).isNotNull())
    if non_null_rows.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_rows
    return (
        non_null_rows.groupBy(key)
        .agg(max_by(struct("*"), priority).alias("row"))
        .select("row.*")
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts last."""
    return deduplicate_by_key(docs, "doc_id", text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    use_small_batches(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch directory and read them back.

    Unlike a checkpoint, this provides columnar compression and column pruning. Upstream shuffle
    files are cleaned up immediately, since nothing will be recomputed from them.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, handling skewed join keys.

    A small lookup is broadcast. Otherwise ``rows`` is salted by a hash of the ``spread_by`` column,
    and each lookup row is replicated only for the salts that occur with its key. Both inputs are
    read twice, so they should be materialized or cheap to recompute.
    """
    hinted_lookup = broadcast_if_small(lookup)
    if hinted_lookup is not lookup:
        return rows.join(hinted_lookup, list(keys), how)
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(shuffle_partitions(rows.sparkSession)))
    )
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_bitmap(
    rows: DataFrame, key_columns: Sequence[Column], target_keys: DataFrame
) -> DataFrame:
    """Approximate a semi join of ``rows`` with ``target_keys`` on ``key_columns``, without shuffling ``rows``.

    The target keys are hashed into a fixed-size bitmap, which is broadcast. False positives increase
    with the number of keys, but there are no false negatives. Key types must match on both sides.
    """

    def hash_to_word_and_mask(*columns: Column | str) -> tuple[Column, Column]:
        slot = pmod(xxhash64(*columns), lit(_BITMAP_SLOTS))
        return shiftright(slot, 6), call_function(
            "shiftleft", lit(1).cast("long"), (slot % 64).cast("int")
        )

    word_index, mask = hash_to_word_and_mask(*target_keys.columns)
    bitmap = target_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = hash_to_word_and_mask(*key_columns)
    return rows.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_docs``, preserving all columns and their order."""
    excluded_ids = broadcast_if_small(
        excluded_docs.select(col("doc_id").alias("dropped_id"))
    )
    return docs.join(
        excluded_ids, col("doc_id") == excluded_ids["dropped_id"], "left_anti"
    )
