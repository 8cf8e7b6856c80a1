"""Random sampling, train/validation/test splits and cross-validation folds.

Randomness comes from a seeded hash of each row's ID. Results therefore don't depend on the order
or partitioning of the input, and a retried task samples the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starsift.bounded import broadcast_if_small
from starsift.operators.ordering import (
    SLICE_COLUMN,
    running_sums,
    slice_offsets,
    slice_window,
)
from starsift.runtime import shuffle_partitions
from starsift.schema import SEED

HOLDOUT_FRACTION = 0.15

_RANDOM_KEY = "_ticket"
_SLICES_PER_DOUBLING = 16


def _ticket(row_id: str, salt: str, seed: int) -> Column:
    """Hash the row ID to a uniform random key in (0, 1]. Different salts give independent keys."""
    bits = shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), row_id), 11)
    return (bits + 1) / float(1 << 53)


def _with_random_key(df: DataFrame, row_id: str, salt: str, seed: int) -> DataFrame:
    """Add a random key and its equal-width slice. Keys are uniform, so slice bounds need no sampling."""
    n_slices = 4 * shuffle_partitions(df.sparkSession)
    keyed = df.withColumn(_RANDOM_KEY, _ticket(row_id, salt, seed))
    return keyed.withColumn(SLICE_COLUMN, ceil(col(_RANDOM_KEY) * n_slices))


def draw(df: DataFrame, row_id: str, n: int, seed: int = SEED) -> DataFrame:
    """Take a small sample of up to ``n`` rows without replacement, numbered from 1 in ``draw_no``."""
    sampled = (
        df.withColumn(_RANDOM_KEY, _ticket(row_id, "draw", seed))
        .orderBy(_RANDOM_KEY, row_id)
        .limit(n)
    )
    return sampled.select(
        row_number().over(Window.orderBy(_RANDOM_KEY, row_id)).alias("draw_no"),
        *df.columns,
    )


def sample_per_class(
    df: DataFrame, label_col: str, row_id: str, limit: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``min(limit, class size)`` rows per class, adding ``draw_no`` and ``class_size``.

    Rows with the lowest random keys are selected. The first pass finds each class's cutoff by counting
    keys in log-scale slices. The second pass drops rows above the cutoff during the scan, so only
    about 1.04 times ``limit`` rows per class are shuffled, regardless of input size.
    """
    sliced = df.withColumn(_RANDOM_KEY, _ticket(row_id, "balance", seed)).withColumn(
        SLICE_COLUMN, coalesce(floor(log2(_RANDOM_KEY) * _SLICES_PER_DOUBLING), lit(0))
    )
    selected_slices = slice_offsets(sliced, [label_col], {"n": lit(1)}).filter(
        col("n_before") < limit
    )
    rank = col("n_before") + row_number().over(
        slice_window([label_col], [_RANDOM_KEY, row_id])
    )
    return (
        sliced.join(broadcast_if_small(selected_slices), [label_col, SLICE_COLUMN])
        .select(*df.columns, rank.alias("draw_no"), col("n_total").alias("class_size"))
        .filter(col("draw_no") <= limit)
    )


def random_split(
    row_id: str, holdout_fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Assign rows to val and test with probability ``holdout_fraction`` each, otherwise to train."""
    key = _ticket(row_id, "split", seed)
    return (
        when(key <= holdout_fraction, "test")
        .when(key <= 2 * holdout_fraction, "val")
        .otherwise("train")
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    row_id: str,
    into: str = "split",
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``holdout_fraction`` of every class to each of val and test, rounded to the nearest row."""
    keyed = _with_random_key(df, row_id, "stratified split", seed)
    ranked = running_sums(keyed, [label_col], [_RANDOM_KEY, row_id], {"_place": lit(1)})
    rank = col("_place")
    holdout_size = F.round(col("_place_total") * holdout_fraction)
    split = (
        when(rank <= holdout_size, "test")
        .when(rank <= 2 * holdout_size, "val")
        .otherwise("train")
    )
    return ranked.select(
        *(name for name in df.columns if name != into), split.alias(into)
    )


def stratified_folds(
    df: DataFrame, label_col: str, row_id: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add ``class_size`` and ``fold``; fold sizes differ by at most 1, per class and overall.

    Rows are randomly ordered within each class and assigned round-robin, continuing across class
    boundaries. Only the slice counts, a fixed number per class, are moved to a single partition.
    """
    keyed = _with_random_key(df, row_id, "folds", seed)
    preceding_window = Window.orderBy(label_col, SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        keyed.groupBy(label_col, SLICE_COLUMN)
        .count()
        .withColumn("_dealt", coalesce(F.sum("count").over(preceding_window), lit(0)))
        .withColumn("class_size", F.sum("count").over(Window.partitionBy(label_col)))
        .drop("count")
    )
    row_index = (
        col("_dealt")
        + row_number().over(slice_window([label_col], [_RANDOM_KEY, row_id]))
        - 1
    )
    fold = (row_index % n_folds).cast("int").alias("fold")
    return keyed.join(offsets, [label_col, SLICE_COLUMN]).select(
        *df.columns, "class_size", fold
    )
