"""Running totals and ranks within groups of any size.

A window over a group sorts the whole group in one task. Here each group is range-partitioned into
consecutive *slices*. The slices are sorted independently, and aggregates over preceding slices are
joined in from a table with one row per slice. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from starsift.bounded import broadcast_if_small
from starsift.runtime import checkpoint

SLICE_COLUMN = "_slice"
_TOP_N_BUCKETS = 256

Order = Sequence[Column | str]


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition the rows into similarly sized slices, numbered in sort order.

    Range boundaries are sampled, so the result is checkpointed to give all consumers the same slices.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def slice_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per slice with three sums for each measure.

    ``<name>_before`` covers preceding slices, ``<name>_here`` this slice and ``<name>_total`` the group.
    """
    sums_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        *(F.sum(v).alias(name) for name, v in measures.items())
    )
    preceding_window = _preceding_slices_window(keys)
    group_window = Window.partitionBy(*keys)
    offset_cols = []
    for name in measures:
        total = F.sum(name)
        offset_cols.append(
            coalesce(total.over(preceding_window), lit(0)).alias(f"{name}_before")
        )
        offset_cols.append(col(name).alias(f"{name}_here"))
        offset_cols.append(total.over(group_window).alias(f"{name}_total"))
    return sums_df.select(*keys, SLICE_COLUMN, *offset_cols)


def running_sums(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and its group total as ``<name>_total``."""
    running_window = slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sums = {
        name: col(f"{name}_before") + F.sum(v).over(running_window)
        for name, v in measures.items()
    }
    return (
        sliced_df.join(
            broadcast_if_small(slice_offsets(sliced_df, keys, measures)),
            [*keys, SLICE_COLUMN],
        )
        .withColumns(sums)
        .drop(
            *(f"{name}_{suffix}" for name in measures for suffix in ("before", "here"))
        )
    )


def with_preceding_max(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum non-null value over the preceding rows in the group."""
    slice_max_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.max(value).alias(output_col))
        .withColumn(output_col, F.max(output_col).over(_preceding_slices_window(keys)))
    )
    preceding_window = slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_max = greatest(col(output_col), F.max(value).over(preceding_window))
    return sliced_df.join(
        broadcast_if_small(slice_max_df), [*keys, SLICE_COLUMN]
    ).withColumn(output_col, preceding_max)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``limit`` rows in a total order, ranked from 1 in ``rank_col``.

    Spark applies the limit within each map task before the shuffle. With hundreds of thousands of
    tasks that still leaves too many rows for one reducer, so they are first ranked within buckets.
    """
    bucketed_df = df.withColumn("_heat", spark_partition_id() % _TOP_N_BUCKETS)
    for partition_cols in ([*keys, "_heat"], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        bucketed_df = bucketed_df.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )
    return bucketed_df.drop("_heat")


def exact_quantiles(values_df: DataFrame, key: str, n_intervals: int) -> DataFrame:
    """Compute ``n_intervals + 1`` evenly spaced, linearly interpolated quantiles of ``value`` per key.

    Spark's exact ``percentile`` collects a group's distinct values in one task. Here equal values
    are counted before the shuffle and then ranked slice by slice. Returns ``(key, part, quantile)``.
    """
    counts_df = values_df.groupBy(key, "value").agg(count("*").alias("n"))
    sliced_df = assign_range_slices(counts_df, [key], ["value"])
    offsets_df = slice_offsets(sliced_df, [key], {"n": col("n")})

    # Positions are scaled by ``n_intervals`` so that they are integers.
    def near_position_sql(first_rank: str, n_ranks: str) -> str:
        return f"position > ({first_rank} - 1) * {n_intervals} AND position < ({first_rank} + {n_ranks}) * {n_intervals}"

    positions_sql = f"transform(sequence(0, {n_intervals}), part -> struct(part, part * (n_total - 1) AS position))"
    # Sort only the few slices that a quantile falls into.
    target_slices_df = (
        offsets_df.selectExpr("*", f"inline({positions_sql})")
        .filter(near_position_sql("n_before", "n_here"))
        .groupBy(key, SLICE_COLUMN, "n_before")
        .agg(expr("collect_list(struct(part, position)) positions"))
    )
    neighbours_df = (
        sliced_df.join(broadcast_if_small(target_slices_df), [key, SLICE_COLUMN])
        .withColumn(
            "upto", col("n_before") + F.sum("n").over(slice_window([key], ["value"]))
        )
        .selectExpr("*", "inline(positions)")
        .filter(near_position_sql("upto - n", "n"))
    )
    interpolation_sql = f"min(value) + (max(value) - min(value)) * (max(position) % {n_intervals} / {n_intervals})"
    return neighbours_df.groupBy(key, "part").agg(expr(f"{interpolation_sql} quantile"))
