"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starsift.llm.frames import attach
from starsift.runtime import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in a two-column edge table.

    The root is the smallest node in its component. The number of iterations grows logarithmically
    with component size, and a node's neighbours never need to fit in a single task.
    """
    links_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) node", "least(a, b) root")
    )
    links_df = checkpoint(links_df.distinct())
    while not _is_star_forest(links_df):
        links_df = _small_star(_large_star(links_df))
    return links_df


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    roles_df = links_df.selectExpr("stack(2, node, 1, root, 0) AS (node, is_child)")
    role_counts_df = roles_df.groupBy("node").agg(
        expr("sum(is_child) + max(1 - is_child) duties")
    )
    return role_counts_df.filter("duties > 1").isEmpty()


def _min_root_per_node(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = attach(
        links_df,
        _min_root_per_node(links_df).withColumnRenamed("node", "root"),
        ["root"],
        "node",
    )
    return checkpoint(
        joined_df.selectExpr("node", "coalesce(lowest, root) root").distinct()
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = attach(links_df, _min_root_per_node(links_df), ["node"], "root")
    return checkpoint(
        joined_df.selectExpr(
            "if(root = lowest, node, root) node", "lowest root"
        ).distinct()
    )
