"""Distributed random forest training on sparse features.

MLlib bins every feature of every row, which takes 20 kB per document for a 5,000-term vocabulary,
and counts each zero individually. Here rows stay sparse, and a node's zero counts are derived by
subtraction from its totals. All trees grow one level per pass: tasks build label histograms by node,
feature and bin, a shuffle merges them per tree, and only the chosen splits are collected to the driver.

Training follows MLlib: the same binning, Poisson bootstrap, Gini impurity, and pruning of splits whose
children predict the same class. The result is an MLlib model.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, collect_list, inline

from starsift.bounded import create_small_dataframe
from starsift.ml.blocks import Block, blocks, entries
from starsift.runtime import scratch_dir
from starsift.schema import RATINGS

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N_CLASSES = len(RATINGS)
# As in MLlib, bin edges are estimated from a sample of roughly this many rows. Histograms use all rows.
_MAX_BINS = 32
_EDGE_SAMPLE_ROWS = 10_000
# During tree traversal, a block uses one byte per row and feature.
_BLOCK_CELLS = 1 << 27
_EPSILON = 1e-14

_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# Rows in a bin above ``cut`` go to the right child, ``left + 1``. A leaf points to itself.
_NODE_DTYPE = np.dtype(
    [
        ("input", "i8"),
        ("cut", "u1"),
        ("left", "i8"),
        ("gain", "f8"),
        ("counts", "f8", _N_CLASSES),
    ]
)

# A sparse histogram: sorted keys encoding (node, candidate feature, bin, label), and the row count per key.
_Counts = tuple[np.ndarray, np.ndarray]


def _compute_feature_edges(non_zero: Sequence[float], n_rows: int) -> list[float]:
    """Return bin edges between all distinct values, or at approximate quantiles if there are too many."""
    values, counts = np.unique(
        np.pad(non_zero, (0, max(0, n_rows - len(non_zero)))), return_counts=True
    )
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < _MAX_BINS:
        return midpoints
    edges: list[float] = []
    for edge, cumulative_count in zip(
        midpoints, (np.cumsum(counts) - counts / 2)[1:].tolist()
    ):
        if cumulative_count > (len(edges) + 1) * n_rows / _MAX_BINS:
            edges.append(edge)
    return edges[: _MAX_BINS - 1]


def _compute_bin_edges(
    examples: DataFrame, n_rows: int, dim: int, seed: int
) -> np.ndarray:
    """Return one row of ascending bin edges per feature, padded with infinity."""
    sample_size = min(n_rows, _EDGE_SAMPLE_ROWS)
    sampled_values_df = (
        entries(examples.sample(sample_size / n_rows, seed))
        .select(inline(arrays_zip("positions", "values")))
        .filter(col("values") != 0)
        .groupBy("positions")
        .agg(collect_list("values"))
    )
    edges = np.full((dim, _MAX_BINS - 1), np.inf)
    for feature, feature_edges in sampled_values_df.rdd.mapValues(
        lambda values: _compute_feature_edges(values, sample_size)
    ).collect():
        edges[feature, : len(feature_edges)] = feature_edges
    return edges


def _bin_block(block: Block, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bin a block's values, dropping entries that fall in the same bin as zero.

    Return the labels, the number of remaining entries per feature, and their row and bin indices.
    """
    labels, rows, positions, values = block
    bins = np.zeros(len(values), np.uint8)
    step = _MAX_BINS
    while step := step // 2:
        bins[edges[positions, bins + (step - 1)] < values] += step
    entry_indices = np.flatnonzero(bins != (edges < 0).sum(axis=1)[positions])
    entry_indices = entry_indices[np.argsort(positions[entry_indices], kind="stable")]
    rows = rows[entry_indices].astype(np.min_scalar_type(len(labels)))
    return (
        labels,
        np.bincount(positions[entry_indices], minlength=len(edges)),
        rows,
        bins[entry_indices],
    )


def _run_start_indices(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _merge_counts(one: _Counts, other: _Counts) -> _Counts:
    keys, counts = map(np.concatenate, zip(one, other))
    order = np.argsort(keys, kind="stable")
    run_starts = _run_start_indices(keys[order].astype(np.int64))
    return _downcast(
        keys[order[run_starts]],
        np.add.reduceat(counts[order], run_starts, dtype=np.int64),
    )


def _downcast(*arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(
        array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays
    )


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return the row count multiplied by (1 - Gini impurity)."""
    return np.square(counts).sum(axis=-1) / np.maximum(counts.sum(axis=-1), 1)


def _make_leaves(first_id: int, counts: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(counts), _NODE_DTYPE)
    leaves["cut"], leaves["left"], leaves["counts"] = (
        _MAX_BINS,
        first_id + np.arange(len(counts)),
        counts,
    )
    return leaves


@dataclass(frozen=True)
class _Level:
    """Training state for one depth. ``trees`` maps each active tree's ID to its nodes and first frontier node ID."""

    trees: dict[int, tuple[np.ndarray, int]]
    depth: int
    zero_bins: np.ndarray
    offered: int
    min_leaf: int
    bootstrap: bool
    seed: int

    def _offers(self, tree_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample each node's candidate features as a circular window over a random permutation.

        Return each feature's rank in the permutation and the start of each node's window.
        """
        rng = np.random.default_rng([self.seed, 0, tree_id, self.depth])
        dim = len(self.zero_bins)
        index_dtype = np.min_scalar_type(-2 * dim)
        return rng.permutation(dim).astype(index_dtype), rng.integers(
            dim, size=len(self.trees[tree_id][0])
        ).astype(index_dtype)

    def count(
        self, name: tuple[int, int], block: tuple[np.ndarray, ...]
    ) -> Iterator[tuple[int, _Counts]]:
        """Yield a block's histogram for each tree. Node totals are stored in an extra candidate feature slot."""
        labels, entry_counts, rows, bins = block
        dim = len(entry_counts)
        all_rows = np.arange(len(labels))
        rows = rows.astype(np.intp)
        dense_bins = np.repeat(self.zero_bins, len(labels))
        dense_bins[np.repeat(np.arange(dim) * len(labels), entry_counts) + rows] = bins
        for tree_id, (nodes, frontier_start) in self.trees.items():
            split_offsets = nodes["input"] * len(labels)
            split_bins = nodes["cut"].copy()
            left_children = nodes["left"].copy()
            node_ids = np.zeros(len(labels), np.intp)
            for _ in range(self.depth):
                node_ids = left_children[node_ids] + (
                    dense_bins[split_offsets[node_ids] + all_rows]
                    > split_bins[node_ids]
                )
            rng = np.random.default_rng([self.seed, 1, tree_id, *name])
            sample_weights = (
                rng.poisson(size=len(labels)) if self.bootstrap else 1
            ) * (node_ids >= frontier_start)

            feature_ranks, window_starts = self._offers(tree_id)
            row_keys = node_ids * ((self.offered + 1) * _MAX_BINS * _N_CLASSES) + labels
            # Scan whichever is smaller: the dense cells of the candidate features, or the sparse entries.
            if self.offered * len(labels) < len(rows):
                slots = np.arange(self.offered)
                sampled_rows = np.repeat(all_rows, sample_weights)
                candidate_offsets = np.argsort(feature_ranks)[
                    (window_starts[:, None] + slots) % dim
                ] * len(labels)
                candidate_bins = dense_bins[
                    candidate_offsets[node_ids[sampled_rows]] + sampled_rows[:, None]
                ]
                keys = (
                    row_keys[sampled_rows, None]
                    + (slots * _MAX_BINS + candidate_bins) * _N_CLASSES
                ).ravel()
            else:
                # Zero-weight rows get a window start of -dim, so no feature falls inside their window.
                slots = np.repeat(feature_ranks, entry_counts) - np.where(
                    sample_weights, window_starts[node_ids], -dim
                ).take(rows)
                matches = np.flatnonzero(
                    (slots >= 0) & (slots < self.offered) | (slots < self.offered - dim)
                )
                matches = np.repeat(matches, sample_weights[rows[matches]])
                keys = (
                    row_keys[rows[matches]]
                    + (
                        slots[matches].astype(np.int64) % dim * _MAX_BINS
                        + bins[matches]
                    )
                    * _N_CLASSES
                )
            all_keys = np.concatenate(
                [
                    keys,
                    np.repeat(
                        row_keys + self.offered * _MAX_BINS * _N_CLASSES, sample_weights
                    ),
                ]
            )
            if len(all_keys):
                yield tree_id, _downcast(*np.unique(all_keys, return_counts=True))

    def split(self, tree_id: int, histogram: _Counts) -> np.ndarray:
        """Return the tree's nodes after applying each frontier node's best split, if any reduces impurity."""
        nodes = self.trees[tree_id][0].copy()
        keys = histogram[0].astype(np.int64)
        bin_keys, inverse_indices = np.unique(keys // _N_CLASSES, return_inverse=True)
        counts = np.zeros((len(bin_keys), _N_CLASSES))
        counts[inverse_indices, keys % _N_CLASSES] = histogram[1]
        node_ids, slots = np.divmod(bin_keys // _MAX_BINS, self.offered + 1)
        is_total = slots == self.offered
        nodes["counts"][node_ids[is_total]] = counts[is_total]
        bin_keys = bin_keys[~is_total]
        counts = counts[~is_total]
        if not len(bin_keys):
            return nodes

        feature_ranks, window_starts = self._offers(tree_id)
        run_starts = _run_start_indices(bin_keys // _MAX_BINS)
        candidate_keys = bin_keys[run_starts] // _MAX_BINS
        node_ids, slots = np.divmod(candidate_keys, self.offered + 1)
        features = np.argsort(feature_ranks)[
            (window_starts[node_ids] + slots) % len(feature_ranks)
        ]
        totals = nodes["counts"][node_ids]
        bin_keys = np.concatenate(
            [bin_keys, candidate_keys * _MAX_BINS + self.zero_bins[features]]
        )
        counts = np.concatenate([counts, totals - np.add.reduceat(counts, run_starts)])
        order = np.argsort(bin_keys, kind="stable")
        bin_keys, candidate_indices = bin_keys[order], np.searchsorted(
            candidate_keys, bin_keys[order] // _MAX_BINS
        )
        left = (
            np.cumsum(counts[order], axis=0)
            - (np.cumsum(totals, axis=0) - totals)[candidate_indices]
        )
        right = totals[candidate_indices] - left
        gain = (
            _weighted_purity(left)
            + _weighted_purity(right)
            - _weighted_purity(totals)[candidate_indices]
        ) / totals.sum(axis=1)[candidate_indices]

        node_ids = node_ids[candidate_indices]
        min_child_size = np.minimum(left.sum(axis=1), right.sum(axis=1))
        valid_splits = np.flatnonzero(
            (gain > _EPSILON) & (min_child_size >= self.min_leaf)
        )
        ranked = valid_splits[np.lexsort((-gain[valid_splits], node_ids[valid_splits]))]
        best = ranked[_run_start_indices(node_ids[ranked])]
        left_children = len(nodes) + 2 * np.arange(len(best))
        for field, values in zip(
            _NODE_DTYPE.names,
            (
                features[candidate_indices[best]],
                bin_keys[best] % _MAX_BINS,
                left_children,
                gain[best],
            ),
        ):
            nodes[field][node_ids[best]] = values
        return np.concatenate(
            [
                nodes,
                _make_leaves(
                    len(nodes),
                    np.hstack([left[best], right[best]]).reshape(-1, _N_CLASSES),
                ),
            ]
        )


def _grow_level(binned_rdd: RDD, level: _Level) -> dict[int, np.ndarray]:
    broadcast_level = binned_rdd.context.broadcast(cloudpickle.dumps(level))

    def build_histograms(partition: Iterable[tuple]) -> Iterator[tuple[int, _Counts]]:
        local_level = cloudpickle.loads(broadcast_level.value)
        return (
            counts
            for block_id, block in partition
            for counts in local_level.count(block_id, block)
        )

    def split_nodes(
        partition: Iterable[tuple[int, _Counts]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        local_level = cloudpickle.loads(broadcast_level.value)
        return (
            (tree_id, local_level.split(tree_id, counts))
            for tree_id, counts in partition
        )

    try:
        n_partitions = min(len(level.trees), binned_rdd.getNumPartitions())
        return (
            binned_rdd.mapPartitions(build_histograms)
            .reduceByKey(_merge_counts, n_partitions)
            .mapPartitions(split_nodes)
            .collectAsMap()
        )
    finally:
        broadcast_level.destroy()


def _to_mllib_nodes(nodes: np.ndarray, edges: np.ndarray) -> Iterator[tuple]:
    """Yield a tree's nodes in MLlib's storage format, pruning splits whose leaves all predict the same class."""
    features, split_bins, left_children, gains, counts = (
        nodes[field].tolist() for field in _NODE_DTYPE.names
    )
    sizes = nodes["counts"].sum(axis=1)
    predictions = nodes["counts"].argmax(axis=1).tolist()
    impurities = (
        (sizes - _weighted_purity(nodes["counts"])) / np.maximum(sizes, 1)
    ).tolist()
    for node_id, left in reversed(list(enumerate(left_children))):
        if (
            left != node_id
            and left_children[left : left + 2] == [left, left + 1]
            and predictions[left] == predictions[left + 1]
        ):
            left_children[node_id] = node_id
    queue = [0]
    for mllib_id, node_id in enumerate(queue):
        stats = (
            mllib_id,
            float(predictions[node_id]),
            impurities[node_id],
            counts[node_id],
            int(sizes[node_id]),
        )
        if left_children[node_id] == node_id:
            yield *stats, -1.0, -1, -1, (-1, [], -1)
        else:
            yield *stats, gains[node_id], len(queue), len(queue) + 1, (
                features[node_id],
                [edges[features[node_id], split_bins[node_id]]],
                -1,
            )
            queue += [left_children[node_id], left_children[node_id] + 1]


def _to_mllib_model(
    spark: SparkSession,
    forest: RandomForestClassifier,
    trees: Sequence[np.ndarray],
    edges: np.ndarray,
) -> RandomForestClassificationModel:
    """Write the trees in MLlib's persistence format and load them, the only way MLlib accepts prebuilt trees."""

    def build_metadata_json(model_type: str, params: dict, **extra_fields: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "uid": forest.uid,
        }
        metadata |= {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    model_dir = scratch_dir(spark, "forest")
    params = {param.name: v for param, v in forest.extractParamMap().items()}
    forest_metadata = build_metadata_json(
        "RandomForest",
        params,
        numFeatures=len(edges),
        numClasses=_N_CLASSES,
        numTrees=len(trees),
    )
    create_small_dataframe(spark, [(forest_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{model_dir}/metadata")
    tree_metadata = [
        (tree_id, build_metadata_json("DecisionTree", {}), 1.0)
        for tree_id in range(len(trees))
    ]
    create_small_dataframe(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{model_dir}/treesMetadata")
    nodes = (
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree, edges)
    )
    create_small_dataframe(spark, nodes, _NODE_SCHEMA).write.parquet(
        f"{model_dir}/data"
    )
    return RandomForestClassificationModel.read().session(spark).load(model_dir)


def fit_sparse(
    forest: RandomForestClassifier, examples: DataFrame, n_rows: int, dim: int
) -> RandomForestClassificationModel:
    """Fit a random forest without densifying the dataset. ``featureSubsetStrategy`` must be a feature count."""
    edges = _compute_bin_edges(examples, n_rows, dim, forest.getSeed())
    tree_params = (
        int(forest.getFeatureSubsetStrategy()),
        forest.getMinInstancesPerNode(),
        forest.getBootstrap(),
    )
    zero_bins = (edges < 0).sum(axis=1).astype(np.uint8)

    def bin_partition(partition_id: int, partition: Iterable[Block]) -> Iterator[tuple]:
        return (
            ((partition_id, block_index), _bin_block(block, edges))
            for block_index, block in enumerate(partition)
        )

    trees = {
        tree_id: _make_leaves(0, np.zeros((1, _N_CLASSES)))
        for tree_id in range(forest.getNumTrees())
    }
    active_trees = {tree_id: (nodes, 0) for tree_id, nodes in trees.items()}
    binned_rdd = blocks(examples, max(1, _BLOCK_CELLS // dim)).mapPartitionsWithIndex(
        bin_partition
    )
    binned_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for depth in range(forest.getMaxDepth()):
            updated_trees = _grow_level(
                binned_rdd,
                _Level(active_trees, depth, zero_bins, *tree_params, forest.getSeed()),
            )
            active_trees = {
                tree_id: (updated_nodes, len(trees[tree_id]))
                for tree_id, updated_nodes in updated_trees.items()
                if len(updated_nodes) > len(trees[tree_id])
            }
            trees |= updated_trees
            if not active_trees:
                break
    finally:
        binned_rdd.unpersist()
    return _to_mllib_model(examples.sparkSession, forest, list(trees.values()), edges)
