"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample. Each vector is assigned to the posting list of its nearest
centroid, and vectors near a boundary are replicated to several lists. A query traverses an in-memory
centroid graph and scans the lists whose centroids are within a ratio of its distance to the nearest
few. This pruning ratio is tuned against brute force on a query sample to reach the target recall.

For routing, vectors are scaled into the unit ball and augmented with one coordinate to lie on a
sphere, so the largest inner product becomes the smallest distance. Scores use the original vectors.

The lists are concatenated and split into equal-sized *shards*, so a list skewed by duplicate
vectors is spread over many tasks. Each shard processes its queries in blocks of bounded size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from starsift.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    lists,
    positions_in_runs,
    run_start_mask,
    sorted_distinct,
)
from starsift.llm.centroids import CentroidGraph, fit_balanced_centres, nearest_centres
from starsift.llm.frames import attach, deduplicate_by_key, stored

log = logging.getLogger(__name__)

MAX_EXACT_QUERIES = 10_000

_MAX_DENSE_CELLS = 1 << 19
_MERGE_FAN_IN = 512
# Distance ratios are relative to the nearest lists that together hold this many vectors per requested hit.
_CANDIDATES_PER_HIT = 8
_HITS_SCHEMA = (
    "query_id long, part long, hits array<struct<cost: double, vec_id: long>>"
)


@dataclass(frozen=True)
class IndexSettings:
    """Posting index settings. Centroids are fitted on at most ``sample_values / dimension`` rows.

    A vector is also assigned to lists within ``boundary_ratio`` times the distance to its nearest
    centroid, up to ``replicas`` in total. ``shard_postings`` and ``block_queries`` affect only partitioning.
    """

    list_vectors: int = 24
    max_lists: int = 8192
    sample_values: int = 1 << 23
    replicas: int = 4
    boundary_ratio: float = 1.03
    shard_postings: int = 16384
    block_queries: int = 4096
    seed: int = 0


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)``, dropping null ids and vectors that are null, zero or not fully finite.

    Valid rows are deduplicated by id, keeping the greatest vector in sort order.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    is_nonzero = "exists(embedding, x -> x != 0)"
    vectors = (
        df.selectExpr("bigint(vec_id) vec_id", "embedding")
        .filter(is_finite)
        .filter(is_nonzero)
    )
    return deduplicate_by_key(vectors, "vec_id", col("embedding"))


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to float64 rows, zero-padded or truncated (extra components would only multiply zeros)."""
    row = vectors.value_parent_indices().to_numpy()
    values = vectors.flatten().to_numpy()
    column = positions_in_runs(row)
    in_bounds = column < dimension
    matrix = np.zeros((len(vectors), dimension))
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def _augment_vectors(vectors: np.ndarray, scale: float) -> np.ndarray:
    scaled = vectors / scale
    extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return np.pad(queries / np.where(norms > 0, norms, 1), ((0, 0), (0, 1))).astype(
        np.float32
    )


def _top_k_hits(
    queries: pa.RecordBatch,
    vectors: pa.RecordBatch,
    candidate_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
    partition_id: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits. Each candidate group lists the query and vector rows to compare.

    Matrix products select a shortlist. Their rounding depends on a vector's position in the matrix,
    so the shortlist is rescored component by component to make identical vectors tie exactly.
    """
    dimension = int(vectors["embedding"].value_lengths().to_numpy().max())
    query_matrix = _to_matrix(queries["embedding"], dimension)
    vector_matrix = _to_matrix(vectors["embedding"], dimension)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()

    def rescore_top_k(
        pairs: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, vector_idx = np.divmod(
            sorted_distinct(np.concatenate(pairs)), len(vectors)
        )
        not_self = query_ids[query_idx] != vec_ids[vector_idx]
        query_idx = query_idx[not_self]
        vector_idx = vector_idx[not_self]
        score = np.zeros(not_self.sum())
        for query_values, vector_values in zip(
            np.ascontiguousarray(query_matrix.T), np.ascontiguousarray(vector_matrix.T)
        ):
            score += query_values.take(query_idx) * vector_values.take(vector_idx)
        order = np.lexsort((vec_ids[vector_idx], -score, query_idx))
        top_k = order[positions_in_runs(query_idx[order]) < k]
        return query_idx[top_k], vector_idx[top_k], score[top_k]

    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(vector_matrix, axis=1).max()
    )
    cutoff = np.full(len(queries), -np.inf)
    shortlist = [np.zeros(0, np.int64)]
    n_pending = 0
    for query_rows, vector_rows in candidate_groups:
        for query_idx in np.array_split(
            query_rows, math.ceil(len(query_rows) * len(vector_rows) / _MAX_DENSE_CELLS)
        ):
            scores = query_matrix[query_idx] @ vector_matrix[vector_rows].T
            if len(vector_rows) > k:
                # Keep k + 1 candidates, since one may be the query itself.
                cutoff[query_idx] = np.maximum(
                    cutoff[query_idx],
                    np.partition(scores, -k - 1)[:, -k - 1] - tolerance[query_idx],
                )
            row, column = np.nonzero(scores >= cutoff[query_idx, None])
            shortlist.append(query_idx[row] * len(vectors) + vector_rows[column])
            n_pending += len(row)
            if n_pending > 2 * k * len(queries):
                query_idx, vector_idx, score = rescore_top_k(shortlist)
                is_kth = positions_in_runs(query_idx) == k - 1
                cutoff[query_idx[is_kth]] = score[is_kth] - tolerance[query_idx[is_kth]]
                shortlist = [query_idx * len(vectors) + vector_idx]
                n_pending = 0

    query_idx, vector_idx, score = rescore_top_k(shortlist)
    starts = np.flatnonzero(run_start_mask(query_idx))
    # Use the negated score as the cost so that an ascending sort puts the best hit first.
    flat_hits = pa.StructArray.from_arrays(
        [-score, vec_ids[vector_idx]], ["cost", "vec_id"]
    )
    hits = lists(flat_hits, np.append(starts, len(query_idx)))
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[starts]],
            "part": np.full(len(starts), partition_id),
            "hits": hits,
        }
    )


def _merge_hits(hits: DataFrame, k: int, n_partitions: int) -> DataFrame:
    """Merge per-partition hits into a global top ``k`` with bounded fan-in. Requires ``part < n_partitions``."""
    top_k = expr(
        f"slice(array_distinct(sort_array(flatten(collect_list(hits)))), 1, {k}) hits"
    )
    while n_partitions > 1:
        hits = hits.groupBy(
            "query_id", expr(f"part div {_MERGE_FAN_IN}").alias("part")
        ).agg(top_k)
        n_partitions = math.ceil(n_partitions / _MERGE_FAN_IN)
    return hits.selectExpr("query_id", "posexplode(hits) AS (place, hit)").selectExpr(
        "query_id", "place + 1 rank", "hit.vec_id", "-hit.cost score"
    )


def _rows_by_list(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    row_idx = batch["lists"].value_parent_indices().to_numpy()
    list_ids = batch["lists"].flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(list_ids[order]))
    return dict(
        zip(list_ids[order[starts]].tolist(), np.split(row_idx[order], starts[1:]))
    )


def _route_to_shards(
    df: DataFrame, route: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Replicate each vector to its shards, with ``lists`` holding its posting list ids in that shard.

    ``route`` maps a batch to parallel arrays of row indices, list ids and shard ids.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            row_idx, list_ids, shard_ids = route(chunk)
            order = np.lexsort((shard_ids, row_idx))
            starts = np.flatnonzero(run_start_mask(row_idx[order], shard_ids[order]))
            replicas = chunk.select(["vec_id", "embedding"]).take(
                row_idx[order[starts]]
            )
            shard_lists = lists(
                list_ids[order].astype(np.int32), np.append(starts, len(order))
            )
            yield replicas.append_column("lists", shard_lists).append_column(
                "shard", pa.array(shard_ids[order[starts]])
            )

    vector_type = df.schema["embedding"].dataType.simpleString()
    return df.mapInArrow(
        route_batches,
        f"vec_id long, embedding {vector_type}, lists array<int>, shard long",
    )


def _brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    query_batches = queries.combine_chunks().to_batches()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_vectors, hits = [], None
        for batch in batches if queries.num_rows else ():
            candidates = pa.concat_batches([*top_vectors, batch])
            all_rows = np.arange(queries.num_rows), np.arange(len(candidates))
            hits = _top_k_hits(
                query_batches[0], candidates, [all_rows], k, batch["part"][0].as_py()
            )
            top_vectors = [
                candidates.filter(
                    np.isin(
                        candidates["vec_id"], hits["hits"].flatten().field("vec_id")
                    )
                )
            ]
        if hits is not None:
            yield hits

    with_partition_id = vectors.select(
        "vec_id", "embedding", spark_partition_id().alias("part")
    )
    return _merge_hits(
        with_partition_id.mapInArrow(scan_partition, _HITS_SCHEMA), k, _MERGE_FAN_IN**3
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute brute-force ground truth for ``PostingIndex.search``, to measure recall on a small query set."""
    valid_queries = filter_valid_vectors(queries).limit(MAX_EXACT_QUERIES + 1).toArrow()
    if valid_queries.num_rows > MAX_EXACT_QUERIES:
        raise ValueError(
            f"Brute force takes at most {MAX_EXACT_QUERIES} queries at a time."
        )
    return _brute_force_search(filter_valid_vectors(vectors), valid_queries, k)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if there are no true neighbours."""
    hits = retrieved.selectExpr("query_id", "vec_id", "1 hit")
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .selectExpr("coalesce(avg(coalesce(hit, 0)), 1)")
        .first()[0]
    )


@dataclass(frozen=True)
class PostingIndex:
    """Index over a materialised ``(vec_id, embedding, lists)`` table; ``list_bounds`` holds posting list offsets."""

    vectors: DataFrame
    graph: CentroidGraph
    list_bounds: np.ndarray
    settings: IndexSettings

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.96,
        tuning_queries: int = 256,
    ) -> DataFrame:
        """Return the approximate top ``k`` per ``(vec_id, embedding)`` query as ``(query_id, rank, vec_id, score)``.

        The score is the double-precision inner product, with ties broken by the smaller ``vec_id``.
        A query never matches its own id, and matches all other vectors if there are at most
        ``k``. Queries rejected by ``filter_valid_vectors`` produce no rows.
        """
        graph = self.graph
        offsets = self.list_bounds
        settings = self.settings
        queries = filter_valid_vectors(queries)
        ratio = self.tune_ratio(queries, k, target_recall, tuning_queries)

        def route_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            row_idx = batch["lists"].value_parent_indices().to_numpy()
            list_ids = batch["lists"].flatten().to_numpy()
            positions = offsets[list_ids] + batch["draw"].to_numpy()[row_idx] % (
                offsets[list_ids + 1] - offsets[list_ids]
            )
            return row_idx, list_ids, positions // settings.shard_postings

        def route_queries(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            points = _augment_queries(
                _to_matrix(batch["embedding"], graph.centres.shape[1] - 1)
            )
            row_idx, list_ids = graph.select(points, ratio, _CANDIDATES_PER_HIT * k)
            first_shard = offsets[list_ids] // settings.shard_postings
            n_shards = (
                (offsets[list_ids + 1] - 1) // settings.shard_postings - first_shard + 1
            )
            return (
                np.repeat(row_idx, n_shards),
                np.repeat(list_ids, n_shards),
                expand_ranges(first_shard, n_shards),
            )

        def search_shard(
            key: tuple, query_table: pa.Table, vector_table: pa.Table
        ) -> pa.Table:
            if not query_table.num_rows or not vector_table.num_rows:
                return pa.table({})
            query_batch, vector_batch = (
                table.combine_chunks().to_batches()[0]
                for table in (query_table, vector_table)
            )
            vector_rows = _rows_by_list(vector_batch)
            candidate_groups = [
                (rows, vector_rows[list_id])
                for list_id, rows in _rows_by_list(query_batch).items()
                if list_id in vector_rows
            ]
            return pa.Table.from_batches(
                [
                    _top_k_hits(
                        query_batch, vector_batch, candidate_groups, k, key[0].as_py()
                    )
                ]
            )

        routed_queries = stored(
            _route_to_shards(queries, route_queries), "shard-visits"
        )
        block_counts = routed_queries.groupBy("shard").agg(
            expr(f"ceil(count(*) / {settings.block_queries}) blocks")
        )
        postings = _route_to_shards(
            self.vectors.withColumn("draw", xxhash64("vec_id")), route_vectors
        )

        def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
            joined = attach(df, block_counts, ["shard"], "vec_id", "inner")
            return joined.selectExpr(*df.columns, f"{block_expr} block").groupBy(
                "shard", "block"
            )

        query_groups = group_by_block(routed_queries, "pmod(xxhash64(vec_id), blocks)")
        vector_groups = group_by_block(postings, "explode(sequence(0, blocks - 1))")
        hits = query_groups.cogroup(vector_groups).applyInArrow(
            search_shard, _HITS_SCHEMA
        )
        return _merge_hits(hits, k, math.ceil(offsets[-1] / settings.shard_postings))

    def tune_ratio(
        self, queries: DataFrame, k: int, target_recall: float, tuning_queries: int
    ) -> float:
        """Return the smallest pruning ratio that reaches ``target_recall`` on a random sample of valid queries."""
        sample = (
            queries.orderBy(xxhash64("vec_id"), "vec_id")
            .limit(tuning_queries)
            .toArrow()
            .sort_by("vec_id")
        )
        # Small enough to broadcast: at most k rows per sampled query.
        ground_truth = broadcast(_brute_force_search(self.vectors, sample, k))
        neighbours = (
            self.vectors.join(ground_truth, "vec_id")
            .select("query_id", "lists")
            .toArrow()
        )
        if not neighbours.num_rows:
            return 1.0
        points = _augment_queries(
            _to_matrix(
                sample["embedding"].combine_chunks(), self.graph.centres.shape[1] - 1
            )
        )
        query_idx = np.searchsorted(sample["vec_id"], neighbours["query_id"])
        list_ids = neighbours["lists"].combine_chunks()
        distances = self.graph.distances(
            points,
            query_idx[list_ids.value_parent_indices()],
            list_ids.flatten().to_numpy(),
        )
        radius = self.graph.radius(points, _CANDIDATES_PER_HIT * k)[query_idx]
        required_ratios = np.minimum.reduceat(
            distances, list_ids.offsets.to_numpy()[:-1]
        ) / np.maximum(radius, 1e-12)
        ratio = max(
            1.0, float(np.quantile(required_ratios, target_recall, method="higher"))
        ) * (1 + 1e-6)
        log.info(
            "Ratio %.4f reaches %.4f of the true neighbours.",
            ratio,
            np.mean(required_ratios <= ratio),
        )
        return ratio


def build_index(
    df: DataFrame, settings: IndexSettings = IndexSettings()
) -> PostingIndex:
    """Index the ``(vec_id, embedding)`` rows that pass ``filter_valid_vectors``; other columns are ignored.

    Vectors of different lengths are treated as zero-padded. If there are no valid vectors, every
    search returns an empty result.
    """
    vectors = filter_valid_vectors(df)
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    n_vectors, dimension, scale = vectors.selectExpr(
        "count(*)", "max(size(embedding))", f"max({norm_expr})"
    ).first()
    if n_vectors:
        randomised_ids = vectors.select("vec_id").orderBy(
            xxhash64("vec_id", lit(settings.seed)), "vec_id"
        )
        sample_ids = broadcast(
            randomised_ids.limit(max(1, settings.sample_values // dimension))
        )
        sample = (
            vectors.join(sample_ids, "vec_id")
            .toArrow()
            .sort_by("vec_id")
            .to_batches(4096)
        )
        points = np.concatenate(
            [
                _augment_vectors(_to_matrix(batch["embedding"], dimension), scale)
                for batch in sample
            ]
        )
        n_lists = min(math.ceil(n_vectors / settings.list_vectors), settings.max_lists)
        centres = fit_balanced_centres(points, n_lists, settings.seed)
    else:
        centres = np.zeros((1, 2), np.float32)

    @arrow_udf("array<int>")
    def assign_lists(embedding: pa.Array) -> pa.Array:
        nearest, distances = nearest_centres(
            _augment_vectors(_to_matrix(embedding, dimension), scale),
            centres,
            settings.replicas,
        )
        within_ratio = distances <= settings.boundary_ratio * distances[:, :1]
        return lists(
            nearest[within_ratio].astype(np.int32),
            sizes_to_offsets(within_ratio.sum(axis=1)),
        )

    indexed_vectors = stored(
        vectors.withColumn("lists", assign_lists("embedding")), "postings"
    )
    postings = indexed_vectors.selectExpr("posexplode(lists) AS (choice, number)")
    sizes, primary_counts = np.zeros((2, len(centres)), np.int64)
    for list_id, size, n_primary in (
        postings.groupBy("number")
        .agg(count("*"), expr("count_if(choice = 0)"))
        .collect()
    ):
        sizes[list_id], primary_counts[list_id] = size, n_primary
    return PostingIndex(
        indexed_vectors,
        CentroidGraph(centres, primary_counts, settings.seed),
        sizes_to_offsets(sizes),
        settings,
    )
