"""Jaccard similarity self-join on word shingles using a MinHash LSH forest (Bawa et al., 2005).

1. Compute a signature for each document: one string of MinHash digits per *tree*. A tree's sorted
   strings form a prefix trie, and similar documents share a long prefix in some tree. Documents
   with identical shingle sets are collapsed into one representative.
2. Reduce the required prefix length from the full depth until both the expected and the measured
   recall reach the target. Recall is measured on one probe per document: a subset of its shingles
   that just meets the similarity threshold.
3. Take candidates from the trie nodes at that depth that contain multiple documents. Nodes from
   different trees with the same minimum document id (the *hub*) are merged into one bucket, so a
   text is shuffled once per hub rather than once per tree.
4. In large buckets, identify a clique with one comparison per document (see ``cliques``). Its
   links are counted without being enumerated, so the cost is linear in the clique size.
5. Verify all remaining pairs in a bucket exactly, using matrix products over full shingle sets.
   Each pair is assigned to the first tree in which it collides, so it is counted once. Large
   buckets are split into blocks, and each pair of blocks forms a task-sized *tile*. No candidate
   is dropped, and pairs never have to be materialised as rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    substring,
    try_element_at,
    xxhash64,
)

from starsift.bounded import broadcast_if_small
from starsift.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from starsift.llm.cliques import find_cliques
from starsift.llm.components import connected_components
from starsift.llm.frames import (
    attach,
    select_id_and_text,
    prefilter_by_bitmap,
    stored,
    deduplicate_by_doc_id,
    exclude_documents,
)
from starsift.llm.minhash import MinHasher, intersection_sizes, shingle_set
from starsift.runtime import shuffle_partitions

log = logging.getLogger(__name__)

_TILE_KEYS = ("hub", "low", "high")


@dataclass(frozen=True)
class LSHForestSettings:
    """Settings for linking texts whose ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``target_recall`` is the minimum probability of finding a pair exactly at the threshold; recall
    is higher for more similar pairs. Buckets with more than ``crowd_documents`` documents are
    searched for a clique. That limit and the block sizes affect only performance.
    """

    words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99995
    trees: int = 40
    depth: int = 8
    seed: int = 0
    crowd_documents: int = 64
    block_documents: int = 1024
    block_shingles: int = 1 << 20

    def expected_recall(self, prefix: int) -> float:
        return 1 - (1 - self.threshold**prefix) ** self.trees


class _TileLinks(NamedTuple):
    """A tile's documents and verified links; ``left`` and ``right`` are indices into ``doc_ids``."""

    doc_ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def _compute_sketches(texts: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Compute each document's shingle set digest and size, signature, and longest prefix matched by its probe."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(forest.trees * forest.depth, forest.seed)
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = [
                shingle_set(text, forest.words) for text in batch["text"].to_pylist()
            ]
            probe_sizes = [
                math.ceil(forest.threshold * len(shingles)) for shingles in shingle_sets
            ]
            probe_hashes = np.array(
                [
                    hasher.minima(shingles[:n])
                    for shingles, n in zip(shingle_sets, probe_sizes)
                ]
            )
            full_hashes = np.minimum(
                probe_hashes,
                [
                    hasher.minima(shingles[n:])
                    for shingles, n in zip(shingle_sets, probe_sizes)
                ],
            )
            prefix_matches = np.logical_and.accumulate(
                (probe_hashes == full_hashes).reshape(-1, forest.trees, forest.depth),
                axis=2,
            )
            digits = (full_hashes >> 1).astype("<u2")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "signature": to_binary_array(
                        digits.ravel(),
                        np.arange(len(shingle_sets) + 1) * digits.shape[1],
                    ),
                    "probe_prefix": prefix_matches.sum(axis=2).max(axis=1),
                }
            )

    schema = "doc_id long, digest binary, n_shingles long, signature binary, probe_prefix long"
    return stored(texts.mapInArrow(sketch_batches, schema), "sketches")


def _choose_prefix_length(sketches: DataFrame, forest: LSHForestSettings) -> int:
    """Return the longest prefix length that reaches the target recall for pairs at the threshold."""
    probe_counts = dict(
        sketches.groupBy("probe_prefix").agg(count_distinct("digest")).collect()
    )
    for prefix in range(forest.depth, 0, -1):
        n_missed = sum(
            n for match_length, n in probe_counts.items() if match_length < prefix
        )
        measured_recall = 1 - n_missed / max(1, sum(probe_counts.values()))
        if min(measured_recall, forest.expected_recall(prefix)) >= forest.target_recall:
            log.info(
                "Prefixes of %d digits find %.6f of the probes.",
                prefix,
                measured_recall,
            )
            return prefix
    raise ValueError(
        f"{forest.trees} trees cannot reach a recall of {forest.target_recall}; use more."
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, representative, copies)`` for documents whose shingle set is not unique."""
    digests = sketches.select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), count("*").alias("copies")
    )
    duplicates = attach(
        digests, groups.filter("copies > 1"), ["digest"], "doc_id", "inner"
    )
    return stored(duplicates.drop("digest"), "equal-sets")


def _find_candidates(
    representatives: DataFrame, forest: LSHForestSettings, prefix: int
) -> DataFrame:
    """Return documents that share a trie node, with ``hubs``: the node's hub per tree, or null if unshared."""
    prefixes = (
        substring("signature", 2 * forest.depth * tree + 1, 2 * prefix)
        for tree in range(forest.trees)
    )
    node_ids = array(
        *(xxhash64(lit(tree), prefix_col) for tree, prefix_col in enumerate(prefixes))
    )
    nodes = representatives.select(
        "doc_id", "copies", "n_shingles", posexplode(node_ids).alias("tree", "node")
    )
    node_sizes = nodes.groupBy("node").agg(
        F.min("doc_id").alias("hub"), count("*").alias("n")
    )
    shared_nodes = stored(node_sizes.filter("n > 1").drop("n"), "shared-nodes")
    filtered_nodes = stored(
        prefilter_by_bitmap(nodes, [col("node")], shared_nodes.select("node")),
        "node-visits",
    )
    return (
        attach(filtered_nodes, shared_nodes, ["node"], "doc_id", "inner")
        .groupBy("doc_id", "copies", "n_shingles")
        .agg(expr("map_from_entries(collect_list(struct(tree, hub))) hubs"))
        .withColumn(
            "hubs",
            array(*(try_element_at("hubs", lit(tree)) for tree in range(forest.trees))),
        )
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    """Explode each candidate into one row per bucket it belongs to, keyed by ``hub``."""
    return candidates.withColumn(
        "hub", explode(array_distinct(array_compact("hubs")))
    ).drop("hubs")


def _join_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialised table of documents, prefiltering so few unmatched texts are shuffled."""
    return prefilter_by_bitmap(texts, [col("doc_id")], rows.select("doc_id")).join(
        rows, "doc_id"
    )


def _find_candidate_cliques(
    candidates: DataFrame, texts: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Run ``find_cliques`` on buckets larger than ``crowd_documents``, using each document's largest bucket."""
    memberships = _explode_buckets(candidates)
    large_buckets = (
        memberships.groupBy("hub").count().filter(f"count > {forest.crowd_documents}")
    )
    largest_bucket = expr("max_by(hub, struct(count, hub)) crowd")
    members = (
        attach(memberships, large_buckets, ["hub"], "doc_id", "inner")
        .groupBy("doc_id", "copies")
        .agg(largest_bucket)
    )
    return find_cliques(
        _join_texts(stored(members, "crowd-members"), texts),
        forest.words,
        forest.threshold,
    )


def _assign_blocks(memberships: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Assign each bucket member a ``block``, to be compared with the bucket's first ``rivals`` blocks.

    A bucket's largest clique occupies the trailing *inner* blocks, which are compared only with *outer* blocks.
    """
    n_partitions = shuffle_partitions(memberships.sparkSession)

    def build_block_count_sql(n_docs: str, n_shingles: str) -> str:
        size_terms = f"({n_docs}) / {forest.block_documents}, ({n_shingles}) / {forest.block_shingles}"
        # Smaller blocks replicate each text more often, so use them only when partitions would otherwise be empty.
        parallelism_term = (
            f"least(4 * ({n_docs}) / {forest.block_documents}, sqrt({n_partitions}))"
        )
        return f"ceil(greatest({size_terms}, {parallelism_term}))"

    inner_docs = "coalesce(main.n, 0)"
    inner_shingles = "coalesce(main.shingles, 0)"
    largest_clique = expr(
        "max(struct(n, shingles, clique)) FILTER (WHERE clique IS NOT NULL)"
    )
    block_counts = (
        memberships.groupBy("hub", "clique")
        .agg(count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
        .groupBy("hub")
        .agg(
            F.sum("n").alias("n"),
            F.sum("shingles").alias("shingles"),
            largest_clique.alias("main"),
        )
        .selectExpr(
            "hub",
            "main.clique inner_clique",
            f"{build_block_count_sql(inner_docs, inner_shingles)} n_inner",
            f"{build_block_count_sql(f'n - {inner_docs}', f'shingles - {inner_shingles}')} n_outer",
        )
        .filter("n_inner > 0 OR n_outer > 1")
    )
    is_inner = "clique = inner_clique"
    doc_hash = "xxhash64(doc_id)"
    return (
        attach(memberships, block_counts, ["hub"], "doc_id")
        .fillna({"n_inner": 0, "n_outer": 1})
        .selectExpr(
            "doc_id",
            "hub",
            f"if({is_inner}, n_outer + pmod({doc_hash}, n_inner), pmod({doc_hash}, n_outer)) block",
            f"if({is_inner}, n_outer, n_outer + n_inner) rivals",
        )
        .filter("rivals > 0")
    )


def _build_tiles(
    candidates: DataFrame, texts: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Replicate each candidate and its text to every tile ``(hub, low, high)`` that includes its ``block``.

    A bucket's tiles are partitioned round-robin. A document without a clique is given a singleton clique.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    assignments = _assign_blocks(_explode_buckets(candidates), forest)
    doc_buckets = assignments.groupBy("doc_id").agg(
        expr("collect_list(struct(hub, block, rivals)) cells")
    )
    fill_null_exprs = (
        "coalesce(clique, doc_id) clique",
        "transform(hubs, hub -> coalesce(hub, doc_id)) hubs",
    )
    return (
        _join_texts(stored(candidates.join(doc_buckets, "doc_id"), "cells"), texts)
        .selectExpr("doc_id", "copies", "text", *fill_null_exprs, "inline(cells)")
        .selectExpr("*", "explode(sequence(0, rivals - 1)) other")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("rivals", "other")
        .repartitionById(
            n_partitions,
            expr(
                f"int(pmod(hash(hub) + high * (high + 1) div 2 + low, {n_partitions}))"
            ),
        )
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _verify_tile(tile: pa.RecordBatch, forest: LSHForestSettings) -> _TileLinks | None:
    doc_ids, block, clique = (
        tile[name].to_numpy() for name in ("doc_id", "block", "clique")
    )
    hub, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    hubs = tile["hubs"].flatten().to_numpy().reshape(len(tile), -1)
    collisions = hubs[left, None] == hubs[None, right]
    pair_mask = collisions.any(axis=2) & (
        hubs[left[:, None], collisions.argmax(axis=2)] == hub
    )
    pair_mask &= clique[left, None] != clique[right]
    if low == high:
        pair_mask &= doc_ids[:, None] < doc_ids
    rows = pair_mask.any(axis=1)
    columns = pair_mask.any(axis=0)
    if not rows.any():
        return None

    left = left[rows]
    right = right[columns]
    pair_mask = pair_mask[rows][:, columns]
    shingle_sets = [np.zeros(0, np.uint64)] * len(tile)
    for doc_idx in {*left.tolist(), *right.tolist()}:
        shingle_sets[doc_idx] = shingle_set(tile["text"][doc_idx].as_py(), forest.words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlap = intersection_sizes(shingle_sets, left, right)
    similarity = overlap / (sizes[left, None] + sizes[right] - overlap)
    rows, columns = np.nonzero(pair_mask & (similarity >= forest.threshold))
    links = _TileLinks(
        doc_ids,
        tile["copies"].to_numpy(),
        left[rows],
        right[columns],
        similarity[rows, columns],
    )
    return links if len(rows) else None


def _run_lsh_search(
    texts: DataFrame, forest: LSHForestSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``_find_candidates`` and ``_group_identical_sets``."""
    sketches = _compute_sketches(texts, forest)
    identical_sets = _group_identical_sets(sketches)
    representatives = (
        sketches.join(broadcast_if_small(identical_sets), "doc_id", "left")
        .filter("representative IS NULL OR representative = doc_id")
        .fillna({"copies": 1})
    )
    return (
        stored(
            _find_candidates(
                representatives, forest, _choose_prefix_length(sketches, forest)
            ),
            "candidates",
        ),
        identical_sets,
    )


def _verified(
    tiles: DataFrame,
    forest: LSHForestSettings,
    report: Callable[[_TileLinks], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Verify each tile and convert its links to output columns with ``report``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, _TILE_KEYS):
            for start, stop in pairwise(offsets):
                if links := _verify_tile(batch[start:stop], forest):
                    yield pa.record_batch(report(links))

    return tiles.mapInArrow(verify_batches, schema)


def _summarise_links(links: _TileLinks) -> dict[str, np.ndarray]:
    """Return each linked document's degree (counting copies) and its component's minimum id within the tile."""
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    degrees = np.bincount(src, links.copies[dst], len(links.doc_ids)).astype(np.int64)
    component_ids = links.doc_ids.copy()
    while (component_ids[links.left] != component_ids[links.right]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    is_linked = degrees > 0
    return {
        "doc_id": links.doc_ids[is_linked],
        "anchor": component_ids[is_linked],
        "partners": degrees[is_linked],
    }


def _assign_representatives(texts: DataFrame, identical_sets: DataFrame) -> DataFrame:
    joined = texts.select("doc_id").join(identical_sets, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "coalesce(representative, doc_id) representative",
        "coalesce(copies, 1) copies",
    )


def _build_clusters(texts: DataFrame, forest: LSHForestSettings) -> DataFrame:
    candidates, identical_sets = _run_lsh_search(texts, forest)
    cliques = _find_candidate_cliques(candidates, texts, forest)
    tiles = _build_tiles(
        candidates.join(cliques.drop("partners"), "doc_id", "left"), texts, forest
    )
    summaries = _verified(
        tiles, forest, _summarise_links, "doc_id long, anchor long, partners long"
    )
    summaries = stored(
        summaries.unionByName(cliques.withColumnRenamed("clique", "anchor")),
        "link-summaries",
    )
    roots = connected_components(summaries.select("doc_id", "anchor")).toDF(
        "representative", "root"
    )
    degrees = summaries.groupBy(col("doc_id").alias("representative")).agg(
        F.sum("partners").alias("partners")
    )
    return (
        _assign_representatives(texts, identical_sets)
        .transform(
            attach,
            degrees.join(roots, "representative", "left"),
            ["representative"],
            "doc_id",
        )
        .selectExpr(
            "doc_id",
            "coalesce(root, representative) class_id",
            "copies - 1 + coalesce(partners, 0) n_links",
        )
    )


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id, n_links)`` for every document.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates. ``class_id`` is the minimum id in the document's connected component. Texts are
    never truncated. A text with too few words becomes a single shingle, so null, empty and blank
    texts are duplicates of each other. Rows with a null id are dropped, the rest are deduplicated
    by id (see ``deduplicate_by_doc_id``), and other columns are ignored.
    """
    return _build_clusters(select_id_and_text(deduplicate_by_doc_id(docs)), forest)


def find_similar_pairs(
    docs: DataFrame, forest: LSHForestSettings = LSHForestSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the links ``(left_id, right_id, similarity)`` between representatives, and a mapping table.

    The mapping has ``(doc_id, representative, copies)`` for every document; the representative is the
    minimum id with the same shingle set. Edge cases are handled as in ``cluster_near_duplicates``.
    """

    def extract_pairs(links: _TileLinks) -> dict[str, np.ndarray]:
        ids = np.sort([links.doc_ids[links.left], links.doc_ids[links.right]], axis=0)
        return {"left_id": ids[0], "right_id": ids[1], "similarity": links.similarity}

    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    candidates, identical_sets = _run_lsh_search(texts, forest)
    tiles = _build_tiles(
        candidates.withColumn("clique", lit(None).cast("long")), texts, forest
    )
    links = _verified(
        tiles, forest, extract_pairs, "left_id long, right_id long, similarity double"
    )
    return links, _assign_representatives(texts, identical_sets)


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Keep the minimum-id document in each cluster (see ``cluster_near_duplicates``), with all its columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs,
        _build_clusters(select_id_and_text(docs), forest).filter("doc_id != class_id"),
    )
