"""Brute-force reference implementations of the operators, for small inputs."""

import bisect
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np

_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def remove_repeated_spans(texts, size):
    """Remove repeated spans of at least ``size`` bytes; return each text's removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + size])
        for data in encoded_texts
        for i in range(len(data) - size + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if counts[hash(data[i : i + size])] > 1:
                repeat_mask[i : i + size] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(
                range(len(data)), repeat_mask.tolist().__getitem__
            )
            if is_repeat
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


def similar_pairs(texts, shingle_size=5, threshold=0.8):
    """Return the Jaccard similarity of each text pair that meets the threshold, keyed by index pair."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = (text or "").lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    similarity = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= threshold}


def smallest_connected(num_nodes, edges):
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def similarity_clusters(texts):
    pairs = similar_pairs(texts)
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    return {
        doc_id: (root, degrees[doc_id])
        for doc_id, root in enumerate(smallest_connected(len(texts), pairs))
    }


def telling_secrets(text):
    text = text or ""
    matches_by_kind = {
        "assign": [
            match
            for match in _SECRET_ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences produced by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def nearest_neighbors(vectors, query_ids, k):
    """Return each query's top-k ``(vec_id, score)`` pairs by dot product, excluding the query itself."""
    neighbors = {}
    for query_id in query_ids:
        scores = {}
        for vec_id, vector in vectors.items():
            scores[vec_id] = 0.0
            for left, right in zip(vectors[query_id], vector):
                scores[vec_id] += left * right
        del scores[query_id]
        neighbors[query_id] = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[
            :k
        ]
    return neighbors
