"""Word shingling, MinHash signatures and exact set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from starsift.llm.arrays import run_start_mask, sorted_distinct

_HASH_BATCH_SIZE = 512
_MAX_DENSE_CELLS = 1 << 22


def shingle_set(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_size`` words.

    The text is lowercased and split on whitespace. A text with fewer words than ``shingle_size``,
    including an empty text, produces a single shingle.
    """
    tokens = map(str.encode, text.lower().split() or [""])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)
    window_size = min(shingle_size, len(hashes))
    shingles = hashes[: len(hashes) - window_size + 1]
    for offset in range(1, window_size):
        shingles = (shingles ^ shingles >> 29) * np.uint64(0xBF58476D1CE4E5B9) + hashes[
            offset:
        ][: len(shingles)]
    return sorted_distinct(shingles)


class MinHasher:
    """Compute MinHash signatures with a fixed family of hash functions.

    The probability that two sets have the same minimum under one function approximates their Jaccard similarity.
    """

    def __init__(self, n_hashes: int, seed: int):
        self._factors = (
            np.random.RandomState(seed).randint(0, 1 << 32, n_hashes, np.uint32) | 1
        )

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        # Shingles are already hashed, so a single multiplication is an adequate permutation.
        keys = shingles.astype(np.uint32)[:, None] | 1
        signature = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(keys), _HASH_BATCH_SIZE):
            np.minimum(
                signature,
                (keys[start : start + _HASH_BATCH_SIZE] * self._factors).min(axis=0),
                out=signature,
            )
        return signature


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets indexed by ``left`` and ``right`` using matrix products.

    Elements that occur in only one set are skipped, so a set's intersection with itself may be undercounted.
    """
    elements = np.concatenate(sets)
    sort_order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        sort_order
    ]
    is_run_start = run_start_mask(elements[sort_order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = set_indices[is_shared]
    column_indices = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(left), len(right)))
    n_columns = column_indices[-1] + 1 if len(column_indices) else 0
    block_width = max(1, _MAX_DENSE_CELLS // len(sets))
    for start in range(0, n_columns, block_width):
        block_slice = slice(
            *np.searchsorted(column_indices, [start, start + block_width])
        )
        presence = np.zeros(
            (len(sets), min(block_width, n_columns - start)), np.float32
        )
        presence[set_indices[block_slice], column_indices[block_slice] - start] = 1
        counts += presence[left] @ presence[right].T
    return counts
