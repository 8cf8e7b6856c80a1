"""Find cliques of near-duplicate documents without pairwise comparisons.

Jaccard distance is a metric, so texts within half the maximum distance of a common centre all
match each other. The centre of a candidate group (``crowd``) is the set of shingles present in
the majority of a small sample of its members, which approximates their common source text. Each
member needs one exact comparison with the centre. A poor centre only shrinks the clique; it never
produces a false positive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, lit, min_by, pmod, xxhash64

from starsift.llm.frames import attach, stored
from starsift.llm.minhash import shingle_set

_CENTRE_SAMPLE_SIZE = 9


def _compute_centres(members_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``(crowd, centre)`` rows, with each centre's sorted shingles encoded as bytes."""

    def find_majority_shingles(texts: list[str]) -> bytes:
        shingles, counts = np.unique(
            np.concatenate([shingle_set(text, shingle_size) for text in texts]),
            return_counts=True,
        )
        return shingles[2 * counts > len(texts)].tobytes()

    @arrow_udf("binary")
    def centre_udf(samples: pa.Array) -> pa.Array:
        return pa.array(
            [find_majority_shingles(texts.as_py()) for texts in samples], pa.binary()
        )

    sample_bucket = pmod(xxhash64("doc_id"), lit(_CENTRE_SAMPLE_SIZE))
    sample_df = members_df.groupBy("crowd", sample_bucket).agg(
        min_by("text", "doc_id").alias("text")
    )
    grouped_df = sample_df.groupBy("crowd").agg(collect_list("text").alias("texts"))
    return stored(
        grouped_df.select("crowd", centre_udf("texts").alias("centre")), "crowd-centres"
    )


def find_cliques(
    members_df: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return ``(doc_id, clique, partners)`` for the ``(doc_id, crowd, copies, text)`` rows near their group's centre.

    ``clique`` is the smallest ID in the clique, and ``partners`` is the sum of the other members' ``copies``.
    Every pair in a clique has a Jaccard similarity of at least ``threshold``. IDs must be unique and all values non-null.
    """

    def jaccard_similarity(text: str, centre: bytes) -> float:
        text_shingles = shingle_set(text, shingle_size)
        centre_shingles = np.frombuffer(centre, np.uint64)
        n_shared = len(
            np.intersect1d(text_shingles, centre_shingles, assume_unique=True)
        )
        return n_shared / (len(text_shingles) + len(centre_shingles) - n_shared)

    @arrow_udf("double")
    def similarity_udf(texts: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            map(jaccard_similarity, texts.to_pylist(), centres.to_pylist()),
            pa.float64(),
        )

    members_df = stored(members_df, "crowds")
    with_centres_df = attach(
        members_df,
        _compute_centres(members_df, shingle_size),
        ["crowd"],
        "doc_id",
        "inner",
    )
    # Use a strict inequality so that rounding cannot admit a text just outside the bound.
    matched_df = with_centres_df.filter(
        similarity_udf("text", "centre") > (1 + threshold) / 2
    )
    matched_df = stored(matched_df.select("doc_id", "crowd", "copies"), "cliques")
    totals_df = matched_df.groupBy("crowd").agg(
        F.min("doc_id").alias("clique"), F.sum("copies").alias("size")
    )
    return attach(matched_df, totals_df, ["crowd"], "doc_id", "inner").selectExpr(
        "doc_id", "clique", "size - copies partners"
    )
