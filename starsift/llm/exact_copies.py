"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by prefix hash, and only candidates that share both are
hashed in full. Text is never shuffled: the second scan is filtered with a bitmap of candidate
keys. Groups are partially aggregated before the shuffle, so heavily duplicated texts do not
cause skew.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    octet_length,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from starsift.llm.frames import (
    attach,
    select_id_and_text,
    prefilter_by_bitmap,
    stored,
    deduplicate_by_doc_id,
    exclude_documents,
)

PREFIX_CHARACTERS = 64


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is much faster than ``translate`` and is equivalent for ASCII-only text.
    is_ascii = F.length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).count().filter("count > 1").drop("count")


def _copies(texts: DataFrame, prefix_characters: int) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size)`` for documents that have an exact duplicate."""
    length = octet_length("text")
    prefix_hash = xxhash64(fold_case(substring("text", 1, prefix_characters)))
    blocking_keys = stored(
        texts.select(length.alias("length"), prefix_hash.alias("prefix")), "outlines"
    )
    same_length = prefilter_by_bitmap(
        blocking_keys, [col("length")], _find_duplicate_keys(blocking_keys, "length")
    )
    same_prefix = prefilter_by_bitmap(
        texts,
        [length, prefix_hash],
        _find_duplicate_keys(same_length, "length", "prefix"),
    )

    digest = unhex(sha2(fold_case(col("text")), 256))
    digests = stored(same_prefix.select("doc_id", digest.alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return attach(
        digests, groups.filter("group_size > 1"), ["digest"], "doc_id", "inner"
    ).drop("digest")


def group_exact_duplicates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` for every document.

    Texts are duplicates if they are identical after ``fold_case``; null is treated as empty. Each
    group keeps its largest ``doc_id``. ``prefix_characters`` affects only how many texts are hashed
    in full, never the result. Rows with a null id are dropped, the rest are deduplicated by id
    (see ``deduplicate_by_doc_id``), and other columns are ignored.
    """
    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    return (
        texts.select("doc_id")
        .join(_copies(texts, prefix_characters), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) keep_id",
            "coalesce(group_size, 1) group_size",
        )
        .withColumn("kept", expr("doc_id = keep_id"))
    )


def drop_copies(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Drop exact duplicates as defined by ``group_exact_duplicates``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs,
        _copies(select_id_and_text(docs), prefix_characters).filter(
            "doc_id != keep_id"
        ),
    )
