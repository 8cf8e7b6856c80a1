import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from starsift.llm import exact_copies
from starsift.llm.exact_copies import drop_copies, group_exact_duplicates
from starsift.llm.frames import (
    attach,
    prefilter_by_bitmap,
    stored,
    deduplicate_by_doc_id,
)
from tests.llm.corpus import create_documents_df, documents, generate_text
from tests.support import collect_dicts

LONG_TEXT = generate_text(100_000, 1)
TEXTS = [
    None,
    "",
    "Same Téxt",
    "same tÉxt",
    "SAME TéXT",
    "same text",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "A",
    " ",
    "last",
]
EXPECTED_KEEP_IDS = [1, 1, 4, 3, 4, 5, 8, 7, 8, 9, 10]


@pytest.mark.parametrize("plan", ["wide_shuffles", "nothing_is_small"])
def test_keeps_largest_id_per_duplicate_group(spark, request, plan):
    request.getfixturevalue(plan)
    expected = [
        (doc_id, keep_id, EXPECTED_KEEP_IDS.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(EXPECTED_KEEP_IDS)
    ]
    assert sorted(group_exact_duplicates(documents(spark, TEXTS)).collect()) == expected


def test_deduplication_preserves_columns(spark):
    docs_df = documents(spark, TEXTS)
    deduplicated_df = drop_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in collect_dicts(deduplicated_df)) == sorted(
        set(EXPECTED_KEEP_IDS)
    )


def test_hashes_only_texts_with_matching_length_and_prefix(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(
        exact_copies,
        "stored",
        lambda df, name: tables.setdefault(name, stored(df, name)),
    )
    group_exact_duplicates(
        documents(spark, ["abcx", "abcy", "abcde", "xbcx"]), prefix_characters=3
    )
    assert sorted(row.doc_id for row in tables["digests"].collect()) == [0, 1]


def test_deduplicates_rows_by_doc_id(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
    )
    assert sorted(
        deduplicate_by_doc_id(docs_df).select("doc_id", "text").collect()
    ) == [(1, "b"), (2, None)]


def test_skewed_join_key_is_spread_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) key")
    joined_df = attach(
        skewed_df, spark.range(8000).selectExpr("id key", "-id value"), ["key"], "id"
    )
    assert joined_df.filter("value <=> if(key < 8000, -key, NULL)").count() == 9000
    assert (
        max(
            n
            for _, n in joined_df.groupBy(spark_partition_id())
            .agg(count("value"))
            .collect()
        )
        < 3000
    )


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in prefilter_by_bitmap(
            spark.range(30_000), [col("id")], spark.range(0, 30_000, 7)
        ).collect()
    }
    assert candidate_ids >= set(range(0, 30_000, 7)) and len(candidate_ids) < 4300
