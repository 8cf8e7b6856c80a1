import logging
import random

import pytest

from starsift.llm import near_copies
from starsift.llm.cliques import find_cliques
from starsift.llm.components import connected_components
from starsift.llm.near_copies import (
    LSHForestSettings,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import collect_dicts


def apply_random_edits(original_words, n_edits, seed):
    edited_words = list(original_words)
    rng = random.Random(seed)
    for word in words(n_edits, seed):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


STORY = words(400, 1)
NOVEL = words(60_000, 2)
SHORT = words(14, 3)
TEXTS = [
    *(apply_random_edits(STORY[:150], 1 + seed % 3, seed) for seed in range(100, 160)),
    *(
        " ".join(STORY[200 + 8 * step :][:100])
        for step in (5, 0, 9, 3, 1, 7, 2, 8, 6, 4)
    ),
    *(generate_text(60, 4) + " " + generate_text(25, seed) for seed in range(200, 220)),
    *[apply_random_edits(STORY[:150], 1, 100).upper()] * 3,
    *(apply_random_edits(NOVEL, n_edits, 5) for n_edits in (0, 900, 2500)),
    *(" ".join(SHORT[:n_words]) for n_words in (14, 12, 10)),
    *EDGE_CASE_TEXTS,
]


def test_clusters_and_link_counts_match_brute_force(spark):
    rows = cluster_near_duplicates(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    assert {
        row.doc_id: (row.class_id, row.n_links) for row in rows
    } == brute_force.similarity_clusters(TEXTS)


def test_large_groups_are_tiled_without_missing_or_duplicate_pairs(
    spark, nothing_is_small
):
    pairs_df, members_df = find_similar_pairs(
        documents(spark, TEXTS),
        LSHForestSettings(block_documents=8, block_shingles=50_000),
    )
    representatives = {row.representative for row in members_df.collect()}
    similarity_by_pair = brute_force.similar_pairs(TEXTS)
    expected = [
        (*pair, similarity)
        for pair, similarity in similarity_by_pair.items()
        if representatives >= set(pair)
    ]
    assert sorted(pairs_df.collect()) == sorted(expected)
    assert any(similarity == 0.8 for _, _, similarity in expected)


def test_clique_and_adjacent_documents_match_brute_force(spark, nothing_is_small):
    variants = [
        apply_random_edits(STORY, 1 + seed % 8, seed) for seed in range(300, 380)
    ]
    texts = [*variants, *variants[::7], *TEXTS[:60], *EDGE_CASE_TEXTS]
    rows = cluster_near_duplicates(
        documents(spark, texts),
        LSHForestSettings(crowd_documents=5, block_documents=16),
    ).collect()
    assert {
        row.doc_id: (row.class_id, row.n_links) for row in rows
    } == brute_force.similarity_clusters(texts)


def test_large_near_duplicate_clique_skips_pairwise_verification(spark, monkeypatch):
    original_verify = near_copies._verified
    tile_row_counts = []

    def verify_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_copies, "_verified", verify_spy)
    rows = cluster_near_duplicates(
        documents(
            spark, [apply_random_edits(STORY, 3, seed) for seed in range(1000, 4000)]
        )
    ).collect()
    assert {(row.class_id, row.n_links) for row in rows} == {
        (0, 2999)
    } and tile_row_counts == [0]


def test_unrelated_texts_form_no_clique(spark):
    rows = [(doc_id, 0, 1, generate_text(30, doc_id)) for doc_id in range(20)]
    members_df = spark.createDataFrame(
        rows, "doc_id long, crowd long, copies long, text string"
    )
    assert find_cliques(members_df, 5, 0.8).isEmpty()


def test_keeps_one_document_per_cluster(spark):
    docs_df = documents(
        spark,
        [
            apply_random_edits(STORY, 1, 1),
            generate_text(50, 9),
            apply_random_edits(STORY, 1, 2),
            None,
            " ",
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row["doc_id"] for row in collect_dicts(deduplicated_df)
    ) == [0, 1, 3]


def test_lower_threshold_shortens_lsh_prefix(spark, caplog):
    docs_df = documents(spark, TEXTS[:4])
    with caplog.at_level(logging.INFO, "starsift.llm.near_copies"):
        find_similar_pairs(docs_df, LSHForestSettings(threshold=0.95))
        find_similar_pairs(docs_df, LSHForestSettings(threshold=0.5))
    assert [record.args[0] for record in caplog.records] == [8, 2]
    with pytest.raises(ValueError, match="cannot reach"):
        find_similar_pairs(docs_df, LSHForestSettings(trees=2))


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 70),
    ]
    expected = {
        node: root
        for node, root in enumerate(brute_force.smallest_connected(200, edges))
        if node != root
    }
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )
