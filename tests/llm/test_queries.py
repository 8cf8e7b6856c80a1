"""Tests for the queries and the corpus pipeline on sample and empty tables."""

import hashlib
import math
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.llm import queries, queries_sql
from starsift.llm.frames import stored
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_table, by, collect_dicts, read_rows

QUERIES = [
    queries.document_languages,
    queries.sentence_piece_round_trip,
    queries.exact_copy_groups,
    queries.nearest_embeddings,
    queries.repeated_passage_removal,
    queries.packed_documents,
    queries.token_file_round_trip,
    queries.url_verdicts,
    queries.credential_findings,
    queries.near_copy_classes,
    corpus_pipeline.run,
]


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_rows(tiny_dir, "documents")
        )
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, tiny_dir, tmp_path, query):
    for name in ("documents", "embeddings", "pages", "labels"):
        pq.write_table(
            pq.read_schema(Path(tiny_dir, f"{name}.parquet")).empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions = by("doc_id", queries.document_languages(spark, data_dir))
    held_out_rows = [
        row
        for row in read_rows(data_dir, "documents")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert {row["doc_id"] for row in held_out_rows} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in held_out_rows
            ]
        )
        >= 0.99
    )


def test_sentencepiece_digests_match_reference(spark, tiny_dir, texts, piece_library):
    ids_by_doc = {
        doc_id: piece_library.encode(text, add_eos=True)
        for doc_id, text in texts.items()
    }
    assert sorted(queries.sentence_piece_round_trip(spark, tiny_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(piece_library.decode(ids)),
        )
        for doc_id, ids in ids_by_doc.items()
    ]


@pytest.fixture
def odd_dir(spark, tmp_path):
    """Write a documents table with edge-case texts, case-variant duplicates, a null ID and duplicate IDs."""
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "Twin É", "tWIN É", "twin é"]),
        (None, "twin é"),
        (0, "TWIN é"),
        (1, ""),
    ]
    pq.write_table(
        create_documents_df(spark, rows).toArrow(), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_exact_duplicate_groups_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_table(queries.exact_copy_groups(spark, data_dir).toArrow(), expected)


def test_neighbour_recall(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    expected = brute_force.nearest_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = {
        (row.query_id, row.vec_id, row.score)
        for row in queries.nearest_embeddings(spark, data_dir).collect()
    }
    assert len(actual) == 20 * len(expected)
    assert (
        np.mean(
            [
                (query_id, *hit) in actual
                for query_id, top_k in expected.items()
                for hit in top_k
            ]
        )
        >= 0.9
    )


def test_repeated_span_removal_matches_brute_force(spark, tiny_dir, texts):
    reference_results = zip(
        texts.items(), brute_force.remove_repeated_spans(texts.values(), 400)
    )
    assert sorted(queries.repeated_passage_removal(spark, tiny_dir).collect()) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for (doc_id, text), (spans, retained_bytes) in reference_results
    ]


def test_packing_preserves_tokens_with_near_optimal_sequence_count(
    spark, tiny_dir, texts, library_ids
):
    ids_by_doc = {doc_id: [*library_ids(text), 0] for doc_id, text in texts.items()}
    rows = queries.packed_documents(spark, tiny_dir).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert all(
        row.ids_crc32 == crc32(ids_by_doc[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert len({row.sequence_id for row in rows}) <= 1.02 * math.ceil(
        total_tokens / 2048
    )


def test_token_file_checksums_match_reference(spark, tiny_dir, texts, library_ids):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*library_ids(text), 2]
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_round_trip(spark, tiny_dir).collect()) == expected


def test_every_page_gets_a_verdict(spark, tiny_dir):
    rows = queries.url_verdicts(spark, tiny_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        row["page_id"] for row in read_rows(tiny_dir, "pages")
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.purity >= 0.8 else "allow")
        for row in rows
    )


def test_credential_digests_match_reference(spark, data_dir):
    findings = by("doc_id", queries.credential_findings(spark, data_dir))
    for doc in read_rows(data_dir, "documents"):
        row, spans = findings[doc["doc_id"]], brute_force.telling_secrets(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )


def test_near_duplicate_clusters_match_brute_force(spark, data_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
        )
    )
    clusters = brute_force.similarity_clusters(texts)
    expected = [
        (doc_ids[i], doc_ids[root], n_links) for i, (root, n_links) in clusters.items()
    ]
    assert sorted(queries.near_copy_classes(spark, data_dir).collect()) == expected


def test_pipeline_stages_filter_deduplicate_redact_and_pack(
    spark, tiny_dir, library_ids
):
    samples = [
        row
        for row in read_rows(tiny_dir, "documents")
        if not brute_force.telling_secrets(row["text"])
    ]
    clean_rows = list(
        {
            row["lang"]: (row["text"], row["lang"])
            for row in samples
            if 1500 < row["n_chars"] < 4000
        }.values()
    )
    (text, lang), first_injected_id = clean_rows[0], len(clean_rows)
    # The password is fake test data.
    text_with_password = f"{text[:300]} password=abcdefg"
    injected_rows = [
        ("123 456", lang),
        (None, None),
        (text, None),
        (f"{text} more", lang),
        (text_with_password, lang),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(clean_rows + injected_rows)]
    )

    doc_ids_by_stage = [set(range(len(clean_rows + injected_rows)))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, tiny_dir), "stage")
        assert output_df.columns == docs_df.columns
        docs_df = output_df
        doc_ids_by_stage.append(set(by("doc_id", docs_df)))
    assert [
        before - after for before, after in zip(doc_ids_by_stage, doc_ids_by_stage[1:])
    ] == [
        {first_injected_id, first_injected_id + 1},
        {0},
        {first_injected_id + 3},
        set(),
    ]
    assert (
        by("doc_id", docs_df)[first_injected_id + 4]["text"]
        == f"{text[:300]} [REDACTED]"
    )
    chunks = collect_dicts(corpus_pipeline.STAGES[-1][1](spark, docs_df, tiny_dir))
    assert sum(row["length"] for row in chunks) == sum(
        len(library_ids(row["text"])) + 1 for row in collect_dicts(docs_df)
    )
