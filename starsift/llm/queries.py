"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings.

Large outputs such as texts and token ids are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    regexp_extract,
    sha2,
    size,
    transform,
)

from starsift.llm.credentials import BASE_KINDS, find_credentials
from starsift.llm.exact_copies import fold_case, group_exact_duplicates
from starsift.llm.frames import attach, text_or_empty, deduplicate_by_doc_id
from starsift.llm.language import fit_language_model, identify_languages
from starsift.llm.near_copies import cluster_near_duplicates
from starsift.llm.neighbours import build_index
from starsift.llm.packing import chunk_documents, pack_chunks
from starsift.llm.repeats import remove_repeats
from starsift.llm.sentence_pieces import encode_documents
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.tokenizing import resolve_tokenizer_path
from starsift.llm.urls import ALLOW, BLOCK, Rule, classify_urls, extract_path
from starsift.runtime import scratch_dir
from starsift.sources.tables import repartition_small_scan, table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning its token count and digests."""
    encoded = encode_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_BPE_FILE),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    docs = _read_documents(spark, data_dir)
    digests = deduplicate_by_doc_id(docs).select(
        "doc_id", sha2(fold_case(text_or_empty()), 256).alias("text_sha256")
    )
    return group_exact_duplicates(docs).join(digests, "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = _table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=20)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarise the result per document."""
    return remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) n_removed",
        "bigint(size(spans)) n_spans",
        "sha2(kept, 256) kept_sha256",
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in packed sequences of 2,048 tokens."""
    chunks = chunk_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for the documents table."""
    return packing_plan(_read_documents(spark, data_dir))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token files, then read back and summarise each document."""
    path = scratch_dir(spark, "tokens")
    write_token_files(
        _table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=2,
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The last number in the URL path is the ``doc_id`` used to join labels. A page is unwanted if its
    document is labelled toxic or low quality, and unlabelled if the document has no labels.
    """
    url_doc_id = regexp_extract(
        extract_path(col("url")), "(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    pages = _table(spark, data_dir, "pages").select(
        "page_id", "url", url_doc_id.alias("doc_id")
    )
    is_unwanted = expr("max(greatest(toxic = 1, quality = 0)) unwanted")
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(is_unwanted)
    return classify_urls(
        attach(pages, labels, ["doc_id"], "page_id"), col("unwanted"), URL_RULES
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest of its ``BASE_KINDS`` matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_credentials(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))
