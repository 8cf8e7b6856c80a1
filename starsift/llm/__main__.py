"""Apply one corpus operator to a Parquet table and write the result to a new directory."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.llm.credentials import redact_credentials
from starsift.llm.exact_copies import drop_copies
from starsift.llm.language import fit_language_model, identify_languages
from starsift.llm.near_copies import LSHForestSettings, drop_near_duplicates
from starsift.llm.neighbours import build_index
from starsift.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from starsift.llm.repeats import MIN_BYTES, remove_repeats
from starsift.llm.sentence_pieces import encode_documents
from starsift.llm.token_files import write_token_files
from starsift.llm.urls import classify_urls
from starsift.runtime import build_session


def _run_language_id(docs: DataFrame, labelled: str) -> DataFrame:
    return identify_languages(
        docs, fit_language_model(docs.sparkSession.read.parquet(labelled))
    )


def _run_near_dedup(docs: DataFrame, threshold: float) -> DataFrame:
    return drop_near_duplicates(docs, LSHForestSettings(threshold=threshold))


def _run_neighbour_search(vectors: DataFrame, queries: str, k: int) -> DataFrame:
    return build_index(vectors).search(vectors.sparkSession.read.parquet(queries), k)


def _run_url_classification(pages: DataFrame, label: str) -> DataFrame:
    return classify_urls(pages, col(label))


def _run_packing(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    return assemble_sequences(
        pack_chunks(chunk_documents(docs, tokenizer_path, end_id, capacity), capacity)
    )


def _make_parquet_command(operator: Callable[..., DataFrame]) -> Callable[..., None]:
    return lambda df, output_path, **options: operator(df, **options).write.parquet(
        output_path
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("starsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., None], summary: str, **options: object
    ) -> None:
        """Register a subcommand. Each option maps to its default value, or to its type if it is required."""
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("table")
        subparser.add_argument("output")
        for option, spec in options.items():
            kwargs = (
                {"type": spec, "required": True}
                if callable(spec)
                else {"type": type(spec), "default": spec}
            )
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        subparser.set_defaults(job=job)

    tokenizer_options = {"tokenizer_path": str, "end_id": int}
    add_command(
        "languages",
        _make_parquet_command(_run_language_id),
        "Add each text's language, learned from a table.",
        labelled=str,
    )
    add_command("dedup", _make_parquet_command(drop_copies), "Drop exact copies.")
    add_command(
        "near-dedup",
        _make_parquet_command(_run_near_dedup),
        "Drop near copies.",
        threshold=LSHForestSettings.threshold,
    )
    add_command(
        "repeats",
        _make_parquet_command(remove_repeats),
        "Cut out repeated passages.",
        min_bytes=MIN_BYTES,
    )
    add_command(
        "redact",
        _make_parquet_command(redact_credentials),
        "Replace credentials by a placeholder.",
    )
    add_command(
        "urls",
        _make_parquet_command(_run_url_classification),
        "Judge URLs by a column that marks some pages as unwanted or not.",
        label=str,
    )
    add_command(
        "neighbours",
        _make_parquet_command(_run_neighbour_search),
        "Find the nearest vectors of a table of queries.",
        queries=str,
        k=20,
    )
    add_command(
        "pieces",
        _make_parquet_command(encode_documents),
        "Encode texts with a SentencePiece model.",
        model_path=str,
    )
    add_command(
        "pack",
        _make_parquet_command(_run_packing),
        "Pack texts into token sequences.",
        **tokenizer_options,
        capacity=SEQUENCE_TOKENS,
    )
    add_command(
        "tokens",
        write_token_files,
        "Write texts as range-coded token files.",
        **tokenizer_options,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    input_path = options.pop("table")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    job(spark.read.parquet(input_path), output_path, **options)


if __name__ == "__main__":
    main()
