"""Tests that each CLI command calls its operator with the right arguments and writes the output."""

import pytest

from starsift.llm.__main__ import main
from starsift.llm.queries import BYTE_BPE_FILE, PIECE_BPE_FILE
from starsift.llm.tokenizing import resolve_tokenizer_path

# Maps each command to a column expected in its output.
COMMANDS = {
    "languages --labelled TABLE": "lang_pred",
    "dedup": "text",
    "near-dedup --threshold 0.9": "text",
    "repeats --min-bytes 4": "kept",
    "redact": "text",
    "urls --label spam": "verdict",
    "neighbours --queries TABLE --k 1": "score",
    "pieces --model-path PIECES": "ids",
    "pack --tokenizer-path BYTES --end-id 0 --capacity 4": "sequence_id",
    "tokens --tokenizer-path BYTES --end-id 0": "blocks",
}


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("commands") / "table")
    columns = (
        "id doc_id",
        "'some text' text",
        "'en' lang",
        "id page_id",
        "'a://b' url",
        "true spam",
    )
    spark.range(2, numPartitions=1).selectExpr(
        *columns, "id vec_id", "array(1F) embedding"
    ).write.parquet(path)
    return path


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_writes_expected_column(spark, table, tmp_path, command):
    paths = {
        "TABLE": table,
        "PIECES": str(resolve_tokenizer_path(PIECE_BPE_FILE)),
        "BYTES": str(resolve_tokenizer_path(BYTE_BPE_FILE)),
    }
    main(
        [
            *(paths.get(arg, arg) for arg in command.split()),
            table,
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(
        str(tmp_path / "out"), recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert output_df.select(COMMANDS[command]).count() > 0
