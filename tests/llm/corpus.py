"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

DOCUMENT_ARROW_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "id",
    "size",
    "length",
    "digest",
    "start",
    "offset",
    "data",
    "bucket",
    "hub",
    "spans",
    "score",
    "stretches",
    "found_id",
    "dropped_id",
    "lists",
    "shard",
    "host",
    "path",
    "_salt",
    "_word",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "  two  spaces   and a tail   ",
    "it's they're I'LL don't 's",
    "line\n\n next \n \nlast\u00a0 word\u2003 \u3000x \u0085y \x1c z",
    "Größe İstanbul ǅ ﬁ e\u0301 ẞ",
    "日本語のテキスト、中文和한국어",
    "😀👍🏽 𝔘𝔫𝔦 \U0010ffff \ufeff\ufffd",
    "nul\x00inside \x00 \x7f",
    "▁already ▁▁marked▁",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|endoftext|>",
    "1234567890 3.14 a1b2 -- ... !!!",
    "a" * 3001,
    " " * 777 + "x",
]


def words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    return " ".join(words(num_words, seed))


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["other"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    records = [dict(zip(DOCUMENT_ARROW_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, DOCUMENT_ARROW_SCHEMA)
    )


def documents(spark, texts):
    """Create a DataFrame of texts with IDs 0, 1, ..., plus a null-ID row and a duplicate of the last row."""
    rows = list(enumerate(texts))
    return create_documents_df(
        spark, [*rows, (None, rows[-1][1]), rows[-1]] if rows else []
    )
