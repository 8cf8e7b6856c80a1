"""Read and write a corpus as compressed token ids, in ascending ``doc_id`` order.

::

    corpus/
        shards/part-00000...    range-partitioned by doc_id
        manifest.json           written last: the format and each shard's starting token offset

A shard is a Parquet file of *frames*. A frame holds consecutive whole documents: their ids, their
lengths and the range-coded blocks of their tokens (see ``range_coder``). Spark's own writer
commits the shards, so task retries leave no partial output and any Hadoop file system is supported.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.bounded import create_small_dataframe
from starsift.llm.arrays import to_binary_array, sizes_to_offsets
from starsift.llm.frames import select_id_and_text, deduplicate_by_doc_id
from starsift.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from starsift.llm.tokenizing import EncodedBatch, TextEncoder
from starsift.sources import files

FORMAT = "starsift-tokens-1"

# Flush a frame once a batch brings it to at least this many ids, so most frames fit in one block.
_FRAME_IDS = BLOCK_IDS * 3 // 4
_FRAME_SCHEMA = pa.schema(
    [
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.binary())),
    ]
)
# Keep row groups small: frames are large rows, and readers load a whole row group at a time.
_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _group_into_frames(
    encoded_batches: Iterable[EncodedBatch],
) -> Iterator[list[EncodedBatch]]:
    frame, n_ids = [], 0
    for batch, ids, offsets in encoded_batches:
        frame.append((batch, ids, offsets))
        n_ids += len(ids)
        if n_ids >= _FRAME_IDS:
            yield frame
            frame, n_ids = [], 0
    if frame:
        yield frame


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id`` and write the ids to a new directory.

    ``shards`` defaults to the session's shuffle partition count. A null or empty text yields only
    ``end_id``, and a long text can span multiple blocks. Rows with a null id are dropped, rows with
    the same id are deduplicated (see ``deduplicate_by_doc_id``), and other columns are ignored.
    Empty input produces a valid, empty corpus.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for frame_batches in _group_into_frames(encoder.encode(batches, end_id)):
            ids = np.concatenate([ids for _, ids, _ in frame_batches])
            frame = {
                "start": start,
                "doc_ids": np.concatenate(
                    [batch["doc_id"] for batch, _, _ in frame_batches]
                ),
                "lengths": np.concatenate(
                    [np.diff(offsets) for _, _, offsets in frame_batches]
                ),
                "blocks": [
                    encode_block(block)
                    for block in np.array_split(ids, math.ceil(len(ids) / BLOCK_IDS))
                ],
            }
            yield pa.RecordBatch.from_pylist([frame], _FRAME_SCHEMA)
            start += len(ids)

    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    partitioned = (
        texts.repartitionByRange(shards, "doc_id")
        if shards
        else texts.repartitionByRange("doc_id")
    )
    frames = partitioned.sortWithinPartitions("doc_id").mapInArrow(
        encode_frames, from_arrow_schema(_FRAME_SCHEMA)
    )
    frames.withColumn("shard", spark_partition_id()).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")

    n_ids = F.sum(expr("aggregate(lengths, 0L, (total, length) -> total + length)"))
    shard_sizes = sorted(
        _read_frames(spark, path).groupBy("shard").agg(n_ids).collect()
    )
    *starts, total_tokens = sizes_to_offsets([size for _, size in shard_sizes]).tolist()
    shard_starts = [[shard, start] for (shard, _), start in zip(shard_sizes, starts)]
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "n_tokens": total_tokens,
        "shard_starts": shard_starts,
    }
    files.write_json(spark, f"{path}/manifest.json", manifest, indent=None)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus and return ``(doc_id, start, n_tokens, ids)`` for each document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. An incomplete corpus raises ``FileNotFoundError``, and a corrupt block fails the job.
    """
    manifest = files.read_json(spark, f"{path}/manifest.json")
    if manifest is None or manifest.get("format") != FORMAT:
        raise FileNotFoundError(
            f"{path} holds no finished corpus in the format {FORMAT}."
        )

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_pylist()):
            offsets = sizes_to_offsets(frame["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"],
                    "start": frame["start"] + offsets[:-1],
                    "n_tokens": frame["lengths"],
                    "ids": to_binary_array(
                        np.concatenate(
                            [decode_block(block) for block in frame["blocks"]]
                        ),
                        offsets,
                    ),
                }
            )

    # Small enough to broadcast: one row per shard.
    shard_starts = broadcast(
        create_small_dataframe(
            spark, manifest["shard_starts"], "shard int, shard_start long"
        )
    )
    frames = (
        _read_frames(spark, path)
        .join(shard_starts, "shard")
        .withColumn("start", expr("shard_start + start"))
    )
    return frames.select(*_FRAME_SCHEMA.names).mapInArrow(
        decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        from_arrow_schema(_FRAME_SCHEMA).add("shard", "integer")
    ).parquet(f"{path}/shards")
