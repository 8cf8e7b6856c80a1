import numpy as np
import pyarrow.parquet as pq
import pytest

from starsift.llm.queries import BYTE_BPE_FILE
from starsift.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_dicts

RNG = np.random.default_rng(0)
BLOCKS = {
    "one id": np.array([0]),
    "all equal": np.full(5000, 50256),
    "all different": np.arange(300_000),
    "uniform": RNG.integers(50000, size=5000),
    "full": RNG.zipf(1.5, BLOCK_IDS) % 50000,
    "periodic": np.tile(RNG.integers(900, size=300), 13),
    "surprising end": np.append(np.full(3000, 5), RNG.integers(50000, size=65)),
}


def bits_per_id(ids):
    return 8 * len(encode_block(ids)) / len(ids)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_encode_decode_round_trip(name):
    assert np.array_equal(decode_block(encode_block(BLOCKS[name])), BLOCKS[name])


def test_each_context_order_compresses_predictable_ids():
    skewed_ids = RNG.choice(16, 4096, p=[0.3, 0.3, 0.26, *[0.14 / 13] * 13])
    assert bits_per_id(skewed_ids) < 3
    first_order_ids = np.tile(RNG.permutation(64), 64)
    assert bits_per_id(first_order_ids) < 0.5
    second_order_ids = [0, 1]
    while len(second_order_ids) < 4096:
        second_order_ids.append((second_order_ids[-1] + second_order_ids[-2]) % 10)
    assert bits_per_id(np.array(second_order_ids)) < 0.5


def test_detects_corrupt_blocks():
    block = encode_block(RNG.integers(40, size=900))
    # Deliberately corrupt the block by flipping bits in its size fields, checksum, tables and payload, or by truncating it.
    bit_flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 0x55]) + block[offset + 1 :]
        for offset in (0, 3, 5, 9, 16, len(block) // 2)
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-20], block[:3]):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_corpus_is_read_back_in_order(spark, tmp_path, library_ids):
    texts = [
        " a" * (BLOCK_IDS + 9),
        generate_text(5000, 1),
        *EDGE_CASE_TEXTS,
        *(generate_text(40, seed) for seed in range(30)),
    ]
    write_token_files(
        documents(spark, texts),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=2,
        shards=3,
    )
    expected, start = [], 0
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [
                *(library_ids(text) if doc_id else library_ids(" a") * (BLOCK_IDS + 9)),
                2,
            ],
            "<u4",
        )
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids": ids.tobytes(),
            }
        )
        start += len(ids)
    assert (
        sorted(
            collect_dicts(read_token_files(spark, str(tmp_path))),
            key=lambda row: row["doc_id"],
        )
        == expected
    )

    shard_paths = sorted(tmp_path.glob("shards/*.parquet"))
    doc_ids_by_frame = [
        doc_ids
        for path in shard_paths
        for doc_ids in pq.read_table(path)["doc_ids"].to_pylist()
    ]
    assert len(shard_paths) == 3 and sum(doc_ids_by_frame, []) == list(
        range(len(texts))
    )


def test_missing_corpus_raises_and_empty_corpus_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
