import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import packing
from starsift.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from starsift.llm.queries import BYTE_BPE_FILE
from starsift.llm.tokenizing import resolve_tokenizer_path
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import collect_dicts

RNG = random.Random(0)
LENGTHS = {
    "typical": [int(RNG.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(3000)],
    "mostly tiny": [1] * 5000 + [1100] * 3 + [1024],
    "just over a quarter": [1024] + [513] * 300,
    "just over a third": [700] * 101,
    "full": [2048] * 5,
    "none": [],
}


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", LENGTHS)
def test_packing_matches_best_fit_decreasing_efficiency_in_few_supersteps(
    spark, wide_shuffles, monkeypatch, name
):
    sweep_calls, original_sweep = [], packing._sweep
    monkeypatch.setattr(
        packing, "_sweep", lambda *args: sweep_calls.append(1) or original_sweep(*args)
    )
    lengths = pa.array(LENGTHS[name], pa.int64())
    chunks = pa.table(
        {
            "number": np.arange(len(lengths)),
            **dict.fromkeys(CONFLICTING_COLUMNS, lengths),
        }
    )
    rows = collect_dicts(pack_chunks(spark.createDataFrame(chunks)))
    assert sorted((row["number"], row["length"]) for row in rows) == list(
        enumerate(LENGTHS[name])
    )
    assert all(row["id"] == row["size"] == row["length"] for row in rows)
    assert count_sequences(rows, 2048) <= 1.005 * best_fit_decreasing(
        LENGTHS[name], 2048
    )
    assert len(sweep_calls) <= 8


def test_chunk_is_assigned_to_best_fit_sequence(spark):
    rows = collect_dicts(
        pack_chunks(
            spark.createDataFrame([(n,) for n in (55, 70, 80, 29, 28)], "length long"),
            100,
        )
    )
    sequence_by_length = {row["length"]: row["sequence_id"] for row in rows}
    assert (sequence_by_length[29], sequence_by_length[28]) == (
        sequence_by_length[70],
        sequence_by_length[55],
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(Exception, match="Piece lengths must be 1 to 100"):
        pack_chunks(spark.createDataFrame([(length,)], "length long"), 100)


def test_packed_sequences_preserve_all_tokens(spark, library_ids):
    texts = [generate_text(400, 1), " a" * 63, " a" * 64, *EDGE_CASE_TEXTS]
    packed_df = pack_chunks(
        chunk_documents(
            documents(spark, texts),
            resolve_tokenizer_path(BYTE_BPE_FILE),
            0,
            capacity=64,
        ),
        64,
    )
    rows = sorted(collect_dicts(packed_df), key=lambda row: row["piece"])
    for doc_id, text in enumerate(texts):
        chunks, ids = [row for row in rows if row["doc_id"] == doc_id], np.array(
            [*library_ids(text), 0], "<u4"
        )
        assert b"".join(row["ids"] for row in chunks) == ids.tobytes()
        assert [row["length"] for row in chunks[1:]] == [64] * ((len(ids) - 1) // 64)
        assert all(
            row["ids"] == ids[row["start"] :][: row["length"]].tobytes()
            for row in chunks
        )

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert len(sequences) == count_sequences(rows, 64)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in rows
    )
