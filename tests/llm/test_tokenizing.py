import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import tokenizing
from starsift.llm.queries import BYTE_BPE_FILE, PIECE_BPE_FILE
from starsift.llm.sentence_pieces import (
    PieceCodec,
    PrefixTable,
    decode_documents,
    encode_documents,
)
from starsift.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import by, collect_dicts

FRAGMENTS = st.sampled_from(
    [
        *" \n\t'.,-▁é日😀\u00a0\u2003\x00s1",
        "  ",
        "the",
        "ing",
        "'re",
        "<|endoftext|>",
        "=" * 9,
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def make_record_batches(texts):
    return [pa.record_batch({"text": pa.array(texts, pa.string())})]


def to_token_id_lists(encoded_batches):
    return [
        text_ids.tolist()
        for _, ids, offsets in encoded_batches
        for text_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_BPE_FILE).read_bytes())


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert to_token_id_lists(encoder.encode(make_record_batches(texts), 7)) == [
        [*library_ids(text), 7] for text in texts
    ]


def test_encodes_texts_across_multiple_windows(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_WINDOW_BYTES", 500)
    texts = [generate_text(60, seed) for seed in range(6)] + EDGE_CASE_TEXTS[1:]
    single_row_batches = [
        batch for text in texts for batch in make_record_batches([text])
    ]
    assert to_token_id_lists(encoder.encode(single_row_batches, 0)) == [
        [*library_ids(text), 0] for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    reference_tokenizer = Tokenizer.from_file(str(path))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in EDGE_CASE_TEXTS[1:]
    ]
    assert (
        to_token_id_lists(
            TextEncoder(path).encode(make_record_batches(EDGE_CASE_TEXTS[1:]), 1)
        )
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
    st.text("abc", max_size=30),
)
def test_prefix_table_matches_bpe_merging_for_any_vocabulary(merge_scores, text):
    scores = {"a": 0, "b": 0, **merge_scores}
    symbols = list(text)
    while merge_positions := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
    ]:
        i = max(merge_positions, key=lambda i: scores[symbols[i] + symbols[i + 1]])
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert PrefixTable(scores).split(text) == symbols


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_encoding_matches_sentencepiece(codec, piece_library, texts):
    assert to_token_id_lists(codec.encode(make_record_batches(texts))) == [
        piece_library.encode(text, add_eos=True) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.integers(0, 31999)
        | st.integers(0, 262)
        | st.sampled_from([0, 1, 2, 28705, 198, 172]),
        max_size=12,
    )
)
def test_decoding_matches_sentencepiece(codec, piece_library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        piece_library.decode(ids)
    ]


def test_document_encode_decode_round_trip(spark, piece_library):
    texts = [generate_text(200_000, 1), *EDGE_CASE_TEXTS]
    model_path = resolve_tokenizer_path(PIECE_BPE_FILE)
    encoded_df = spark.createDataFrame(
        encode_documents(documents(spark, texts), model_path, round_trip=True).toArrow()
    )
    assert encoded_df.count() == len(texts) + 2
    encoded_rows = by("doc_id", encoded_df)
    decoded_rows = by("doc_id", decode_documents(encoded_df, model_path))
    for doc_id, text in enumerate(texts):
        ids = piece_library.encode(text or "", add_eos=True)
        assert encoded_rows[doc_id]["ids"] == ids
        assert (
            encoded_rows[doc_id]["decoded"]
            == decoded_rows[doc_id]["text"]
            == piece_library.decode(ids)
        )


def test_handles_null_empty_and_out_of_vocabulary_ids(spark, piece_library):
    model_path = resolve_tokenizer_path(PIECE_BPE_FILE)
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, -4, 10**6])], "doc_id long, ids array<long>"
    )
    assert [
        row["text"] for row in collect_dicts(decode_documents(encoded_df, model_path))
    ] == ["", "", piece_library.decode([0, 0, 0])]
    assert encode_documents(documents(spark, []), model_path).isEmpty()
