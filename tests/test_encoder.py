"""Test that the encoder processes full texts, using a synthetic ONNX model and tokenizer."""

import pytest

from starsift.cli import main
from starsift.sources.store import VersionedStore
from tests.support import write_table

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as protobuf. Values are integers, strings or encoded messages."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_token_sum_model():
    """Build an ONNX model whose single hidden state is the sum of the unmasked token IDs."""
    float_type, int64_type = 1, 7

    def make_value_info(name, element_type):
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    def make_node(operator, inputs, output, *attributes):
        return 1, encode_protobuf_message(
            *((1, name) for name in inputs),
            (2, output),
            (4, operator),
            *((5, a) for a in attributes)
        )

    axes = encode_protobuf_message((1, "axes"), (8, 1), (20, 7))
    graph = encode_protobuf_message(
        make_node("Mul", ["input_ids", "attention_mask"], "masked"),
        make_node(
            "Cast",
            ["masked"],
            "real",
            encode_protobuf_message((1, "to"), (3, float_type), (20, 2)),
        ),
        make_node("ReduceSum", ["real"], "total", axes),
        make_node("Unsqueeze", ["total"], "states", axes),
        (2, "sum"),
        (11, make_value_info("input_ids", int64_type)),
        (11, make_value_info("attention_mask", int64_type)),
        (12, make_value_info("states", float_type)),
    )
    return encode_protobuf_message(
        (1, 7), (7, graph), (8, encode_protobuf_message((2, 11)))
    )


def test_long_texts_are_encoded_without_truncation(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[UNK]": 0, "a": 1, "b": 5, "[CLS]": 9}, "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 9)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_token_sum_model())
    texts = ["a b", "", None, "a " * 318 + "b"]
    rows = [
        {"example_id": i, "split": "train", "review_text": text}
        for i, text in enumerate(texts)
    ]
    paths = [
        str(tmp_path / name) for name in ("model.onnx", "tokenizer.json", "vectors")
    ]

    assert main(["encode", write_table(tmp_path, "split_rows", rows), *paths]) == 0
    embeddings = [
        row.embedding
        for row in VersionedStore(spark, paths[-1])
        .read()
        .orderBy("example_id")
        .collect()
    ]
    assert embeddings == [
        [15.0],
        [9.0],
        None,
        [pytest.approx((2 * 160 * 168 + 2 * 14) / 322)],
    ]
