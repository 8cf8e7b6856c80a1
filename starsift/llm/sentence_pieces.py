"""SentencePiece BPE encoding and decoding, with a dynamic programming encoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of its own text. Each prefix therefore has exactly one possible last token: among the
Aho-Corasick matches ending there, the one compatible with the last token of the preceding prefix.
One pass fills the table of last tokens, and backtracking through it yields the ids.

The sentencepiece library supplies the vocabulary and the normaliser. Rows are not shuffled.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starsift.llm.arrays import (
    split_batches_by_bytes,
    lists,
    iter_bounded_slices,
    to_byte_buffer,
)
from starsift.llm.frames import select_id_and_text
from starsift.llm.tokenizing import EncodedBatch, encode_by_words

_SPACE = "▁"
_MAX_CACHED_PAIRS = 1 << 20
# Decoding uses lone surrogates as placeholders for control pieces and raw bytes; valid text never contains them.
_CONTROL = "\ud800"
_FIRST_BYTE = 0xDC00
_BYTE_RUN = re.compile("[\udc00-\udcff]+")
_BYTE = re.compile("[\udc00-\udcff]")

# One stage in a piece's merge sequence: (first symbol, last symbol, score of the next merge).
_MergeStage = tuple[str, str, float]


class PrefixTable:
    """Tokenizes normalised text, matching BPE merges applied by descending score, leftmost first on ties."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._stages = {
            piece: stages for piece in scores if (stages := self._making_of(piece))
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self._stages:
            self._automaton.add_word(piece, (piece, len(piece), {}))
        self._automaton.make_automaton()
        self._remembered = 0

    def split(self, text: str) -> list[str]:
        """Split text into pieces. Each out-of-vocabulary character becomes its own piece."""
        # last_piece[i] is the last piece of text[: i + 1]. The extra entry, last_piece[-1], is for the empty prefix.
        last_piece = [""] * (len(text) + 1)
        for end, (piece, size, compatibility_cache) in self._automaton.iter(text):
            if not last_piece[end]:
                prev_piece = last_piece[end - size]
                is_compatible = compatibility_cache.get(prev_piece)
                if is_compatible is None:
                    is_compatible = compatibility_cache[prev_piece] = self._compatible(
                        prev_piece, piece
                    )
                if is_compatible:
                    last_piece[end] = piece
        pieces, end = [], len(text) - 1
        while end >= 0:
            piece = last_piece[end] or text[end]
            pieces.append(piece)
            end -= len(piece)
        pieces.reverse()
        return pieces

    def _making_of(self, piece: str) -> list[_MergeStage] | None:
        """Return the merge stages that build a piece from its characters, or None if it is unreachable."""
        symbols, stages = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return None
            stages.append((symbols[0], symbols[-1], best_score))
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return [*stages, (piece, piece, -math.inf)]

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether BPE completes both adjacent pieces before any merge across their boundary."""
        self._make_room()
        if not left:
            return True
        left_stages = iter(self._stages[left])
        right_stages = iter(self._stages[right])
        (_, tail, left_score), (head, _, right_score) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                head, _, right_score = next(right_stages)
            elif left_score > -math.inf:
                _, tail, left_score = next(left_stages)
            else:
                return True

    def _make_room(self) -> None:
        self._remembered += 1
        if self._remembered > _MAX_CACHED_PAIRS:
            self._remembered = 0
            for _, _, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()


class PieceCodec:
    """Encodes and decodes batches with a serialised BPE model that has byte fallback."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._pieces = processor.id_to_piece(list(range(len(processor))))
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        if processor.unk_id() in self._byte_ids:
            raise ValueError("The model has no byte fallback.")
        self._control_ids = np.flatnonzero(
            processor.is_control(list(range(len(processor))))
        ).tolist()
        special_ids = {processor.unk_id(), *self._control_ids, *self._byte_ids}
        self._ids = {
            piece: token_id
            for token_id, piece in enumerate(self._pieces)
            if token_id not in special_ids
        }

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode the ``text`` column, appending the model's EOS id to each row's ids."""
        normalised = map(self._normalise, split_batches_by_bytes(batches, "text"))
        return encode_by_words(
            normalised, self._word_starts, self._encode_words, self._library.eos_id()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Out-of-vocabulary ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._pieces)),
            flat_ids,
            self._library.unk_id(),
        )
        surfaces = self._surfaces.take(flat_ids).tolist()
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        return pa.array(
            [self._as_text("".join(surfaces[a:b])) for a, b in pairwise(offsets)],
            pa.string(),
        )

    def check(self) -> None:
        """Raise ``ValueError`` if a sample encoding shows the model is not plain BPE, e.g. a unigram model."""
        sample_pieces = list(self._ids)[::16]
        sample_text = "".join(sample_pieces).replace(_SPACE, " ")
        [(_, ids, _)] = self.encode([pa.record_batch({"text": [sample_text]})])
        if ids.tolist() != self._library.encode(sample_text, add_eos=True):
            raise ValueError("The model is not a plain BPE model.")

    def _normalise(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(
            map(self._library.normalize, batch["text"].to_pylist()), pa.string()
        )
        return batch.drop_columns("text").append_column("text", texts)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_word_start

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocab = self._ids
        split = self._table.split
        ids = array("i")
        offsets = array("q", [0])
        for word_slice in iter_bounded_slices(words, 1 << 16):
            for word in words[word_slice].to_pylist():
                for piece in split(word):
                    if piece in vocab:
                        ids.append(vocab[piece])
                    else:
                        ids.extend(self._byte_ids[byte] for byte in piece.encode())
                offsets.append(len(ids))
        return np.asarray(ids), np.asarray(offsets)

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(
            dict(zip(self._ids, self._library.get_score(list(self._ids.values()))))
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        """Byte-pair lookup table: true if the second byte starts a character and no piece contains the pair."""
        data, offsets = to_byte_buffer(pa.array(list(self._ids)))
        within_piece = np.ones(len(data) - 1, bool)
        within_piece[offsets[1:-1] - 1] = False
        separable = np.ones((256, 256), bool)
        separable[data[:-1][within_piece], data[1:][within_piece]] = False
        separable[:, 0x80:0xC0] = False
        return separable.ravel()

    @cached_property
    def _surfaces(self) -> np.ndarray:
        surfaces = np.array(self._pieces, object)
        surfaces[self._control_ids] = _CONTROL
        surfaces[self._byte_ids] = [chr(_FIRST_BYTE + byte) for byte in range(256)]
        surfaces[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        )
        return surfaces

    @cached_property
    def _added_prefix(self) -> str:
        return self._library.normalize("a").removesuffix("a")

    def _as_text(self, surfaces: str) -> str:
        def decode_byte_run(match: re.Match) -> str:
            raw = bytes(ord(byte) - _FIRST_BYTE for byte in match[0])
            return _BYTE.sub("�", raw.decode(errors="surrogateescape"))

        text = (
            surfaces.strip(_CONTROL)
            .removeprefix(self._added_prefix)
            .replace(_SPACE, " ")
        )
        return _BYTE_RUN.sub(decode_byte_run, text).replace(_CONTROL, "")


def encode_documents(
    docs: DataFrame, model_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Encode each row as ``(doc_id, ids)``. With ``round_trip``, also decode the ids into ``decoded``.

    The ids match sentencepiece's output with EOS appended and sampling disabled. A null or empty text
    yields only the EOS id, and long texts are never truncated. Rows are encoded independently, so
    duplicate rows and null ids are preserved. Other columns are ignored.
    """
    model = Path(model_path).read_bytes()
    PieceCodec(model).check()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for chunk, flat_ids, offsets in codec.encode(batches):
            ids = lists(flat_ids, offsets)
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids, **decoded})

    return select_id_and_text(docs).mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>" + ", decoded string" * round_trip,
    )


def decode_documents(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``.

    Null or empty lists decode to empty strings. Each invalid UTF-8 byte becomes U+FFFD, and
    null or out-of-vocabulary ids become the model's unknown piece.
    """
    model = Path(model_path).read_bytes()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch[start : start + 256]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": codec.decode(chunk["ids"])}
                )

    ids = coalesce(col("ids").try_cast("array<int>"), F.array()).alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_partition, "doc_id long, text string"
    )
