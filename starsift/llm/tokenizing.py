"""Tokenize the texts in a partition, deduplicating words before encoding them.

A *word* here is any span of text whose tokenization does not depend on its context.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from starsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    split_batches_by_bytes,
    iter_bounded_slices,
    to_byte_buffer,
)

# Bytes of text a task buffers at a time. Words are deduplicated within this window.
_WINDOW_BYTES = 32 << 20

# A record batch, the flattened token ids of its texts, and each text's offsets into those ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_by_words(
    batches: Iterable[pa.RecordBatch],
    find_word_starts: Callable[[np.ndarray, np.ndarray], np.ndarray],
    encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    end_id: int,
) -> Iterator[EncodedBatch]:
    """Tokenize the non-null ``text`` column and append ``end_id`` to each text.

    ``find_word_starts`` takes the UTF-8 bytes and text offsets and returns a mask of word starts.
    ``encode_words`` returns the flattened 32-bit token ids of the distinct words, and their offsets.
    """

    def encode_window(
        window: list[tuple[pa.RecordBatch, pa.Array, np.ndarray]],
    ) -> Iterator[EncodedBatch]:
        dict_array = (
            pa.chunked_array([words for _, words, _ in window], pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        ids_by_word = to_binary_array(*encode_words(dict_array.dictionary))
        start = 0
        for batch, words, first_word_indices in window:
            id_bytes, word_offsets = to_byte_buffer(
                ids_by_word.take(dict_array.indices[start : start + len(words)])
            )
            offsets = word_offsets[first_word_indices] // 4
            start = start + len(words)
            yield batch, np.insert(
                id_bytes.view(np.int32), offsets[1:], end_id
            ), offsets + np.arange(len(offsets))

    window, buffered_bytes = [], 0
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = to_byte_buffer(batch["text"])
        is_boundary = np.append(find_word_starts(data, offsets), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        window.append(
            (
                batch,
                to_binary_array(data, boundaries).view(pa.string()),
                np.searchsorted(boundaries, offsets),
            )
        )
        buffered_bytes += len(data) + offsets.nbytes
        if buffered_bytes >= _WINDOW_BYTES:
            yield from encode_window(window)
            window, buffered_bytes = [], 0
    if window:
        yield from encode_window(window)
    # The Python worker is reused across tasks, and Arrow's pool would otherwise retain the window's memory.
    del window
    pa.default_memory_pool().release_unused()


def _byte_level_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer splits regardless of context.

    These fall before a space followed by a visible character of the same text, and between an
    ASCII letter and a following ASCII non-letter.
    """
    # Outside ASCII, only characters with lead byte C2 or E1 to E3 can be whitespace.
    is_visible = np.append(
        (data > 32) & (data != 0xC2) & (data - np.uint8(0xE1) > 2), False
    )
    is_visible[offsets] = False
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_start = (data == 32) & is_visible[1:]
    is_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    return is_start


class TextEncoder:
    """Produces exactly the same ids as a ``tokenizers`` file with ``add_special_tokens=False``.

    The file is read on the driver and parsed in each task. Texts are split into words for a plain
    byte-level tokenizer; for any other tokenizer, each text is treated as a single word.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[EncodedBatch]:
        return encode_by_words(batches, self._word_starts, self._encode_words, end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        has_all_bytes = None not in map(
            self._tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet()
        )
        return is_plain and has_all_bytes and self._tokenizer.normalizer is None

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text = data.tobytes()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._is_byte_level and not any(
            token.content.encode() in text for token in added_tokens
        ):
            return _byte_level_word_starts(data, offsets)
        return np.zeros(len(data), bool)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating those the tokenizer will split again, as it is slow on many short strings."""
        data, offsets = to_byte_buffer(words)
        joins_previous = np.append(self._word_starts(data, offsets), False)[offsets]
        joins_previous[::64] = False
        ids, id_offsets = self._encode_each(
            to_binary_array(data, offsets[~joins_previous]).view(pa.string())
        )
        if not joins_previous.any():
            return ids, id_offsets
        # A byte-level token has one character per byte.
        token_lengths = np.bincount(ids)
        distinct_ids = np.flatnonzero(token_lengths)
        token_lengths[distinct_ids] = [
            len(self._tokenizer.id_to_token(token_id))
            for token_id in distinct_ids.tolist()
        ]
        return ids, np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, token_counts = [np.zeros(0, np.int32)], []
        for batch_slice in iter_bounded_slices(texts, 1 << 14):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.int32,
                )
            )
            token_counts.extend(map(len, encodings))
        return np.concatenate(ids), sizes_to_offsets(token_counts)
