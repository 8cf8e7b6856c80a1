"""Language identification with a string kernel.

Texts are compared with the blended-spectrum presence kernel: the cosine similarity of their sets
of character n-grams of every length up to ``max_n``. One-versus-rest kernel ridge regression is
fitted in the span of a few hundred landmark texts (the Nystroem method).

Given a batch's presence matrix P, the landmarks' presence matrix L and the dual weights A, the
scores are the matrix product P L^T A. The model precomputes L^T A, so each batch needs one sparse
product regardless of the number of landmarks. Scoring requires no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from starsift.llm.arrays import (
    lists,
    iter_bounded_slices,
    run_start_mask,
    sorted_distinct,
)
from starsift.llm.frames import stored, use_small_batches
from starsift.operators.sampling import sample_per_class

UNDETERMINED = "und"

# N-grams are hashed to 20 bits, leaving 12 bits of a 32-bit sort key for the row index within a batch.
_GRAM_BITS = 20
_BATCH_BYTES = 1 << 18
_DENSE_ROWS, _DENSE_COLUMNS = 128, 4096
_FIT_TASKS = 8
_PREFIX_CHARACTERS = 32
# Each training text is augmented with excerpts of these lengths so that short and long texts score comparably.
_EXCERPT_CHARACTERS = (24, 120)
# Outputs sum to about 1 for text in a known language. A sum below this threshold lowers the score.
_FULL_EVIDENCE = 0.5


@dataclass(frozen=True)
class KernelSettings:
    """Model hyperparameters. ``max_examples`` caps the training set, which is sampled evenly across languages."""

    max_n: int = 4
    landmarks: int = 384
    ridge: float = 0.05
    max_examples: int = 4000


def _has_letter(text: Column) -> Column:
    """Check whether the text contains a letter, trying a prefix first because ``rlike`` decodes its entire input."""
    return substring(text, 1, _PREFIX_CHARACTERS).rlike(r"\p{L}") | text.rlike(r"\p{L}")


def _encode_letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the text, returning its alphabet and each character's index into it.

    The alphabet holds lowercase code points. Anything other than a letter or combining mark maps to a space.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ")
        for c in map(chr, distinct_points.tolist())
    ]
    index_lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    alphabet, index_lookup[distinct_points] = np.unique(
        np.array(normalized, np.uint32), return_inverse=True
    )
    return alphabet, index_lookup.take(code_points)


def _distinct_windows(
    text: str, rows: np.ndarray, size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's distinct windows of ``size`` characters, as row indices and one array per position.

    ``rows`` holds each character's row index in ascending order; a window belongs to the row it starts in.
    For sorting, each window's row index and characters are packed into one integer key. Deduplication is
    skipped if the alphabet is too large for that key to fit in 64 bits.
    """
    alphabet, letters = _encode_letters(text)
    base = len(alphabet)
    columns = sliding_window_view(letters, size).T
    rows = rows[: columns.shape[1]]
    key_space_size = (int(rows[-1]) + 1) * base**size
    if key_space_size > 1 << 64:
        return rows, [alphabet.take(column) for column in columns]
    keys = rows.astype(np.uint32 if key_space_size <= 1 << 32 else np.uint64)
    for column in columns:
        keys *= base
        keys += column
    keys.sort()
    keys = keys.compress(run_start_mask(keys))
    decoded_columns = []
    for _ in range(size):
        quotients = keys // base
        decoded_columns.insert(
            0, alphabet.take((keys - quotients * base).astype(np.intp))
        )
        keys = quotients
    return keys.astype(np.uint32), decoded_columns


def _gram_keys(text: str, rows: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield packed (row index, n-gram hash) sort keys for each n-gram length. A few duplicates may remain.

    Every n-gram is a prefix of a window of length ``max_n``, so only the distinct windows are hashed.
    """
    rows, columns = _distinct_windows(text, rows, max_n)
    row_keys = rows << _GRAM_BITS
    hashes = np.uint32(0)
    for letters in columns:
        hashes = ((hashes ^ hashes >> 15) + letters) * np.uint32(0x9E3779B1)
        keys = row_keys | hashes >> (32 - _GRAM_BITS)
        yield keys.compress(run_start_mask(keys))


def hash_distinct_ngrams(
    texts: Sequence[str], max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as a flat array and offsets. Supports up to 4,096 texts."""
    padding = " " * max_n
    joined = "".join(padding + text + padding for text in texts)
    text_indices = np.arange(len(texts), dtype=np.uint32)
    rows = np.repeat(text_indices, [len(text) + 2 * max_n for text in texts])
    row_keys = text_indices << _GRAM_BITS
    keys = np.zeros(0, np.uint32)
    for start in range(0, len(joined) - max_n + 1, 2 * _BATCH_BYTES):
        chunk = slice(start, start + 2 * _BATCH_BYTES + max_n - 1)
        keys = sorted_distinct(
            np.concatenate([keys, *_gram_keys(joined[chunk], rows[chunk], max_n)])
        )
    return (keys & ((1 << _GRAM_BITS) - 1)).view(np.int32), np.append(
        np.searchsorted(keys, row_keys), len(keys)
    )


def _build_column_lookup(grams: np.ndarray) -> np.ndarray:
    """Map every possible n-gram hash to its index in ``grams``, or to ``len(grams)`` if it is absent."""
    column_lookup = np.full(1 << _GRAM_BITS, len(grams), np.int32)
    column_lookup[grams] = np.arange(len(grams))
    return column_lookup


class Landmarks:
    """Bit-packed presence matrix of the landmark texts, with one row per n-gram."""

    def __init__(self, gram_sets: Sequence[np.ndarray]):
        self.grams = sorted_distinct(np.concatenate(gram_sets))
        self._norms = np.sqrt([len(grams) for grams in gram_sets])
        self._bits = np.zeros((len(self.grams), -(-len(gram_sets) // 8)), np.uint8)
        for landmark, grams in enumerate(gram_sets):
            self._bits[np.searchsorted(self.grams, grams), landmark // 8] |= (
                128 >> landmark % 8
            )

    def kernel(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between texts and landmarks from the output of ``hash_distinct_ngrams``."""
        gram_counts = np.diff(offsets)
        rows = np.repeat(np.arange(len(gram_counts)), gram_counts)
        columns = _build_column_lookup(self.grams).take(grams)
        overlap_counts = np.zeros((len(gram_counts), len(self._norms)))
        for start, block in self._dense_blocks():
            in_block = (columns >= start) & (columns < start + len(block))
            presence = np.zeros((len(gram_counts), len(block)), np.float32)
            presence[rows[in_block], columns[in_block] - start] = 1
            overlap_counts += presence @ block
        return overlap_counts / np.outer(np.sqrt(gram_counts), self._norms)

    def own_kernel(self) -> np.ndarray:
        return sum(block.T @ block for _, block in self._dense_blocks()) / np.outer(
            self._norms, self._norms
        )

    def gram_weights(self, dual_weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                block @ (dual_weights / self._norms[:, None])
                for _, block in self._dense_blocks()
            ]
        )

    def _dense_blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(self.grams), _DENSE_COLUMNS):
            bits = self._bits[start : start + _DENSE_COLUMNS]
            yield start, np.unpackbits(bits, axis=1, count=len(self._norms)).astype(
                np.float32
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has shape ``(len(grams), len(languages))``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    max_n: int

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the predicted language's share of the positive outputs.

        Ties are broken alphabetically. Returns ``und`` with score 0 if the text is null or has
        no letters, or if the model has no languages.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @arrow_udf("lang_pred string, score double")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            column_lookup = _build_column_lookup(self.grams)
            weights = np.pad(self.weights, ((0, 1), (0, 0)))
            for texts in batches:
                texts, outputs = texts.fill_null(""), np.zeros(
                    (len(texts), len(self.languages))
                )
                for rows in iter_bounded_slices(texts, _BATCH_BYTES):
                    grams, offsets = hash_distinct_ngrams(
                        texts[rows].to_pylist(), self.max_n
                    )
                    outputs[rows] = _presence_product(
                        column_lookup.take(grams), offsets, weights
                    )
                positive_outputs = np.maximum(outputs, 0)
                score = positive_outputs.max(axis=1) / np.maximum(
                    positive_outputs.sum(axis=1), _FULL_EVIDENCE
                )
                predictions = pa.array(self.languages).take(outputs.argmax(axis=1))
                yield pa.StructArray.from_arrays(
                    [predictions, score], ["lang_pred", "score"]
                )

        return when(_has_letter(text), classify(text)).otherwise(undetermined)


def _presence_product(
    columns: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply a sparse presence matrix with L2-normalized rows by ``weights``, in blocks of columns."""
    blocks = (weights[:, start : start + 8] for start in range(0, weights.shape[1], 8))
    sums = np.hstack(
        [np.add.reduceat(block.take(columns, axis=0), offsets[:-1]) for block in blocks]
    )
    return sums / np.sqrt(np.diff(offsets))[:, None]


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Randomly sample distinct texts, round-robin across languages, as ``(lang, text, place)`` rows."""
    valid_rows = labelled.filter(col("lang").isNotNull() & _has_letter(col("text")))
    hashed_rows = valid_rows.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("draw")
    )
    distinct_keys = stored(
        hashed_rows.select("lang", "draw").distinct(), "labelled-texts"
    )
    ranked_keys = sample_per_class(
        distinct_keys, "lang", "draw", max_examples
    ).selectExpr("lang", "draw", "draw_no place")
    sampled_keys = broadcast(ranked_keys.orderBy("place", "lang").limit(max_examples))
    return stored(
        hashed_rows.join(sampled_keys, ["lang", "draw"])
        .select("lang", "text", "place")
        .distinct(),
        "language-examples",
    )


def _choose_landmarks(examples: DataFrame, settings: KernelSettings) -> Landmarks:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_bounded_slices(batch["text"], _BATCH_BYTES):
                yield pa.record_batch(
                    {
                        "grams": lists(
                            *hash_distinct_ngrams(
                                batch["text"][rows].to_pylist(), settings.max_n
                            )
                        )
                    }
                )

    landmark_examples = examples.orderBy("place", "lang").limit(settings.landmarks)
    return Landmarks(
        landmark_examples.mapInArrow(extract_ngrams, "grams array<int>")
        .toArrow()["grams"]
        .to_numpy()
    )


def _with_excerpts(text: str) -> list[str]:
    middle = len(text) // 2
    return [
        text,
        *(
            text[max(0, middle - size // 2) : middle + size // 2]
            for size in _EXCERPT_CHARACTERS
        ),
    ]


def fit_language_model(
    labelled: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a language classifier on ``(text, lang)`` rows.

    Rows with a null label or no letters are ignored, and duplicate examples count once. Each task
    computes partial sums of the normal equations, whose size is independent of the number of examples.
    """
    examples = _sample_examples(labelled, settings.max_examples)
    languages = tuple(
        sorted(row.lang for row in examples.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), np.zeros(0, np.int32), np.zeros((0, 0)), settings.max_n
        )
    landmarks = _choose_landmarks(examples, settings)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for rows in iter_bounded_slices(
                batch["text"], 2 * _BATCH_BYTES, _DENSE_ROWS
            ):
                texts = [
                    sample
                    for text in batch["text"][rows].to_pylist()
                    for sample in _with_excerpts(text)
                ]
                kernel = landmarks.kernel(*hash_distinct_ngrams(texts, settings.max_n))
                one_hot_labels = [
                    [label == lang for lang in languages]
                    for label in batch["lang"][rows].to_pylist()
                ]
                targets = np.repeat(
                    one_hot_labels, 1 + len(_EXCERPT_CHARACTERS), axis=0
                )
                total = total + kernel.T @ np.hstack([kernel, targets])
        if np.ndim(total):
            yield pa.record_batch({"sums": [total.tobytes()]})

    partial_sums = (
        examples.repartition(_FIT_TASKS)
        .mapInArrow(accumulate_normal_equations, "sums binary")
        .collect()
    )
    penalty = settings.ridge * landmarks.own_kernel()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(penalty), -1
    )
    # Diagonal jitter keeps the system nonsingular when landmarks have identical n-gram sets.
    system = sums[:, : len(penalty)] + penalty + 1e-8 * np.eye(len(penalty))
    dual_weights = np.linalg.solve(system, sums[:, len(penalty) :])
    return LanguageModel(
        languages,
        landmarks.grams,
        landmarks.gram_weights(dual_weights).astype(np.float32),
        settings.max_n,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns (see ``LanguageModel.predict``).

    Predictions depend only on ``text``, which is never truncated. Rows are scored independently,
    so duplicate rows and nulls in other columns are preserved.
    """
    use_small_batches(docs.sparkSession)
    prediction = model.predict(col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and whose score is at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. The default threshold keeps texts that mix
    a few known languages and drops texts in an unknown script.
    """
    use_small_batches(docs.sparkSession)
    prediction = model.predict(col("text"))
    allowed_languages = [
        lang
        for lang in (model.languages if wanted is None else wanted)
        if lang != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
