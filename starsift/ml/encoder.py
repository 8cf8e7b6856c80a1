"""Text embeddings from a frozen, pretrained transformer exported to ONNX.

Model weights are not bundled with this package. Executors need ``onnxruntime`` and ``tokenizers``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


@dataclass(frozen=True)
class PretrainedEncoder:
    """An encoder whose first output holds the hidden state of each token.

    ``tokenizer_path`` points to its ``tokenizer.json``. Spark ships both files to each executor once,
    where they are looked up by base name.
    """

    model_path: str
    tokenizer_path: str
    window_tokens: int = 160
    windows_per_call: int = 16

    def with_embedding(self, df: DataFrame) -> DataFrame:
        """Add ``embedding``, the hidden state of the first token of ``review_text``.

        To avoid truncation, longer texts are split into windows whose embeddings are averaged,
        weighted by window length. A null text yields a null embedding.
        """
        for path in (self.model_path, self.tokenizer_path):
            df.sparkSession.sparkContext.addFile(path)
        model_file, tokenizer_file = map(
            posixpath.basename, (self.model_path, self.tokenizer_path)
        )
        window_tokens = self.window_tokens
        batch_size = self.windows_per_call

        @arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import onnxruntime
            from tokenizers import Tokenizer

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(SparkFiles.get(model_file), options)
            tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_file))
            tokenizer.no_padding()
            tokenizer.no_truncation()
            max_content_tokens = window_tokens - tokenizer.num_special_tokens_to_add(
                False
            )

            def split_into_windows(text: str) -> list[list[int]]:
                encoding = tokenizer.encode(text, add_special_tokens=False)
                encoding.truncate(max_content_tokens)
                first_window = tokenizer.post_process(encoding)
                return [
                    window.ids
                    for window in (first_window, *first_window.overflowing)
                    if window.ids
                ]

            def embed_windows(windows: list[list[int]]) -> np.ndarray:
                lengths = np.array([len(window) for window in windows])
                mask = np.arange(lengths.max()) < lengths[:, None]
                ids = np.zeros(mask.shape, np.int64)
                ids[mask] = np.concatenate(windows)
                feed = {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
                inputs = {
                    i.name: feed.get(i.name, np.zeros_like(ids))
                    for i in session.get_inputs()
                }
                return session.run(None, inputs)[0][:, 0]

            for texts in batches:
                indexed_windows = [
                    (row_idx, window)
                    for row_idx, text in enumerate(texts.to_pylist())
                    if text is not None
                    for window in split_into_windows(text)
                ]
                indexed_windows.sort(key=lambda item: len(item[1]))
                sums, weights = [0.0] * len(texts), [0] * len(texts)
                for start in range(0, len(indexed_windows), batch_size):
                    window_batch = indexed_windows[start : start + batch_size]
                    for (row_idx, window), embedding in zip(
                        window_batch, embed_windows([w for _, w in window_batch])
                    ):
                        sums[row_idx] = sums[row_idx] + embedding * len(window)
                        weights[row_idx] += len(window)
                means = [
                    total / weight if weight else None
                    for total, weight in zip(sums, weights)
                ]
                yield pa.array(means, pa.list_(pa.float32()))

        return df.withColumn("embedding", encode("review_text"))
