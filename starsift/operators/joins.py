"""Joins for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    pmod,
    transform,
    xxhash64,
)

from starsift.bounded import collect_if_small
from starsift.functions.expressions import dictionary
from starsift.runtime import shuffle_partitions

ROWS_PER_SALT = 1000
# Caps the broadcast size. Any key beyond this limit accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_INLINE_WORDS = 50_000


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    frequency_col: str,
    id_cols: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join a lookup table with unique keys, salting hot keys to spread them across tasks.

    ``lookup_df`` must have a row for every non-null key in ``df``, with that key's row count in
    ``frequency_col``. Hot keys are salted with a hash of ``id_cols``, and only their lookup rows
    are replicated. Rows with a null key never match and are spread across all salts.
    """
    max_salts = 4 * shuffle_partitions(df.sparkSession)
    hot_keys_df = broadcast(
        lookup_df.filter(col(frequency_col) > rows_per_salt)
        .orderBy(desc(frequency_col), join_key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            join_key,
            f"least(ceil({frequency_col} / {rows_per_salt}), {max_salts}) _salts",
        )
    )
    n_salts_sql = f"coalesce(_salts, if({join_key} IS NULL, {max_salts}, 1))"
    left_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", pmod(xxhash64(*id_cols), expr(n_salts_sql))
    )
    right_df = lookup_df.join(hot_keys_df, join_key, "left").selectExpr(
        "*", f"explode(sequence(0L, {n_salts_sql} - 1)) _salt"
    )
    joined_df = left_df.drop("_salts").join(
        right_df.drop("_salts", frequency_col), [join_key, "_salt"], "left"
    )
    return joined_df.drop("_salt")


class WordLookup:
    """A lookup table of unique ``(word, value)`` rows for tokenised text.

    The table size is checked once. A small table is inlined as a literal in the query plan, which
    avoids exploding and shuffling the texts. A large one is joined to the exploded words.
    """

    def __init__(self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._table = table.toDF("word", "value")
        self._inline: Callable[[Column], Column] | None = None
        collected = collect_if_small(self._table, max_inline_words)
        if collected is not None:
            entries = dict(
                zip(collected["word"].to_pylist(), collected["value"].to_pylist())
            )
            self._inline = dictionary(
                entries, self._table.schema["value"].dataType.simpleString()
            )

    def look_up(
        self, df: DataFrame, words_col: str, output_col: str, id_cols: Sequence[str]
    ) -> DataFrame:
        """Add an array with the value of each word, or null for a word that isn't in the table.

        Rows with the same values in ``id_cols`` must have the same words.
        """
        if self._inline is not None:
            return df.withColumn(output_col, transform(words_col, self._inline))
        exploded_df = df.selectExpr(
            *id_cols, f"posexplode_outer({words_col}) AS (position, word)"
        ).dropna(subset="position")
        lookup_df = (
            exploded_df.groupBy("word").count().join(self._table, "word", "left")
        )
        values_df = (
            salted_left_join(
                exploded_df, lookup_df, "word", "count", [*id_cols, "position"]
            )
            .groupBy(*id_cols)
            .agg(
                expr("sort_array(collect_set(struct(position, value))).value").alias(
                    output_col
                )
            )
        )
        return df.join(values_df, list(id_cols), "left").withColumn(
            output_col, coalesce(output_col, array())
        )
