"""Lexicon-based sentiment scoring for cleaned text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    expr,
    greatest,
    least,
    lit,
    transform,
    when,
)

from starsift.functions.expressions import dictionary
from starsift.operators.joins import MAX_INLINE_WORDS, WordLookup

SENTIMENT_COLUMNS = ("sentiment", "sentiment_category", "sentiment_strength")
MIN_TEXT_LENGTH = 3

# Words that invert polarity. Cleaning splits "t" off contractions such as "isn't".
NEGATIONS = tuple("cannot hardly neither never no nor not nothing t without".split())
NEGATION_FACTOR = -0.5
# Degree adverbs and the multiplier each applies to the next sentiment word.
INTENSITIES = {
    "absolutely": 1.5,
    "barely": 0.4,
    "completely": 1.5,
    "extremely": 1.5,
    "fairly": 0.8,
    "highly": 1.3,
    "incredibly": 1.5,
    "quite": 1.1,
    "rather": 0.9,
    "really": 1.3,
    "slightly": 0.5,
    "so": 1.3,
    "somewhat": 0.7,
    "too": 1.3,
    "totally": 1.5,
    "truly": 1.3,
    "utterly": 1.5,
    "very": 1.3,
}
# Words allowed between a modifier and its sentiment word, as in "not at all a good book".
FILLER_WORDS = tuple("a all an as at be been even that the".split())

# Sum polarities as fixed-point integers so that means are exact regardless of summation order.
_FIXED_POINT_SCALE = 1_000_000
_ROUNDING_SCALE = 10_000


class Lexicon:
    """Sentiment scorer for rows with a cleaned ``review_text`` and its ``words``."""

    def __init__(self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        polarities = table.selectExpr(
            "term", f"bigint(round(polarity * {_FIXED_POINT_SCALE}))"
        )
        self._polarities = WordLookup(polarities, max_inline_words)

    def with_sentiment(self, df: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Add ``n_matches`` and ``sentiment``, the mean polarity of matched words to four decimal places."""
        summed = (
            self._polarities.look_up(df, "words", "_found", row_id)
            .withColumn("_found", array_compact("_found"))
            .selectExpr(
                "*",
                "size(_found) n_matches",
                "aggregate(_found, 0L, (a, b) -> a + b) _sum",
            )
        )
        # Round half away from zero in integer arithmetic: offset by half the divisor, then truncate.
        divisor = f"(n_matches * {_FIXED_POINT_SCALE // _ROUNDING_SCALE}L)"
        rounded = (
            f"(2 * _sum + if(_sum < 0, -{divisor}, {divisor})) DIV (2 * {divisor})"
        )
        sentiment = _clamp_sentiment(expr(f"({rounded}) / {_ROUNDING_SCALE}"))
        return summed.withColumn("sentiment", sentiment).drop("_found", "_sum")

    def with_contextual_sentiment(
        self, df: DataFrame, row_id: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`with_sentiment`, but weight each sentiment word by its preceding modifiers.

        Degree adverbs scale the polarity, and a negation flips and halves it. Under negation the
        scaling is inverted: "not very good" is milder than "not good". Any word that is neither a
        modifier nor a filler ends the modifiers' scope. Also adds ``n_negated`` and ``n_intensified``.
        """
        factor = dictionary(
            dict.fromkeys(FILLER_WORDS, 1.0)
            | dict.fromkeys(NEGATIONS, -1.0)
            | INTENSITIES,
            "double",
        )
        return (
            self._polarities.look_up(df, "words", "_found", row_id)
            .withColumn("_factors", transform("words", factor))
            .withColumn("_read", _sum_weighted_polarities("_factors", "_found"))
            .selectExpr(
                "*", "_read.n_matches", "_read.n_negated", "_read.n_intensified"
            )
            .withColumn(
                "sentiment", _clamp_sentiment(expr("round(_read.total / n_matches, 4)"))
            )
            .drop("_found", "_factors", "_read")
        )


def _sum_weighted_polarities(factors_col: str, polarities_col: str) -> Column:
    """Sum a text's weighted polarities by folding over its modifiers and sentiment words.

    Adjacent modifiers multiply into a single factor whose sign encodes negation. The factor applies
    to the sentiment word immediately after them, and resets after that word or a gap in positions.
    """
    matched_words = f"""
        array_compact(transform({factors_col}, (factor, i) -> if(
            factor IS NULL AND {polarities_col}[i] IS NULL,
            NULL,
            struct(i AS place, factor, {polarities_col}[i] / {_FIXED_POINT_SCALE} AS polarity))))"""
    active_factor = "if(word.place = s.place + 1, s.factor, 1D)"
    weight = f"if({active_factor} < 0, {NEGATION_FACTOR}D / abs({active_factor}), {active_factor})"
    initial_state = "struct(0 AS place, 1D AS factor, 0D AS total, 0 AS n_matches, 0 AS n_negated, 0 AS n_intensified)"
    modifier_update = f"""struct(
        word.place, {active_factor} * word.factor AS factor, s.total, s.n_matches, s.n_negated, s.n_intensified)"""
    sentiment_update = f"""struct(
        word.place,
        1D AS factor,
        s.total + greatest(-1D, least(1D, nanvl(word.polarity * {weight}, 0D))) AS total,
        s.n_matches + 1 AS n_matches,
        s.n_negated + int({active_factor} < 0) AS n_negated,
        s.n_intensified + int(abs({active_factor}) != 1) AS n_intensified)"""
    merge = (
        f"(s, word) -> if(word.factor IS NULL, {sentiment_update}, {modifier_update})"
    )
    return expr(f"aggregate({matched_words}, {initial_state}, {merge})")


def _clamp_sentiment(mean: Column) -> Column:
    is_scorable = expr(
        f"n_matches > 0 AND octet_length(review_text) >= {MIN_TEXT_LENGTH}"
    )
    return when(is_scorable, greatest(lit(-1.0), least(lit(1.0), mean))).otherwise(0.0)


def with_sentiment_classes(df: DataFrame) -> DataFrame:
    """Add category and strength labels derived from ``sentiment``."""
    category = """CASE WHEN sentiment > 0.1D THEN 'positive'
                       WHEN sentiment < -0.1D THEN 'negative' ELSE 'neutral' END"""
    strength = """CASE WHEN abs(sentiment) > 0.5D THEN 'strong'
                       WHEN abs(sentiment) > 0.2D THEN 'moderate' ELSE 'weak' END"""
    return df.withColumns(
        {"sentiment_category": expr(category), "sentiment_strength": expr(strength)}
    )
