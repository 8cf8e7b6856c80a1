"""Cleaning, feature extraction and tokenization for review text."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from starsift.functions.expressions import dictionary, let

# Models are trained on text truncated to this many characters, so scoring must use the same limit.
MODEL_TEXT_LENGTH = 5000
KEYWORD = "ebook"
PREVIEW_LENGTH = 200

NOT_WHITE_SPACE = r"\P{IsWhite_Space}"
# All characters that lowercase to a-z, including the dotted I and the Kelvin sign.
_LATIN_LETTERS = r"A-Za-z\x{130}\x{212A}"


def longer_than_sql(text: str, length: int) -> str:
    """Return a SQL predicate for text over ``length`` characters, checking the cheaper byte length first."""
    return f"(octet_length({text}) > {length} AND length({text}) > {length})"


def _truncate(text: Column, length: int) -> Column:
    return when(octet_length(text) > length, F.substring(text, 1, length)).otherwise(
        text
    )


def _lowercase_and_strip_urls(text: Column, max_length: int) -> Column:
    lowercased = lower(coalesce(_truncate(text, max_length), lit("")))
    return regexp_replace(lowercased, f"http{NOT_WHITE_SPACE}+", " ")


def clean_words(text: Column, max_length: int = MODEL_TEXT_LENGTH) -> Column:
    """Tokenize text into lowercase a-z words, excluding URLs. Null input yields an empty array."""
    return regexp_extract_all(
        _lowercase_and_strip_urls(text, max_length), lit("[a-z]+"), 0
    )


def clean_text(text: Column, max_length: int = MODEL_TEXT_LENGTH) -> Column:
    """Normalize text for model input by joining its cleaned words with single spaces."""
    return concat_ws(" ", clean_words(text, max_length))


def has_clean_text(text: Column, max_length: int = MODEL_TEXT_LENGTH) -> Column:
    """Check whether the text would be non-empty after cleaning.

    Short-circuits at the first letter outside a URL, so filters avoid the cost of full cleaning.
    """
    non_url_letter_pattern = (
        rf"(?:\A|\p{{IsWhite_Space}})[^\p{{IsWhite_Space}}{_LATIN_LETTERS}]*+"
        rf"(?!(?i:http){NOT_WHITE_SPACE})[{_LATIN_LETTERS}]"
    )
    return text.isNotNull() & _truncate(text, max_length).rlike(non_url_letter_pattern)


def count_occurrences(text: Column, substring: str) -> Column:
    """Return the number of non-overlapping occurrences of ``substring`` as a double."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return removed_bytes / len(substring.encode())


def cleaned_text_stats(
    cleaned_text: Column, words: Column, keyword: str = KEYWORD
) -> dict[str, Column]:
    """Compute statistics for cleaned text. Punctuation and uppercase features are always 0 after cleaning."""
    zero = lit(0.0)
    return {
        "text_len": octet_length(cleaned_text).cast("double"),
        "word_count": size(words).cast("double"),
        "keyword_freq": count_occurrences(cleaned_text, keyword.lower()),
        "exclamation_count": zero,
        "caps_ratio": zero,
        "question_count": zero,
    }


def raw_text_stats(text: Column, keyword: str = KEYWORD) -> dict[str, Column]:
    """Compute statistics for the full raw text, using Unicode whitespace and uppercase properties."""
    text = coalesce(text, lit(""))
    length = F.length(text).cast("double")
    uppercase_count = regexp_count(text, lit(r"\p{IsUppercase}"))
    return {
        "text_len": length,
        "word_count": regexp_count(text, lit(f"{NOT_WHITE_SPACE}+")).cast("double"),
        "keyword_freq": count_occurrences(lower(text), keyword.lower()),
        "exclamation_count": count_occurrences(text, "!"),
        "caps_ratio": uppercase_count / greatest(length, lit(1.0)),
        "question_count": count_occurrences(text, "?"),
    }


def spaced_words(text: Column) -> Column:
    """Lowercase the text and split it on ASCII whitespace, preserving punctuation."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)


def content_tokens(text: Column, stop_words: Collection[str]) -> Column:
    """Extract tokens of two or more a-z letters from the full lowercased text, excluding stop words."""
    lookup_stop_word = dictionary(dict.fromkeys(stop_words, True), "boolean")
    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit("[a-z][a-z]+"), 0)
    return F.filter(tokens, lambda token: lookup_stop_word(token).isNull())


def append_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-joined bigrams."""

    def add_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words, transform(next_words, lambda w, i: concat_ws(" ", words[i], w))
        )

    return let(tokens, add_bigrams)


def preview(text: Column, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate text to ``length`` characters for display, appending an ellipsis if truncated."""
    truncated = concat(F.substring(text, 1, length), lit("..."))
    return when(F.length(text) > length, truncated).otherwise(coalesce(text, lit("")))
