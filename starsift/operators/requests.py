"""Parse and validate prediction requests, and convert them to model inputs.

A ``/predict`` body is columnar, and a ``/batch_predict`` body is row-oriented::

    {"texts": ["..."], "numeric_features": {"user_avg_len": [412.5]}}
    {"data": [{"reviewText": "...", "user_avg_len": 412.5}]}

Parsing needs no shuffle. Redelivered requests are best deduplicated downstream, on the narrow results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    coalesce,
    col,
    create_map,
    flatten,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    map_values,
    struct,
    transform,
    transform_values,
    when,
)

from starsift.functions.expressions import nested_literal, let, evaluate_once
from starsift.functions.json_values import (
    complete,
    parse_json_fields,
    json_number,
    json_number_or_boolean,
    json_string,
    json_string_array,
)
from starsift.functions.text import KEYWORD, longer_than_sql
from starsift.operators.reviews import (
    HISTORY_FEATURES,
    with_clean_text,
    with_text_features,
)
from starsift.operators.sentiment import Lexicon
from starsift.schema import NUMERIC_FEATURES

PREDICT = "/predict"
BATCH_PREDICT = "/batch_predict"
TEXT_KEY = "reviewText"
MAX_TEXTS = 100
MAX_TEXT_LENGTH = 10_000
TEXT_ID_COLUMNS = ("request_id", "text_no")


def _content_struct(
    texts: Column,
    names: Column,
    features: Column,
    get_values: Callable[[Column], Column],
) -> Column:
    """Build the common struct that both request body formats are parsed into."""
    known_names = array_intersect(names, features)
    values_by_feature = map_from_entries(
        transform(known_names, lambda name: struct(name, get_values(name)))
    )
    return struct(
        texts.alias("texts"), names.alias("names"), values_by_feature.alias("sent")
    )


def _indexed_value(position: Column, value: Column) -> Column:
    return struct(position.alias("position"), value.alias("value"))


def _parse_columnar_body(body: Column, features: Column) -> Column:
    """Parse a ``/predict`` body. Return null unless all texts are strings and all values are numbers."""

    def parse_fields(fields: Column) -> Column:
        raw_features = fields["numeric_features"]
        feature_arrays = transform_values(
            raw_features.try_cast("map<string, array<variant>>"),
            lambda _, values: complete(
                transform(values, lambda value: json_number(value))
            ),
        )
        is_missing = raw_features.isNull() | is_variant_null(raw_features)
        feature_arrays = when(is_missing, create_map()).otherwise(feature_arrays)
        return let(
            struct(
                json_string_array(fields["texts"]).alias("texts"),
                feature_arrays.alias("lists"),
            ),
            validate,
        )

    def validate(parsed: Column) -> Column:
        texts = parsed["texts"]
        feature_arrays = parsed["lists"]
        content = _content_struct(
            texts,
            map_keys(feature_arrays),
            features,
            lambda name: transform(
                feature_arrays[name], lambda value, i: _indexed_value(i, value)
            ),
        )
        return when(
            texts.isNotNull() & forall(map_values(feature_arrays), isnotnull), content
        )

    return let(parse_json_fields(body, "texts", "numeric_features"), parse_fields)


def _parse_row_body(body: Column, features: Column) -> Column:
    """The content of a ``/batch_predict`` body, or null unless every row has the text key."""

    def parse_rows(rows: Column) -> Column:
        def get_values(name: Column) -> Column:
            def get_entry(row: Column, i: Column) -> Column:
                return when(
                    map_contains_key(row, name),
                    _indexed_value(i, json_number_or_boolean(row[name])),
                )

            return array_compact(transform(rows, get_entry))

        texts = transform(
            rows, lambda row: coalesce(json_string(row[TEXT_KEY]), lit(""))
        )
        names = array_except(flatten(transform(rows, map_keys)), array(lit(TEXT_KEY)))
        all_have_text = forall(rows, lambda row: map_contains_key(row, TEXT_KEY))
        return when(all_have_text, _content_struct(texts, names, features, get_values))

    return let(
        parse_json_fields(body, "data")["data"].try_cast("array<map<string, variant>>"),
        parse_rows,
    )


def parse_requests(
    requests_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Replace ``body`` with a validation ``verdict`` and the parsed content, which is null if malformed.

    The content is ``texts``, ``n_texts``, the supplied feature ``names`` and ``sent``, which maps
    each supplied name in ``features`` to its ``(position, value)`` entries. Booleans are
    converted to 0 or 1, and other non-numeric values to null.
    """
    body, endpoint = col("body"), col("endpoint")
    known_features = nested_literal(list(features), "array<string>")
    content = when(
        endpoint == PREDICT, _parse_columnar_body(body, known_features)
    ).when(endpoint == BATCH_PREDICT, _parse_row_body(body, known_features))
    verdict_sql = f"""
        CASE WHEN texts IS NULL THEN 'malformed'
             WHEN size(texts) = 0 THEN 'empty'
             WHEN size(texts) > {MAX_TEXTS} AND endpoint = '{PREDICT}' THEN 'too_many'
             WHEN exists(texts, text -> {longer_than_sql('text', MAX_TEXT_LENGTH)}) THEN 'too_long'
             ELSE 'accepted' END verdict"""
    parsed_df = (
        requests_df.withColumn("content", evaluate_once(content))
        .select("*", "content.*")
        .drop("body", "content")
    )
    return parsed_df.selectExpr("*", verdict_sql, "array_size(texts) n_texts")


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("verdict = 'accepted'")


def screen(requests_df: DataFrame) -> DataFrame:
    """Return the validation ``verdict`` for each distinct request."""
    parsed_df = parse_requests(requests_df, features=())
    return parsed_df.select("request_id", "endpoint", "verdict", "n_texts").distinct()


def build_model_inputs(
    parsed_df: DataFrame,
    lexicon: Lexicon,
    keyword: str = KEYWORD,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per text, with the cleaned text, numeric features and ``ignored`` feature names.

    A supplied feature overrides the computed one if it has a value for every text. A rejected
    request produces one row with a null ``text_no``.
    """
    usable_sql = "map_filter(sent, (name, entries) -> size(entries) = n_texts)"
    ignored_sql = """
        sort_array(transform(
            array_except(names, map_keys(usable)),
            name -> concat(name, if(map_contains_key(sent, name), ':length', ':unknown'))))"""
    per_text_sql = """
        if(verdict = 'accepted', transform(texts, (text, i) -> named_struct(
            'text_no', i,
            'review_text', text,
            'supplied', transform_values(usable, (name, entries) -> coalesce(entries[i].value, 0D))
        )), NULL)"""
    texts_df = (
        parsed_df.selectExpr("*", f"{usable_sql} usable")
        .selectExpr(
            "request_id",
            *passthrough_cols,
            f"{ignored_sql} ignored",
            f"{per_text_sql} per_text",
        )
        .selectExpr(
            "request_id", *passthrough_cols, "ignored", "inline_outer(per_text)"
        )
    )
    features_df = lexicon.with_sentiment(
        with_text_features(with_clean_text(texts_df), keyword), TEXT_ID_COLUMNS
    )
    feature_exprs = [
        f"coalesce(supplied['{name}'], {'0D' if name in HISTORY_FEATURES else name}) {name}"
        for name in NUMERIC_FEATURES
    ]
    return features_df.selectExpr(
        *TEXT_ID_COLUMNS,
        *passthrough_cols,
        "review_text",
        "words",
        *feature_exprs,
        "ignored",
    )
