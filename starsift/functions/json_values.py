"""Strict parsing of JSON with dynamically typed values."""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from starsift.functions.expressions import let, quote_identifier

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_json_fields(text: Column, *names: str) -> Column:
    """Parse the named top-level fields into a struct of variants; null unless the text is one JSON object.

    Spark's parser ignores content after the first value and returns partial results on error.
    To detect both, the text is wrapped in two hash-based sentinels that it cannot spoof,
    and is accepted only if exactly one object is parsed between them.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"parts":[{"_seal":"'),
        sentinel,
        lit('"},'),
        text,
        lit(',{"_seal":"'),
        sentinel,
        lit('"}]}'),
    )
    fields_ddl = "".join(f", {quote_identifier(name)}: variant" for name in names)
    schema = f"parts array<struct<_seal: string{fields_ddl}>>, _corrupt string"

    def extract_payload(parsed: Column) -> Column:
        parts = parsed["parts"]
        sentinels_match = (get(parts, 0)["_seal"] == sentinel) & (
            get(parts, 2)["_seal"] == sentinel
        )
        return when(parsed["_corrupt"].isNull() & sentinels_match, parts[1])

    return let(from_json(wrapped_json, schema, _STRICT), extract_payload)


def parse_json_paths(text: Column, **paths: str) -> Column:
    """Extract dotted paths into a struct of variants; null unless the text is one JSON object.

    JSON allows duplicate object keys, but variants do not. In that case each path is parsed
    separately, so a duplicate key only invalidates the requested values that contain it.
    """

    def extract_path(fields: Column, path: str) -> Column:
        root_key, _, subpath = path.partition(".")
        return (
            try_variant_get(fields[root_key], f"$.{subpath}", "variant")
            if subpath
            else fields[root_key]
        )

    def parse_single_path(path: str) -> Column:
        keys = path.split(".")
        schema = reduce(
            lambda inner, key: f"struct<{quote_identifier(key)}: {inner}>",
            reversed(keys),
            "variant",
        )
        return reduce(getitem, keys, from_json(text, schema, _STRICT))

    def extract_values(fields: Column) -> Column:
        extracted = struct(
            *(extract_path(fields, path).alias(name) for name, path in paths.items())
        )
        fallback = struct(
            *(parse_single_path(path).alias(name) for name, path in paths.items())
        )
        return when(fields.isNotNull(), extracted).when(
            parse_json_fields(text).isNotNull(), fallback
        )

    return let(
        parse_json_fields(
            text, *dict.fromkeys(path.partition(".")[0] for path in paths.values())
        ),
        extract_values,
    )


def _has_type(value: Column, *types: str) -> Column:
    return substring_index(schema_of_variant(value), "(", 1).isin(*types)


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return when(_has_type(value, "STRING"), value.try_cast("string"))


def json_number(value: Column, data_type: str = "double") -> Column:
    """Cast a variant to ``data_type`` if it is a JSON number that fits, otherwise return null."""
    return when(
        _has_type(value, "BIGINT", "DECIMAL", "DOUBLE"), value.try_cast(data_type)
    )


def json_number_or_boolean(value: Column) -> Column:
    """Like :func:`json_number`, but also cast true to 1 and false to 0."""
    is_number_or_boolean = _has_type(value, "BIGINT", "DECIMAL", "DOUBLE", "BOOLEAN")
    return when(is_number_or_boolean, value.try_cast("double"))


def complete(values: Column) -> Column:
    """Return the array, or null if any element is null."""
    return let(values, lambda elements: when(forall(elements, isnotnull), elements))


def json_string_array(value: Column) -> Column:
    """Return a variant's elements if it is a JSON array containing only strings, otherwise null."""
    return complete(transform(value.try_cast("array<variant>"), json_string))
