"""Expression helpers for subexpression reuse, large literals and safe arithmetic."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    crc32,
    explode,
    from_json,
    lit,
    map_from_entries,
    transform,
    when,
)

# Spark's JSON parser rejects keys much longer than this.
_MAX_JSON_KEY_LENGTH = 10_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark doesn't eliminate common subexpressions across lambda functions or conditional branches.
    """
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that Spark evaluates it once per row, where it is selected.

    Spark would otherwise inline the expression into each downstream filter and Python UDF.
    The single-row generator acts as an optimization barrier.
    """
    return explode(array(value))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from a single JSON string rather than one expression per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def dictionary(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string key in ``entries``, returning null for missing keys.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets.
    """
    buckets: list[dict[str, Any]] = [{} for _ in range(len(entries) // 2 + 1)]
    long_key_entries = []
    for key, value in entries.items():
        if len(key) > _MAX_JSON_KEY_LENGTH:
            long_key_entries.append({"key": key, "value": value})
        else:
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = nested_literal(buckets, f"array<map<string, {value_type}>>")

    def lookup(key: Column) -> Column:
        bucket_value = bucket_maps[
            (crc32(key.cast("binary")) % len(buckets)).cast("int")
        ][key]
        if not long_key_entries:
            return bucket_value
        fallback_entries = nested_literal(
            long_key_entries, f"array<struct<key: string, value: {value_type}>>"
        )
        return coalesce(bucket_value, map_from_entries(fallback_entries)[key])

    return lookup


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(number: float) -> str:
    """Format a double as SQL without losing precision."""
    return f"double('{float(number)!r}')"


def finite_sql(value: str) -> str:
    """Return SQL that casts a value to double, yielding null if it is non-numeric, NaN or infinite."""
    number = f"try_cast({value} AS double)"
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def filled_sql(name: str) -> str:
    """Return SQL that imputes 0 unless the feature is a finite number, as models and drift metrics expect."""
    return f"coalesce({finite_sql(quote_identifier(name))}, 0D)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def compare_ratio(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Return an integer with the sign of ``numerator / denominator - threshold``, avoiding rounding errors."""
    exact_threshold = Fraction(str(threshold))
    return (
        numerator * exact_threshold.denominator
        - denominator * exact_threshold.numerator
    )


def position_of_max(values: Column) -> Column:
    """Return the 1-based index of the first maximum in an array."""
    return array_position(values, array_max(values)).cast("int")
