"""Helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schema import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def frame(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def write_table(data_dir, name, rows):
    path = str(Path(data_dir, f"{name}.parquet"))
    pq.write_table(make_arrow_table(name, rows), path)
    return path


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def by(key, df):
    return {row[key]: row for row in collect_dicts(df)}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def macro_f1(pairs):
    scores = []
    for rating in {rating for pair in pairs for rating in pair}:
        true_positives = sum(
            actual == predicted == rating for actual, predicted in pairs
        )
        scores.append(2 * true_positives / sum(pair.count(rating) for pair in pairs))
    return sum(scores) / len(scores)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sorted_rows(table):
    sort_key_indices = [
        i for i, field in enumerate(table.schema) if "double" not in str(field.type)
    ]
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_key_indices])


def _get_column_types(table):
    def format_type(data_type):
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(left, right), f"{left!r:.500} != {right!r:.500}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        assert_same_table(df.toArrow(), connection.sql(sql).to_arrow_table())
