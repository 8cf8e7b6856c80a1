"""Test that each query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

QUERY_MODULES = (
    "reviews",
    "features",
    "quality",
    "drift",
    "evaluation",
    "history",
    "serving",
    "service",
    "streams",
)


def _generate_test_cases():
    for module_name in QUERY_MODULES:
        queries = import_module(f"starsift.plans.{module_name}")
        for name, sql in vars(
            import_module(f"starsift.plans.{module_name}_sql")
        ).items():
            if (
                name.isupper()
                and not name.startswith("_")
                and hasattr(queries, name.lower())
            ):
                yield pytest.param(getattr(queries, name.lower()), sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(_generate_test_cases()))
def test_query_matches_sql(spark, any_dir, query, sql):
    assert_matches_sql(query(spark, any_dir), sql, any_dir)
