"""Check that every query with reference SQL returns the same rows in Spark and DuckDB, including edge cases."""

from importlib import import_module

import pytest

from lapsewatch.cli import QUERIES
from tests.comparing import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )
