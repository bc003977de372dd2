"""Verify that every query with an SQL definition returns the same result as that SQL."""

import importlib
import inspect
import pkgutil

import pytest

import renalflow
from renalflow.definitions import get_query_sql
from renalflow.operators.ordered import BLOCK_IDS
from tests.comparison import assert_matches_sql
from tests.side_by_side import run_cases_concurrently


def discover_queries() -> list:
    module_names = [
        info.name for info in pkgutil.walk_packages(renalflow.__path__, "renalflow.")
    ]
    return [
        function
        for module_name in module_names
        if module_name.count(".") == 2
        for function in vars(importlib.import_module(module_name)).values()
        if inspect.isfunction(function)
        and function.__module__ == module_name
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and get_query_sql(function)
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, messy_tables):
    """Run the SQL comparisons concurrently.

    The messy tables have few IDs, so they use a small block size.
    """
    small_block_session = spark.newSession()
    small_block_session.conf.set(BLOCK_IDS[0], "16")
    setups = {
        "sample": (spark, sample_tables),
        "messy": (small_block_session, messy_tables),
    }

    def compare(query, tables):
        session, source_dir = setups[tables]
        assert_matches_sql(query(session, source_dir), source_dir, get_query_sql(query))

    yield from run_cases_concurrently(request, test_query_equals_its_sql, compare)


def test_discovers_queries_with_sql_definitions():
    assert len(discover_queries()) > 50


@pytest.mark.parametrize("query", discover_queries(), ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_query_equals_its_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
