"""Check that every query with a SQL equivalent matches its reference SQL on edge-case data."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast import plans
from tests.support import assert_matches_sql, executed_plans

SLOW_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def discover_queries_with_sql() -> list:
    """Pair each query function ``name`` with the ``NAME_SQL`` constant in the corresponding ``*_sql`` module."""
    cases = []
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            sql_statements = vars(importlib.import_module(module.name))
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            cases += [
                pytest.param(query, sql_statements[f"{name.upper()}_SQL"], id=name)
                for name, query in inspect.getmembers(query_module, inspect.isfunction)
                if f"{name.upper()}_SQL" in sql_statements
                and query.__module__ == query_module.__name__
            ]
    return cases


def compare(spark, data_dir, query, sql) -> None:
    with executed_plans(spark) as physical_plans:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)
    assert physical_plans and not [
        node for node in SLOW_PLAN_NODES for plan in physical_plans if node in plan
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir) -> Iterator[dict]:
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["sql"]): pool.submit(compare, spark, awkward_dir, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), discover_queries_with_sql())
def test_query_matches_sql(comparisons, query, sql):
    comparisons[query, sql].result()
