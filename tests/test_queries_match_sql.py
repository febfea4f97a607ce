"""Verify that every exact-result query matches its reference SQL in columns, types and rows."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from caseflow import queries
from tests import made_up
from tests.compare import assert_matches_plain_sql, run_plain_sql

_SQL_QUERY_NAMES = {
    path.name.removesuffix(".sql")
    for path in (resources.files(queries) / "sql").iterdir()
}
_MODULES = [
    importlib.import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
    if module_info.name != "data"
]
QUERIES = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if name in _SQL_QUERY_NAMES
    and getattr(function, "__module__", None) == module.__name__
}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained_spark, data_dir, odd_dir, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because each one leaves most cores idle."""
    inputs = {
        "supplied": (spark, data_dir),
        "odd": (strained_spark, odd_dir),
        "empty": (spark, made_up.write_data_folder(tmp_path_factory.mktemp("empty"))),
    }

    def compare(name: str, tables: str) -> None:
        session, input_dir = inputs[tables]
        assert_matches_plain_sql(QUERIES[name](session, input_dir), name, input_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", QUERIES)
def test_reference_sql_returns_rows_for_edge_case_data(odd_dir, name):
    assert run_plain_sql(name, odd_dir).fetchall()
