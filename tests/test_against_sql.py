"""Check that every query with reference SQL in one of the library's `sql` folders matches the DuckDB result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import SQL_FILES, assert_matches_sql, get_physical_plan, statement
from tillwise.cli import get_queries_by_name
from tillwise.operators.hot_keys import HOT_KEY_ROWS_SETTING

SETTINGS_BY_SHOP = {
    "sample_shop": {},
    "awkward_shop": {HOT_KEY_ROWS_SETTING: "4"},
    "empty_shop": {},
}


def compare(spark, query: str, folder: str, settings: dict[str, str]) -> None:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    result_df = get_queries_by_name()[query](session, folder)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result_df, statement(query), folder)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected test cases in a thread pool, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (query, shop): pool.submit(
            compare, spark, query, request.getfixturevalue(shop), SETTINGS_BY_SHOP[shop]
        )
        for query, shop in ((case["query"], case["shop"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SETTINGS_BY_SHOP)
@pytest.mark.parametrize("query", SQL_FILES)
def test_query_matches_reference_sql(comparisons, query, shop):
    comparisons[query, shop].result()
