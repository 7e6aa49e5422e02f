"""Check each named query that has reference SQL against the result of running that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.results import assert_matches_sql
from tests.statements import STATEMENTS
from varve.jobs import merge
from varve.plans.catalog import named_queries

QUERIES = named_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, extracts) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each runs many tiny jobs that leave most cores idle."""

    def compare(name: str, extract: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, extracts[extract]), STATEMENTS[name], extracts[extract]
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["extract"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["odd", "sample", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, extract):
    comparisons[name, extract].result()


@pytest.mark.parametrize(
    "name", ["silver_catch_up", "catch_up_resume", "history_add_column"]
)
def test_merge_from_snapshot_matches_reference_sql(spark, extracts, monkeypatch, name):
    monkeypatch.setattr(merge, "DAYS_PER_SNAPSHOT", 2)
    assert_matches_sql(
        QUERIES[name](spark, extracts["odd"]), STATEMENTS[name], extracts["odd"]
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_queries_without_reference_sql_handle_empty_tables(spark, extracts, name):
    n_rows = len(QUERIES[name](spark, extracts["empty"]).collect())
    assert n_rows == (1 if name == "transactional_silver" else 0)


def test_only_estimates_and_simulations_lack_reference_sql():
    assert set(QUERIES) - set(STATEMENTS) == {
        "approx_column_cardinality",
        "approx_frequent_values",
        "approx_history_growth",
        "approx_salary_quantiles",
        "attrition_risk_model",
        "salary_imputation_model",
        "constraint_suggestion",
        "evolve_snapshot",
        "transactional_silver",
    }
