"""Compare every query that has a SQL equivalent against its DuckDB result on the sample tables."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import plinth.queries
from plinth.queries import ingestion
from plinth.queries.catalogue import discover_queries
from plinth.queries.statements import load_statement
from tests.support import assert_same_rows, explain_plan, run_in_duckdb

SQL_QUERY_NAMES = {
    path.stem for path in Path(plinth.queries.__file__).parent.rglob("*.sql")
}
QUERIES = {
    name: query for name, query in discover_queries().items() if name in SQL_QUERY_NAMES
}


@pytest.fixture(scope="module")
def results(request, spark, data):
    """Run the selected queries in a thread pool, because a single query leaves most cores idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, str(data / "sf0.01"))
        return result_df, result_df.toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, results, data):
    result_df, arrow_table = results[name].result()
    assert arrow_table.num_rows > 0
    assert_same_rows(arrow_table, run_in_duckdb(load_statement(name), data / "sf0.01"))
    plan = explain_plan(result_df)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


def test_embedded_records_match_reference_sql_ignoring_json_formatting(spark, data):
    actual = (
        ingestion.extract_embedded_listings(spark, str(data / "sf0.01"))
        .toArrow()
        .to_pylist()
    )
    expected = run_in_duckdb(
        load_statement("embedded_records"), data / "sf0.01"
    ).to_pylist()

    def index_by_position(rows: list[dict]) -> dict:
        return {
            (row["page_id"], row["pos"]): (
                row["city"],
                row["origin"],
                json.loads(row["record"]),
            )
            for row in rows
        }

    assert len(actual) == len(expected) > 0
    assert index_by_position(actual) == index_by_position(expected)
    for row in actual:
        source_values = [json.loads(row["record"]).get(key) for key in ("id", "priceD")]
        assert [row["listing_id"], row["price_text"]] == [
            None if value is None else str(value) for value in source_values
        ]
