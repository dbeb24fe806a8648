"""Compare every query that has a single correct result against its reference SQL."""

import importlib

import pytest

from coinstrata import queries
from tests.ahead import running_ahead
from tests.compare import assert_same_rows, run_sql

QUERIES = queries.get_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, market):
    with running_ahead(request, spark, market) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, market, name):
    expected = run_sql(market, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def test_only_queries_with_multiple_valid_results_lack_reference_sql():
    """These queries are checked against their invariants in the relevant test modules."""
    assert set(QUERIES) - set(SQL_STATEMENTS) == {
        "bronze_to_json_lines",
        "silver_compaction",
        "approx_active_coins",
        "approx_busiest_coins",
        "approx_feed_delay_quantiles",
        "approx_liquidity_quantiles",
        "approx_similar_coins",
        "coin_segments",
        "market_factor",
        "next_day_outlook",
        "next_day_price_model",
        "price_direction_model",
        "quote_anomaly_model",
        "lake_replication",
        "catalog_column_stats",
    }
