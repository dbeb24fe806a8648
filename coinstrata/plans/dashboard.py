"""Dashboard SQL queries over the registered gold tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.display import format_dollars
from coinstrata.operators.leaders import TOP_N
from coinstrata.sources.catalog import GoldCatalog

CARD_COUNT = 5

# The leaders and liquidity tables have ten rows per date, small enough for unpartitioned windows and broadcast joins.

_ALL_TIME_LEADERS = """
    SELECT row_number() OVER (ORDER BY market_cap_usd DESC, report_date DESC, coin_id) AS rank,
           symbol, price_usd, market_cap_usd, report_date
    FROM (SELECT * FROM {market_leaders} ORDER BY market_cap_usd DESC, report_date DESC, coin_id LIMIT :count)
"""

_CURRENT_LEADERS = """
    SELECT row_number() OVER (ORDER BY market_cap_usd DESC, coin_id) AS rank,
           coin_id, symbol, price_usd, market_cap_usd, report_date
    FROM {market_leaders}
    WHERE report_date = (SELECT max(report_date) FROM {market_leaders})
"""

_TREND_SERIES = """
    SELECT report_date, coin_id, symbol, current_price, price_change_pct
    FROM {coin_trends}
    ORDER BY report_date, coin_id, symbol
"""

_LIQUIDITY_ROWS = """
    SELECT row_number() OVER (ORDER BY liquidity_ratio DESC NULLS LAST, report_date, coin_id) AS row_no,
           symbol, liquidity_ratio, report_date
    FROM {liquidity_analysis}
"""

_LIQUIDITY_BY_SYMBOL = """
    SELECT symbol, count(*) AS row_count, count(DISTINCT coin_id) AS coin_count,
           sum(liquidity_ratio) AS stacked_ratio,
           sum(liquidity_ratio) FILTER (WHERE report_date = newest_date) AS latest_ratio
    FROM (SELECT *, max(report_date) OVER () AS newest_date FROM {liquidity_analysis})
    GROUP BY symbol
"""

_LEADER_SCORECARD = """
    WITH leader_trends AS (
        SELECT /*+ BROADCAST(l) */ t.report_date, t.coin_id, t.price_change_pct
        FROM {coin_trends} t
        LEFT SEMI JOIN {market_leaders} l
          ON t.report_date = l.report_date AND t.coin_id = l.coin_id AND t.symbol <=> l.symbol
    )
    SELECT /*+ BROADCAST(q, t) */ report_date, coin_id, l.symbol, l.market_cap_usd,
           q.coin_id IS NOT NULL AS is_liquid, t.price_change_pct
    FROM {market_leaders} l
    LEFT JOIN {liquidity_analysis} q USING (report_date, coin_id)
    LEFT JOIN leader_trends t USING (report_date, coin_id)
"""

_LEADERS_WITH_TRENDS = """
    SELECT /*+ BROADCAST(l) */ l.coin_id, l.report_date, l.symbol, l.price_usd, l.market_cap_usd,
           t.initial_price, t.price_change_pct
    FROM {market_leaders} l
    JOIN {coin_trends} t ON t.report_date = l.report_date AND t.coin_id = l.coin_id AND t.symbol <=> l.symbol
    WHERE l.report_date = :report_date
"""

_TRENDS_WITH_RANKS = """
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY market_cap_usd DESC, coin_id) AS leader_rank
        FROM {market_leaders}
    )
    SELECT /*+ BROADCAST(l) */ t.report_date, t.coin_id, t.symbol, t.initial_price, t.current_price,
           t.avg_price_period, l.leader_rank
    FROM {coin_trends} t
    LEFT JOIN ranked l ON t.report_date = l.report_date AND t.coin_id = l.coin_id AND t.symbol <=> l.symbol
"""


def all_time_leaders(catalog: GoldCatalog, count: int = TOP_N) -> DataFrame:
    """Return the largest market caps ever published. A coin can appear multiple times, for different dates."""
    return catalog.sql(_ALL_TIME_LEADERS, count=count)


def current_leaders(catalog: GoldCatalog) -> DataFrame:
    """Return the market leaders for the latest report date."""
    return catalog.sql(_CURRENT_LEADERS)


def leader_cards(catalog: GoldCatalog) -> DataFrame:
    """Format the top all-time leaders for display on metric cards."""
    return all_time_leaders(catalog, CARD_COUNT).select(
        (F.col("rank") - 1).alias("card_no"),
        F.upper("symbol").alias("label"),
        format_dollars("price_usd", 2).alias("price_text"),
        F.concat(F.lit("Cap: "), format_dollars("market_cap_usd", 0)).alias("cap_text"),
    )


def trend_series(catalog: GoldCatalog) -> DataFrame:
    """Return the price and percentage change per series and report date, ordered by date."""
    return catalog.sql(_TREND_SERIES)


def liquidity_rows(catalog: GoldCatalog) -> DataFrame:
    """Return all rows of the liquidity table, highest ratio first."""
    return catalog.sql(_LIQUIDITY_ROWS)


def liquidity_by_symbol(catalog: GoldCatalog) -> DataFrame:
    """Return each symbol's liquidity ratio summed over all dates, as in a stacked bar chart, and its latest ratio."""
    return catalog.sql(_LIQUIDITY_BY_SYMBOL)


def leader_scorecard(catalog: GoldCatalog) -> DataFrame:
    """Return each date's leaders with their price trend and whether they are also among the most liquid coins."""
    return catalog.sql(_LEADER_SCORECARD)


def read_leaders_with_trends(catalog: GoldCatalog, report_date: date) -> DataFrame:
    """Return the leaders for ``report_date`` with their initial price and the percentage change from it."""
    return catalog.sql(_LEADERS_WITH_TRENDS, report_date=report_date)


def count_rows_per_date(catalog: GoldCatalog, table: str) -> DataFrame:
    """Count a gold table's rows per report date, as visible through the catalog."""
    return catalog.sql(
        f"SELECT report_date, count(*) AS row_count FROM {{{table}}} GROUP BY report_date"
    )


def read_trends_with_ranks(catalog: GoldCatalog) -> DataFrame:
    """Return the trends for all report dates, with the rank of each series that is among that date's leaders."""
    return catalog.sql(_TRENDS_WITH_RANKS)
