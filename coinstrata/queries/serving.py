"""Serving-layer queries for the dashboard panels and each coin's latest quote."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.operators import ticks, trends
from coinstrata.plans import dashboard, gold
from coinstrata.schemas import GOLD_TABLES
from coinstrata.sources.catalog import GoldCatalog
from coinstrata.sources.extract import open_extract
from coinstrata.sources.lake import Lake


def dashboard_leaders_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 rows by market cap across all report dates."""
    return dashboard.all_time_leaders(
        _build_gold_catalog(spark, data_dir, "market_leaders")
    )


def dashboard_leaders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market leaders for the latest report date."""
    return dashboard.current_leaders(
        _build_gold_catalog(spark, data_dir, "market_leaders")
    )


def dashboard_leader_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five metric cards, each with an uppercase symbol and a formatted price and market cap."""
    return dashboard.leader_cards(
        _build_gold_catalog(spark, data_dir, "market_leaders")
    )


def dashboard_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price chart data in long format: one row per series and report date, ordered by date."""
    return dashboard.trend_series(_build_gold_catalog(spark, data_dir, "coin_trends"))


def dashboard_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price chart data in wide format: one column for each of the five current leaders."""
    return trends.pivot_leader_prices(open_extract(spark, data_dir).history())


def dashboard_liquidity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liquidity rows for all report dates, ordered by ratio descending."""
    return dashboard.liquidity_rows(
        _build_gold_catalog(spark, data_dir, "liquidity_analysis")
    )


def dashboard_liquidity_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: liquidity ratios summed per symbol, across all dates and for the latest date."""
    return dashboard.liquidity_by_symbol(
        _build_gold_catalog(spark, data_dir, "liquidity_analysis")
    )


def leader_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's leaders with their price trend and whether they are among the most liquid."""
    return dashboard.leader_scorecard(
        _build_gold_catalog(spark, data_dir, *GOLD_TABLES)
    )


def latest_quote_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price from the daily history or the live feed, with a freshness flag."""
    extract = open_extract(spark, data_dir)
    return ticks.get_latest_quotes(extract.history(), extract.ticks())


def _build_gold_catalog(
    spark: SparkSession, data_dir: str, *tables: str
) -> GoldCatalog:
    """Backfill the given gold tables for all dates, register them, and return the catalog."""
    lake = Lake.temporary(spark)
    gold.backfill(lake, tables=tables, history=open_extract(spark, data_dir).history())
    lake.catalog.repair(tables)
    return lake.catalog
