"""Jobs that publish the gold tables. ``history`` defaults to the lake's corrected history."""

import json
import logging
from collections import ChainMap
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.errors import NoDataError
from coinstrata.functions.numbers import rounded_liquidity
from coinstrata.functions.times import from_micros, to_micros
from coinstrata.operators import leaders, trends, versions
from coinstrata.operators.calendar import get_distinct_dates, filter_by_date_range
from coinstrata.operators.history import nullify_non_finite, drop_null_coin_ids
from coinstrata.operators.layout import stack
from coinstrata.plans.concurrency import run_concurrently
from coinstrata.plans.corrected import CorrectedHistory
from coinstrata.plans.running import compute_running_summary
from coinstrata.schemas import GOLD_TABLES
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import materialize
from coinstrata.sources.tables import DatePartitionedTable, Transform

log = logging.getLogger(__name__)

_TOP_LISTS = {
    "market_leaders": leaders.market_leaders,
    "liquidity_analysis": leaders.liquidity_analysis,
}


def read_source(
    lake: Lake,
    history: DataFrame | None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the source rows for the gold tables from ``start`` to ``end``."""
    return (
        CorrectedHistory(lake).read_between(start, end)
        if history is None
        else filter_by_date_range(history, start, end)
    )


def publish_day(
    lake: Lake,
    run_date: date,
    tables: Sequence[str] = GOLD_TABLES,
    history: DataFrame | None = None,
) -> dict[str, int]:
    """Overwrite only the ``run_date`` partition of the gold tables and return their row counts.

    Consecutive daily runs on the lake's own silver table are incremental and read only the new date.
    """
    if read_source(lake, history, run_date, run_date).isEmpty():
        raise NoDataError(f"No silver rows for {run_date}")
    counts = _publish(lake, history, tables, [run_date], run_date, run_date)
    log.info("Published %s: %s", run_date, counts)
    return counts


def backfill(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    tables: Sequence[str] = GOLD_TABLES,
    history: DataFrame | None = None,
) -> dict[str, int]:
    """Rebuild every report date in the range, in one pass per table, and return the row counts.

    The output for each date matches ``publish_day``. Partitions outside the range are unchanged.
    """
    dates = get_distinct_dates(
        drop_null_coin_ids(read_source(lake, history, start, end))
    )
    if not dates:
        raise NoDataError(
            f"No silver rows from {start or 'the start'} to {end or 'the end'}"
        )
    counts = _publish(lake, history, tables, dates, start, end)
    log.info("Rebuilt %s to %s: %s", dates[0], dates[-1], counts)
    return counts


def advance_trends(
    lake: Lake, cutoff: datetime, history: DataFrame | None = None
) -> date | None:
    """Incrementally update the trends with loads since the last call, up to ``cutoff``; return the report date.

    The saved state is versioned by its watermark, so reapplying an increment is idempotent. The state also
    records the digests of fully processed partitions, which are skipped while their files are unchanged.
    Assumes an append-only history whose loads have finished by ``cutoff``.
    Corrections are ignored.
    """
    state = lake.trend_state
    watermark = state.version()
    if watermark is None or watermark < to_micros(cutoff):
        digests = lake.prices.digests() if history is None else {}
        if history is None:
            saved_digests = json.loads(state.note() or "{}")
            history = lake.prices.read_dates(
                [day for day in digests if saved_digests.get(str(day)) != digests[day]]
            )
            for day in get_distinct_dates(
                history.filter(F.col("processed_at") > cutoff)
            ):
                del digests[day]
        increment = history.filter(F.col("processed_at") <= cutoff)
        if watermark is not None:
            increment = increment.filter(F.col("processed_at") > from_micros(watermark))
        summaries = trends.merge_summaries(
            state.read().unionByName(trends.summarise(increment))
        )
        state.publish(
            summaries,
            to_micros(cutoff),
            json.dumps({str(day): digest for day, digest in digests.items()}),
        )

    summaries = state.read()
    report_date = summaries.agg(F.max("last_quote.snapshot_date")).first()[0]
    if report_date:
        df = trends.with_trend_metrics(drop_null_coin_ids(summaries)).withColumn(
            "report_date", F.lit(report_date)
        )
        lake.coin_trends.replace(df, [report_date])
    return report_date


def restate_leaders(lake: Lake, daily_prices: DataFrame) -> DataFrame:
    """Rebuild the market leaders for dates where a revision took effect in the corrected daily table.

    Returns the new leaders with their ``rank`` and their previously published rank as ``previous_rank``.
    """
    return _restate(lake.market_leaders, leaders.largest, daily_prices)


def restate_liquidity(lake: Lake, daily_prices: DataFrame) -> DataFrame:
    """Rebuild the liquidity ranking for revised dates. See ``restate_leaders``."""
    return _restate(lake.liquidity_analysis, leaders.most_liquid, daily_prices)


def _restate(
    table: DatePartitionedTable, rank: Transform, daily_prices: DataFrame
) -> DataFrame:
    df = nullify_non_finite(daily_prices).withColumns(
        {"report_date": F.col("snapshot_date"), "liquidity_ratio": rounded_liquidity()}
    )
    # Compute the rankings and revised dates in one query so they reuse any shuffle upstream of ``daily_prices``.
    revised_dates = (
        df.filter(F.col("origin") == versions.REVISION).select("report_date").distinct()
    )
    combined = materialize(
        stack(
            {"lists": rank(df.select(*table.columns)), "touched": revised_dates}, "part"
        )
    )
    dates = get_distinct_dates(
        combined.filter(F.col("part") == "touched"), "report_date"
    )
    new_ranks = combined.filter(
        (F.col("part") == "lists") & F.col("report_date").isin(dates)
    ).drop("part")

    old_ranks = rank(table.read_dates(dates)).select(
        "report_date", "coin_id", F.col("rank").alias("previous_rank")
    )
    restated = materialize(
        new_ranks.join(old_ranks, ["report_date", "coin_id"], "left")
    )
    table.replace(restated, dates)
    return restated


def _publish(
    lake: Lake,
    history: DataFrame | None,
    tables: Sequence[str],
    dates: Sequence[date],
    start: date | None,
    end: date | None,
) -> dict[str, int]:
    """Replace all partitions of ``tables`` from ``start`` to ``end`` with the rows for the sorted ``dates``."""
    is_daily = history is None and CorrectedHistory(lake).is_daily(dates[-1])

    def overwrite(name: str, df: DataFrame) -> int:
        return lake.gold[name].replace(df, lake.gold[name].dates(start, end))

    def publish_top_n_tables(names: Sequence[str]) -> dict[str, int]:
        top_n_tables = _build_top_n_tables(
            read_source(lake, history, dates[0], dates[-1]), names, is_daily
        )
        return run_concurrently(
            lake.spark,
            {name: partial(overwrite, name, df) for name, df in top_n_tables.items()},
        )

    jobs = {}
    if names := [name for name in _TOP_LISTS if name in tables]:
        jobs["lists"] = partial(publish_top_n_tables, names)
    if "coin_trends" in tables:
        jobs["trends"] = lambda: {
            "coin_trends": overwrite(
                "coin_trends", _build_trends(lake, history, dates, is_daily)
            )
        }
    counts = ChainMap(*run_concurrently(lake.spark, jobs).values())
    return {name: counts[name] for name in tables}


def _build_top_n_tables(
    history: DataFrame, names: Sequence[str], is_daily: bool
) -> dict[str, DataFrame]:
    if len(names) == 1:
        return {name: _TOP_LISTS[name](history) for name in names}
    rankings = materialize(leaders.both_lists(history, is_daily))
    return {name: rankings.filter(F.col("table_name") == name) for name in names}


def _build_trends(
    lake: Lake, history: DataFrame | None, dates: Sequence[date], is_daily: bool
) -> DataFrame:
    """Build trends from saved summaries for a single date of the lake's own history; otherwise scan the history."""
    if history is not None or len(dates) > 1:
        return trends.coin_trends(
            read_source(lake, history, end=dates[-1]), dates, is_daily
        )
    source = CorrectedHistory(lake)
    summaries = compute_running_summary(
        source, lake.trend_summaries, dates[0], trends.summarise, trends.merge_summaries
    )
    return trends.with_trend_metrics(drop_null_coin_ids(summaries)).withColumn(
        "report_date", F.lit(dates[0])
    )
