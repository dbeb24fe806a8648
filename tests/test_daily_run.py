import pytest

from coinstrata import Lake
from coinstrata.errors import StageError
from coinstrata.plans import daily, dashboard, silver
from tests.builders import at, data_files, day, fail_after_call, make_quote, quotes
from tests.compare import to_sorted_rows

FEED_QUOTES = [
    make_quote("a", at(2), 5.0),
    make_quote("a", at(2, "09:00"), 6.0),
    make_quote("b", at(2), None),
    make_quote(None, at(2), 9.0),
]
ROWS_PER_STAGE = [4, 2, 1, 2, 2, 3]


def attempts(lake: Lake) -> list[tuple[str, str]]:
    return [
        (result.stage, result.status)
        for result in daily.RunJournal(lake, day(2)).attempts()
    ]


def test_rerun_after_completion_restarts_and_ingests_newer_quotes(spark, lake):
    daily.run_daily(lake, quotes(spark, FEED_QUOTES[0]), day(2))
    results = daily.run_daily(lake, quotes(spark, *FEED_QUOTES), day(2))
    assert [result.rows for result in results] == [*ROWS_PER_STAGE[:-1], 0]
    assert to_sorted_rows(
        dashboard.current_leaders(lake.catalog).select("coin_id", "market_cap_usd")
    ) == [("a", 6.0)]
    assert to_sorted_rows(lake.rejected_records.read().select("reason")) == [
        ("missing_id",)
    ]


def test_interrupted_run_resumes_at_unfinished_stage_without_duplicates(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(
        silver, "load_day", fail_after_call(silver.load_day, KeyboardInterrupt())
    )
    liquidity_table = lake.liquidity_analysis
    monkeypatch.setattr(
        liquidity_table,
        "replace",
        fail_after_call(liquidity_table.replace, KeyboardInterrupt()),
    )
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            daily.run_daily(lake, quotes(spark, *FEED_QUOTES), day(2))
        assert not spark.catalog.databaseExists(lake.catalog.database)

    reopened_lake = Lake(spark, lake.root, lake.catalog.database)
    assert [
        result.rows
        for result in daily.run_daily(
            reopened_lake, quotes(spark, *FEED_QUOTES), day(2)
        )
    ] == ROWS_PER_STAGE
    assert attempts(lake) == [(stage, "succeeded") for stage in daily.STAGES]
    assert [
        table.read().count() for table in (lake.prices, *lake.gold.values())
    ] == ROWS_PER_STAGE[1:-1]


def test_failed_stage_is_retried_once(spark, lake, monkeypatch):
    monkeypatch.setattr(
        silver,
        "load_day",
        fail_after_call(silver.load_day, *[OSError("storage timed out")] * 3),
    )
    with pytest.raises(StageError, match="silver"):
        daily.run_daily(lake, quotes(spark, *FEED_QUOTES), day(2))
    assert not data_files(lake.path("gold"))

    daily.run_daily(lake, quotes(spark, *FEED_QUOTES), day(2), stop_after="silver")
    assert attempts(lake) == [
        ("ingest", "succeeded"),
        *[("silver", "failed")] * 3,
        ("silver", "succeeded"),
    ]
    assert lake.prices.read().count() == 2


def test_empty_stage_aborts_run_and_next_run_reingests(spark, lake):
    with pytest.raises(StageError, match="No valid raw records"):
        daily.run_daily(lake, quotes(spark, FEED_QUOTES[3]), day(2))
    assert attempts(lake) == [("ingest", "succeeded"), ("silver", "empty")]
    results = daily.run_daily(
        lake, quotes(spark, *FEED_QUOTES), day(2), stop_after="silver"
    )
    assert [result.rows for result in results] == ROWS_PER_STAGE[:2]


def test_run_restarts_when_resume_is_disabled(spark, lake):
    daily.run_daily(lake, quotes(spark, FEED_QUOTES[0]), day(2), stop_after="silver")
    (result,) = daily.run_daily(
        lake, quotes(spark, *FEED_QUOTES), day(2), resume=False, stop_after="ingest"
    )
    assert daily.RunJournal(lake, day(2)).unfinished_run() == [result]
