"""End-to-end tests of the data lake lifecycle through the CLI."""

import shlex
from pathlib import Path

import pytest

from coinstrata import cli, queries
from tests.builders import (
    at,
    day,
    history,
    price,
    make_quote,
    quotes,
    raw_files,
    raw_path,
    revision,
    revisions,
    tick,
    ticks,
)
from tests.compare import to_sorted_rows


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(command: str, status: int = 0) -> str:
        lake_args = ["--root", lake.root, "--database", lake.catalog.database]
        assert cli.main([*shlex.split(command), *lake_args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def feed(spark, tmp_path) -> str:
    quotes_df = quotes(
        spark,
        make_quote("a", at(1), 5.0),
        make_quote("a", at(2), 1234.0),
        make_quote("b", at(2), 7.0),
    )
    quotes_df.write.parquet(f"{tmp_path}/quotes")
    return f"{tmp_path}/quotes"


def test_daily_run_corrections_and_read_commands(spark, run, feed, tmp_path):
    assert "no quotes" in run(f"daily --quotes {feed} --date 2026-03-05", status=1)
    assert run(f"daily --quotes {feed} --date 2026-03-02").count("succeeded") == 6
    assert run("status --date 2026-03-02").count("succeeded") == 6
    run("check --date 2026-03-02")
    assert "Cap: $1,234" in run("dashboard cards")
    assert "market_leaders" in run("usage")

    run("silver --date 2026-03-02 --run-time 2026-03-02T08:00")
    run("derive")
    revisions(spark, revision("b", 2, 3.0, at(4), market_cap_usd=9999.0)).write.parquet(
        f"{tmp_path}/revisions"
    )
    run(f"correct --revisions {tmp_path}/revisions")
    assert "9999.0" in run("sql 'SELECT max(market_cap_usd) FROM {market_leaders}'")
    assert "9999.0" not in run("as-of --moment 2026-03-03")
    assert "price_usd,market_cap_usd" in run("changes --moment 2026-03-03")


def test_individual_job_commands(spark, lake, run, feed):
    for day_number in (1, 2):
        run(
            f"ingest --quotes {feed} --date 2026-03-0{day_number} --page-size 1 --all-pages"
        )
    assert "records_accepted=3" in run("validate")
    run("repack")
    assert "rows_written=1" in run("silver-append --date 2026-03-01")
    assert "rows_written=2" in run("silver-backfill")
    lake.raw.write(
        raw_files(spark, {raw_path(1, "090000"): [{"id": "late", "market_cap": 1}]})
    )
    assert "rows_written=2" in run("merge-late --end 2026-03-01")
    run("compact")
    run("gold --date 2026-03-01")
    run("gold-backfill --start 2026-03-02")
    run("advance-trends --moment 2100-01-01")
    run("repair")
    assert spark.table(f"{lake.catalog.database}.coin_trends").count() == 5


def test_streaming_commands(spark, lake, run, tmp_path):
    lake.raw.write(raw_files(spark, {raw_path(1): [{"id": "a", "current_price": 1}]}))
    run("stream-files --batch-bytes 1000000")
    ticks(spark, tick("a", at(2), 2.0)).write.parquet(f"{tmp_path}/ticks")
    run(f"stream-ticks alerts landing --ticks {tmp_path}/ticks --batch-bytes 1000000")
    assert to_sorted_rows(lake.price_alerts.read().select("coin_id", "direction")) == [
        ("a", "up")
    ]
    assert lake.ticks.read().count() == 1
    run(f"replay-ticks sessions --archive {tmp_path}/ticks")
    assert "2.0" in run("sessions")


def test_query_writes_result_to_parquet(spark, sample_market, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "top_gainers_losers",
                "--data",
                sample_market,
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20


def test_import_history_preserves_row_order_without_lineage_columns(
    spark, lake, run, tmp_path
):
    history_df = history(
        spark, price("a", 1, 3.0), price("a", 1, 1.0), price("a", 1, 2.0)
    )
    no_lineage_df = history_df.drop(
        "source_file", "record_no", "snapshot_date"
    ).coalesce(1)
    no_lineage_df.write.parquet(f"{tmp_path}/prices/year=2026/month=03/day=01")
    for _ in range(2):
        assert run(f"import-history --history {tmp_path}/prices") == "3\n"
    run("gold --date 2026-03-01")
    assert to_sorted_rows(
        lake.coin_trends.read().select("initial_price", "current_price", "report_date")
    ) == [(3.0, 2.0, day(1))]


def test_reports_and_models_run_against_lake(spark, lake, run, capsys):
    lake.prices.append(
        history(
            spark,
            *(
                price("a", day_number, 1.0 + day_number % 2)
                for day_number in range(1, 21)
            ),
        )
    )
    assert cli.main(["query", "coin_max_drawdown", "--data", lake.root], spark) == 0
    assert "0.5" in capsys.readouterr().out
    assert cli.main(["query", "poll_quality", "--data", lake.root], spark) == 1
    assert "needs the table market_quotes" in capsys.readouterr().err
    assert "not been trained" in run("outlook --date 2026-03-20", status=1)
    assert "no_change_rmse" in run("train")
    assert "2026-03-21" in run("outlook --date 2026-03-20")
    run("train-anomalies")
    assert "anomaly_score" in run("anomalies --date 2026-03-20")


def test_queries_command_lists_all_queries(capsys):
    assert cli.main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        queries.get_queries()
    )


def test_readme_documents_all_commands():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli._COMMANDS if f"`{name}`" not in readme] == []
