"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pprint import pprint

from pyspark.sql import DataFrame, SparkSession

from coinstrata import queries, schemas
from coinstrata.errors import LakeError
from coinstrata.operators import polls, storage_audit, versions
from coinstrata.operators.calendar import get_dates_between
from coinstrata.operators.records import AddedField
from coinstrata.plans import (
    bronze,
    catch_up,
    corrections,
    daily,
    dashboard,
    forecasting,
    gold,
    governance,
    maintenance,
    monitoring,
    replication,
    silver,
)
from coinstrata.session import ROCKSDB_STATE_STORE_CONF, build_session, get_local_conf
from coinstrata.sources.extract import read_external_history, read_quotes
from coinstrata.sources.lake import GOLD_DATABASE, LANDING_FOLDER, Lake
from coinstrata.streaming import aggregates, feed, landing, monitors
from coinstrata.streaming.runner import await_all

Handler = Callable[[Lake, Namespace], object]

PANELS = {
    "leaders": dashboard.current_leaders,
    "all-time-leaders": dashboard.all_time_leaders,
    "cards": dashboard.leader_cards,
    "trends": dashboard.trend_series,
    "liquidity": dashboard.liquidity_rows,
    "liquidity-by-symbol": dashboard.liquidity_by_symbol,
    "scorecard": dashboard.leader_scorecard,
}
TICK_JOBS = {
    "landing": landing.land_ticks,
    "quarantine": landing.quarantine_ticks,
    "daily-prices": landing.upsert_daily_prices,
    "audit": aggregates.feed_audit,
    "candles": aggregates.hourly_candles,
    "sliding-stats": aggregates.sliding_stats,
    "sessions": aggregates.feed_bursts,
    "trends": aggregates.coin_trends,
    "leaders": monitors.market_leaders,
    "alerts": monitors.price_alerts,
    "silences": monitors.stale_coins,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_added_field(text: str) -> AddedField:
    column, data_type, *path = text.split(":", 2)
    return AddedField(column, data_type, *path or [column])


_ARGUMENTS = {
    "--local": {
        "action": "store_true",
        "help": "run on this machine alone, with settings for a local disk",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "type": _parse_conf_entry,
        "metavar": "KEY=VALUE",
        "help": "Spark setting",
    },
    "--root": {"required": True, "help": "location of the lake"},
    "--database": {
        "default": GOLD_DATABASE,
        "help": "catalog database of the gold tables",
    },
    "--landing": {
        "default": LANDING_FOLDER,
        "help": "folder of the raw files, below the root",
    },
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "run date, YYYY-MM-DD in UTC",
    },
    "--start": {
        "type": date.fromisoformat,
        "help": "first date; by default the earliest",
    },
    "--end": {"type": date.fromisoformat, "help": "last date; by default the latest"},
    "--moment": {
        "required": True,
        "type": _parse_timestamp,
        "help": "ISO time; UTC unless it has an offset",
    },
    "--run-time": {
        "type": _parse_timestamp,
        "help": "time to stamp the rows with; by default now",
    },
    "--quotes": {"required": True, "help": "Parquet table of polled quotes"},
    "--revisions": {"required": True, "help": "Parquet table of corrected records"},
    "--ticks": {
        "required": True,
        "help": "folder into which Parquet files of ticks arrive",
    },
    "--archive": {"required": True, "help": "Parquet table of stored ticks"},
    "--history": {
        "required": True,
        "help": "Parquet silver table, partitioned by year, month and day",
    },
    "--data": {"required": True, "help": "folder of an extract, or root of a lake"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--page-size": {
        "type": int,
        "default": polls.PAGE_SIZE,
        "help": "records per raw file",
    },
    "--all-pages": {
        "action": "store_true",
        "help": "land the whole market, not just the first page",
    },
    "--fill": {
        "action": "store_true",
        "help": "set missing prices to 0 and fill missing volumes forward",
    },
    "--check": {
        "action": "store_true",
        "help": "stop before gold if the load is much worse than those before",
    },
    "--no-fill": {
        "action": "store_true",
        "help": "leave missing prices and volumes null",
    },
    "--fresh": {
        "action": "store_true",
        "help": "start over even if a stopped run could be resumed",
    },
    "--stop-after": {
        "choices": daily.STAGES,
        "default": daily.STAGES[-1],
        "help": "last stage to run",
    },
    "--retry-delay": {
        "type": float,
        "default": 300.0,
        "help": "seconds to wait before a stage is retried",
    },
    "--interval": {
        "help": 'keep running with this trigger, such as "1 minute"; by default catch up and end'
    },
    "--batch-bytes": {"type": int, "help": "most input bytes per micro-batch"},
    "--replica": {"required": True, "help": "root of the replica"},
    "fields": {
        "nargs": "+",
        "type": _parse_added_field,
        "metavar": "COLUMN:TYPE[:PATH]",
        "help": "like chain:string:platform.id",
    },
    "jobs": {"nargs": "+", "choices": TICK_JOBS},
    "panel": {"choices": PANELS},
    "statement": {"help": "SQL, such as: SELECT * FROM gold_layer.market_leaders"},
    "name": {
        "choices": queries.get_queries(),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
}
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand that operates on a lake. The handler's docstring is its help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, ("--root", "--database", "--landing", *arguments)
        return handler

    return register


@_command(
    "daily",
    "--quotes",
    "--date",
    "--all-pages",
    "--fill",
    "--check",
    "--fresh",
    "--stop-after",
    "--retry-delay",
)
def _daily(lake: Lake, given: Namespace) -> object:
    """Run ingest, silver, gold and catalog repair for a date."""
    return daily.run_daily(
        lake,
        read_quotes(lake.spark, given.quotes),
        given.date,
        pages=None if given.all_pages else 1,
        fill_missing=given.fill,
        check_quality=given.check,
        resume=not given.fresh,
        stop_after=given.stop_after,
        retry_delay_seconds=given.retry_delay,
    )


@_command("status", "--date")
def _status(lake: Lake, given: Namespace) -> object:
    """Show all stage attempts of a date's daily run."""
    return daily.RunJournal(lake, given.date).attempts()


@_command("ingest", "--quotes", "--date", "--page-size", "--all-pages")
def _ingest(lake: Lake, given: Namespace) -> object:
    """Land a date's polls as raw JSON files."""
    quotes_df = read_quotes(lake.spark, given.quotes)
    return bronze.ingest(
        lake, quotes_df, given.date, given.page_size, None if given.all_pages else 1
    )


@_command("import-history", "--history")
def _import_history(lake: Lake, given: Namespace) -> object:
    """Import a silver table written by an external loader."""
    return silver.import_history(lake, read_external_history(lake.spark, given.history))


@_command("validate")
def _validate(lake: Lake, _given: Namespace) -> object:
    """Validate all raw files and quarantine invalid data."""
    return silver.validate_files(lake, lake.raw.read_all())


@_command("repack", "--start", "--end")
def _repack(lake: Lake, given: Namespace) -> object:
    """Repack raw files as JSON Lines."""
    return bronze.repack_as_json_lines(lake, _read_raw_files(lake, given))


@_command("silver", "--date", "--run-time", "--no-fill")
def _silver(lake: Lake, given: Namespace) -> object:
    """Validate and deduplicate a date's raw records, fill missing values and overwrite its silver partition."""
    return silver.load_day(
        lake, given.date, given.run_time, fill_missing=not given.no_fill
    )


@_command("silver-append", "--date", "--run-time")
def _silver_append(lake: Lake, given: Namespace) -> object:
    """Append all records of a date's raw files to silver without cleaning them."""
    return silver.append_day(lake, given.date, given.run_time)


@_command("silver-backfill", "--start", "--end")
def _silver_backfill(lake: Lake, given: Namespace) -> object:
    """Backfill silver for dates that were landed but never loaded."""
    return silver.backfill(lake, given.start, given.end)


@_command("merge-late", "--start", "--end")
def _merge_late(lake: Lake, given: Namespace) -> object:
    """Merge late-arriving raw files into dates that are already loaded."""
    return silver.merge_late_files(lake, _read_raw_files(lake, given))[1]


@_command("compact", "--start", "--end")
def _compact(lake: Lake, given: Namespace) -> object:
    """Compact silver partitions into fewer, larger files and drop exact duplicates."""
    return maintenance.compact_prices(lake, given.start, given.end)


@_command("check", "--date")
def _check(lake: Lake, given: Namespace) -> None:
    """Fail if a date's silver data quality is much worse than on previous dates."""
    monitoring.check_quality(lake, given.date)


@_command("derive", "--start", "--end")
def _derive(lake: Lake, given: Namespace) -> object:
    """Update the daily tables, version log and quality metrics from the loaded dates."""
    history_df = lake.prices.read_between(given.start, given.end)
    monitoring.write_quality_metrics(lake, history_df)
    maintenance.write_daily_latest(lake, history_df)
    corrections.append_versions(lake, versions.from_loads(history_df))
    return corrections.upsert_loads(lake, history_df)


@_command("correct", "--revisions", "--output")
def _correct(lake: Lake, given: Namespace) -> object:
    """Apply corrected records to the daily table, restate both rankings and show the new leaders."""
    revisions_df = lake.spark.read.schema(schemas.PRICE_REVISIONS).parquet(
        given.revisions
    )
    return corrections.apply_revisions(lake, revisions_df)


@_command("as-of", "--moment", "--output")
def _as_of(lake: Lake, given: Namespace) -> object:
    """Read the daily table as of a timestamp."""
    return corrections.read_as_of(lake, given.moment)


@_command("changes", "--moment", "--output")
def _changes(lake: Lake, given: Namespace) -> object:
    """List the daily records inserted or updated since a timestamp."""
    return corrections.read_changes_since(lake, given.moment)


@_command("gold", "--date")
def _gold(lake: Lake, given: Namespace) -> object:
    """Publish the three gold tables for a date."""
    return gold.publish_day(lake, given.date)


@_command("gold-backfill", "--start", "--end")
def _gold_backfill(lake: Lake, given: Namespace) -> object:
    """Rebuild the three gold tables for a range of dates."""
    return gold.backfill(lake, given.start, given.end)


@_command("advance-trends", "--moment")
def _advance_trends(lake: Lake, given: Namespace) -> object:
    """Incrementally update the price trends with loads up to a timestamp."""
    return gold.advance_trends(lake, given.moment)


@_command("train")
def _train(lake: Lake, _given: Namespace) -> object:
    """Train and save the next-day models, and show their evaluation metrics for the last two weeks."""
    return forecasting.train(lake)


@_command("outlook", "--date", "--output")
def _outlook(lake: Lake, given: Namespace) -> object:
    """Publish each coin's forecast price and probability of an increase for the day after a date."""
    forecasting.publish_forecast(lake, given.date)
    return lake.outlook.read_dates([given.date + timedelta(days=1)])


@_command("train-anomalies")
def _train_anomalies(lake: Lake, _given: Namespace) -> None:
    """Train and save the anomaly detection model for daily changes."""
    monitoring.train_anomaly_model(lake)


@_command("anomalies", "--date", "--output")
def _anomalies(lake: Lake, given: Namespace) -> object:
    """Score a date's quotes with the saved model and list the anomalies."""
    monitoring.score_quotes(lake, given.date)
    return (
        lake.anomaly_scores.read_dates([given.date])
        .filter("is_anomaly")
        .orderBy("anomaly_score", ascending=False)
    )


@_command("repair")
def _repair(lake: Lake, _given: Namespace) -> object:
    """Register all stored gold partitions in the SQL catalog."""
    return lake.catalog.repair()


@_command("dashboard", "panel", "--output")
def _dashboard(lake: Lake, given: Namespace) -> object:
    """Show the data behind a dashboard panel."""
    lake.catalog.attach()
    return PANELS[given.panel](lake.catalog)


@_command("sql", "statement", "--output")
def _sql(lake: Lake, given: Namespace) -> object:
    """Run SQL over the gold tables."""
    lake.catalog.attach()
    return lake.catalog.sql(given.statement)


@_command("usage", "--output")
def _usage(lake: Lake, _given: Namespace) -> object:
    """Count the lake's files and bytes per dataset and date."""
    return storage_audit.compute_usage_by_partition(lake.list_objects()).orderBy(
        "dataset", "partition_date"
    )


@_command("catch-up", "--revisions")
def _catch_up(lake: Lake, given: Namespace) -> object:
    """Merge all pending raw files and corrections, then publish and register the missing gold data."""
    return catch_up.catch_up(
        lake, lake.spark.read.schema(schemas.PRICE_REVISIONS).parquet(given.revisions)
    )


@_command("replicate", "--replica")
def _replicate(lake: Lake, given: Namespace) -> object:
    """Copy missing bronze and silver data to a replica and verify each copy."""
    return replication.replicate(
        lake, Lake(lake.spark, given.replica, given.database, given.landing)
    )


@_command("add-fields", "fields")
def _add_fields(lake: Lake, given: Namespace) -> object:
    """Add feed fields to the silver schema and append the raw files not yet loaded."""
    return silver.append_with_fields(lake, given.fields)


@_command("lineage", "--date", "--output")
def _lineage(lake: Lake, given: Namespace) -> object:
    """Trace the lineage of a date's gold rows back to their raw files."""
    governance.write_gold_lineage(lake, given.date)
    return lake.gold_lineage.read_dates([given.date])


@_command("describe", "--output")
def _describe(lake: Lake, _given: Namespace) -> object:
    """Store column statistics for the silver and gold tables in the catalog."""
    tables = {
        "prices": lake.prices,
        "daily_prices": lake.daily_prices,
        "ticks": lake.ticks,
    } | lake.gold
    return governance.write_column_stats(
        lake, {name: table.read() for name, table in tables.items()}
    )


@_command("silences", "--output")
def _silences(lake: Lake, _given: Namespace) -> object:
    """List the feed gaps of 24 hours or more detected so far by the 'silences' streaming job."""
    return monitors.read_feed_gaps(lake)


@_command("stream-files", "--interval", "--batch-bytes")
def _stream_files(lake: Lake, given: Namespace) -> None:
    """Load raw files into silver as they land."""
    await_all(
        landing.load_raw_files(lake, lake.raw.stream(given.batch_bytes), given.interval)
    )


@_command("stream-ticks", "jobs", "--ticks", "--interval", "--batch-bytes")
def _stream_ticks(lake: Lake, given: Namespace) -> None:
    """Run streaming jobs on the tick feed."""
    ticks_df = feed.read_ticks(lake.spark, given.ticks, given.batch_bytes)
    await_all(*(TICK_JOBS[job](lake, ticks_df, given.interval) for job in given.jobs))


@_command("replay-ticks", "jobs", "--archive", "--batch-bytes")
def _replay_ticks(lake: Lake, given: Namespace) -> None:
    """Build a new lake's streaming tables by replaying archived ticks, which may be stored in any order."""
    feed.replay(
        lake,
        given.archive,
        *(TICK_JOBS[job] for job in given.jobs),
        max_bytes_per_batch=given.batch_bytes,
    )


@_command("sessions", "--output")
def _sessions(lake: Lake, _given: Namespace) -> object:
    """List each coin's tick sessions detected so far by the 'sessions' streaming job."""
    return aggregates.read_sessions(lake)


def _read_raw_files(lake: Lake, given: Namespace) -> DataFrame:
    return lake.raw.read_dates(
        get_dates_between(lake.raw.dates(), given.start, given.end)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coinstrata", description="A lakehouse for coin market data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    command_specs = {
        name: (handler.__doc__, arguments)
        for name, (handler, arguments) in _COMMANDS.items()
    }
    command_specs["queries"] = ("List the ready-made queries.", ())
    command_specs["query"] = (
        "Run a ready-made query over an extract or a lake.",
        ("name", "--data", "--output"),
    )
    for name, (summary, arguments) in command_specs.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in (*arguments, "--local", "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _create_spark_session(given: Namespace) -> SparkSession:
    local_conf = get_local_conf() if given.local else {}
    return build_session(
        f"coinstrata {given.command}",
        ROCKSDB_STATE_STORE_CONF | local_conf | dict(given.conf),
    )


def _run_command(spark: SparkSession, given: Namespace) -> None:
    if given.command == "query":
        result = queries.get_queries()[given.name](spark, given.data)
    else:
        result = _COMMANDS[given.command][0](
            Lake(spark, given.root, given.database, given.landing), given
        )

    if isinstance(result, DataFrame) and given.output:
        result.write.parquet(given.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        pprint(result, width=120)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the job raises a ``LakeError``."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in queries.get_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coinstrata").setLevel(logging.INFO)
    try:
        _run_command(spark or _create_spark_session(args), args)
    except LakeError as error:
        print(f"coinstrata {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
