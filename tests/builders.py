"""Builders for small test inputs. Dates are given as day numbers, where day 1 is 1 March 2026."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.sources.scratch import create_local_df
from coinstrata.sources.tables import DatePartitionedTable

NAN, INFINITY = float("nan"), float("inf")

_id_counter = count(1)


def day(day_number: int) -> date:
    return date(2026, 3, 1) + timedelta(days=day_number - 1)


def at(day_number: int, time_of_day: str = "08:00") -> datetime:
    return datetime.combine(day(day_number), time.fromisoformat(time_of_day), UTC)


def make_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [tuple(row.get(name) for name in column_names) for row in rows], schema
    )


def price(
    coin: str | None, day_number: int, price_usd: float | None = 1.0, **columns: object
) -> dict:
    """Build a silver row. `record_no` increases with each call, so creation order breaks ties on load time."""
    return {
        "coin_id": coin,
        "symbol": coin,
        "price_usd": price_usd,
        "market_cap_usd": 100.0,
        "volume_24h": 10.0,
        "snapshot_date": day(day_number),
        "processed_at": at(day_number),
        "source_file": raw_path(day_number),
        "record_no": next(_id_counter),
    } | columns


def history(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), f"{schemas.PRICES}, snapshot_date date")


def revision(
    coin: str | None,
    day_number: int,
    price_usd: float,
    revised_at: datetime,
    **columns: object,
) -> dict:
    return (
        price(
            coin,
            day_number,
            price_usd,
            revision_id=next(_id_counter),
            revised_at=revised_at,
        )
        | columns
    )


def revisions(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.PRICE_REVISIONS)


def make_quote(
    coin: str | None, polled_at: datetime, market_cap: float | None, **columns: object
) -> dict:
    return {
        "quote_id": next(_id_counter),
        "polled_at": polled_at,
        "id": coin,
        "symbol": coin,
        "current_price": 1.0,
        "market_cap": market_cap,
        "total_volume": 10.0,
    } | columns


def quotes(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.MARKET_QUOTES)


def tick(
    coin: str | None,
    quoted_at: datetime,
    price_usd: float | None = 1.0,
    **columns: object,
) -> dict:
    """Build a tick row. `received_at` defaults to `quoted_at`."""
    return {
        "tick_id": next(_id_counter),
        "coin_id": coin,
        "symbol": coin,
        "price_usd": price_usd,
        "market_cap_usd": 100.0,
        "volume_24h": 10.0,
        "quoted_at": quoted_at,
        "received_at": quoted_at,
    } | columns


def ticks(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.PRICE_TICKS)


def raw_path(day_number: int, time_of_day: str = "080000") -> str:
    return f"raw/{day(day_number):%Y/%m/%d}/top_100_crypto_{time_of_day}.json"


def raw_files(spark: SparkSession, bodies: dict[str, str | list]) -> DataFrame:
    """Create a raw files DataFrame from a mapping of path to body, given as text or as a list of records."""
    rows = [
        (path, at(9), body if isinstance(body, str) else json.dumps(body))
        for path, body in bodies.items()
    ]
    return create_local_df(spark, rows, schemas.RAW_FILES)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def data_files(uri: str) -> set[Path]:
    """Recursively list the Parquet files in a directory. Rewritten files get new names."""
    return set(local_path(uri).rglob("*.parquet"))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_in_mid_rewrite(table: DatePartitionedTable) -> Iterator[None]:
    """Interrupt a partition overwrite in the block after deleting the old rows but before writing the new ones."""
    original_overwrite = table._overwrite

    def delete_rows_and_interrupt(
        df: DataFrame, dates: list[date], _layout: object
    ) -> None:
        original_overwrite(df.limit(0), dates)
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "_overwrite", delete_rows_and_interrupt)
        yield


def fail_after_call(func: Callable, *errors: BaseException) -> Callable:
    """Wrap a function so that its first calls run to completion and then raise the given errors, one per call."""
    pending_errors = list(errors)

    def wrapper(*args, **kwargs):
        result = func(*args, **kwargs)
        if pending_errors:
            raise pending_errors.pop(0)
        return result

    return wrapper
