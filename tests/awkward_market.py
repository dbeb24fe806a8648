"""A small synthetic market dataset, sampled from short value lists to force ties and duplicate keys.

Its raw files are intentionally malformed.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from coinstrata import schemas
from tests.builders import (
    INFINITY,
    NAN,
    at,
    day,
    make_df,
    price,
    make_quote,
    raw_path,
    revision,
    tick,
)

# Upper case sorts before lower case, and the last two ids sort differently as bytes and as UTF-16.
REGULAR_COINS = ["", "Zeta", *"abcdefghijkl", "é", "ｚ", "\U0001f680"]
OCCASIONAL_COINS = [f"minor-{number}" for number in range(130)]
SYMBOLS = [None, "", "abc", "ABC", "abc ", "straße", 'a"b,c\n']
INVALID_METRIC_VALUES = [None, NAN, INFINITY, -INFINITY, 0.0, -1.0]
LOADED_DAYS = [day_number for day_number in range(-34, 6) if day_number not in (-20, 2)]
MICROSECOND = timedelta(microseconds=1)


def write_edge_case_market(
    spark: SparkSession, output_dir: Path, seed: int = 1
) -> None:
    rng = Random(seed)
    tables = {
        "silver_prices": (
            _history(rng),
            f"{schemas.PRICES}, year int, month int, day int",
        ),
        "price_revisions": (_generate_revisions(rng), schemas.PRICE_REVISIONS),
        "price_ticks": (_generate_ticks(rng), schemas.PRICE_TICKS),
        "market_quotes": (_generate_quotes(rng), schemas.MARKET_QUOTES),
        "bronze_files": (_generate_raw_files(rng), schemas.RAW_FILES),
        "store_objects": (_generate_store_objects(rng), schemas.STORE_OBJECTS),
        "catalog_partitions": (
            _generate_catalog_partitions(),
            schemas.CATALOG_PARTITIONS,
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_df(spark, rows, schema).toArrow(), output_dir / f"{name}.parquet"
        )


def _random_metric(
    rng: Random, valid_values: list[float], invalid_rate: float = 0.1
) -> float | None:
    return rng.choice(
        INVALID_METRIC_VALUES if rng.random() < invalid_rate else valid_values
    )


def _random_record(rng: Random, coin: str | None) -> dict:
    return {
        "symbol": (
            rng.choice(SYMBOLS)
            if coin in REGULAR_COINS[:8] and rng.random() < 0.3
            else coin
        ),
        "name": rng.choice([None, "Name", "Name", "Name", "Name"]),
        "price_usd": (
            1.0
            if coin == "l"
            else _random_metric(rng, [0.9, 1.0, 1.0, 1.1, 1.00005, 1.2, 5.0, 0.2], 0.04)
        ),
        "market_cap_usd": _random_metric(rng, [16.0, 20_000.0, 20_000.0, 1_234_567.5]),
        "volume_24h": _random_metric(rng, [1.0, 3.0, 171.0], 0.3),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _history(rng: Random) -> list[dict]:
    rows = []
    for day_number in LOADED_DAYS:
        coins = [None, *REGULAR_COINS, *(OCCASIONAL_COINS if day_number >= 1 else [])]
        if day_number == -10:
            coins = [None]
        if day_number == -5:
            coins = REGULAR_COINS[:4]
        # Two old dates were backfilled in the same load as a new one.
        load_times = (
            [at(4)]
            if day_number in (-30, -15)
            else [at(day_number), at(day_number, "09:00")]
        )
        for loaded_at in load_times[: rng.randint(1, 2)]:
            for coin in rng.sample(coins, len(coins) - len(coins) // 12) + rng.choices(
                coins, k=2
            ):
                source_file = raw_path(day_number, rng.choice(["070000", "080000"]))
                rows.append(
                    price(
                        coin,
                        day_number,
                        processed_at=loaded_at,
                        source_file=source_file,
                    )
                    | _random_record(rng, coin)
                )
    rows += [
        price("no-symbol", 1, symbol=None),
        price("no-price", 1, None),
        price("no-symbol-either", 3, symbol=None),
    ]
    for row in rows:
        row |= dict(zip(("year", "month", "day"), row["snapshot_date"].timetuple()))
    return _add_duplicates(rng, rows)


def _generate_revisions(rng: Random) -> list[dict]:
    rows = [revision("a", 1, 1.0, at(2), snapshot_date=None)]
    for _ in range(200):
        coin = rng.choice([None, "unknown", *REGULAR_COINS])
        day_number = rng.choice([-30, -20, -9, 1, 5, 7])
        revised_at = rng.choice(
            [
                at(day_number) - MICROSECOND,
                at(day_number),
                at(day_number, "09:00"),
                at(-9),
                at(8),
            ]
        )
        rows.append(
            revision(coin, day_number, 1.0, revised_at) | _random_record(rng, coin)
        )
    return _add_duplicates(rng, rows)


def _generate_ticks(rng: Random) -> list[dict]:
    hour = timedelta(hours=1)
    delays = [timedelta(0)] * 5 + [
        hour,
        hour,
        hour / 7,
        hour + MICROSECOND,
        -MICROSECOND,
        50 * hour,
        -50 * hour,
    ]
    rows = [tick("daily", at(day_number, "23:30")) for day_number in (3, 4, 6)]
    rows += [tick("nearly-daily", at(3)), tick("nearly-daily", at(4) - MICROSECOND)]
    for _ in range(1500):
        coin = rng.choice(
            ["a"] * 30
            + ["b"] * 10
            + [None, "unknown", *REGULAR_COINS, rng.choice(OCCASIONAL_COINS)]
        )
        quoted_at = at(3, "00:00") + rng.randrange(7 * 48) * hour / 2
        quoted_at += rng.choice(
            [timedelta(0)] * 4 + [MICROSECOND, -MICROSECOND, timedelta(seconds=20)]
        )
        row = tick(
            coin, quoted_at, received_at=quoted_at + rng.choice(delays)
        ) | _random_record(rng, coin)
        if rng.random() < 0.02:
            row["quoted_at"] = rng.choice([None, datetime(1970, 1, 1, tzinfo=UTC)])
        rows.append(row)
    return _add_duplicates(rng, rows)


def _generate_quotes(rng: Random) -> list[dict]:
    rows = []
    # The last polls fall on a date that already exists in silver but is not its latest date.
    for poll_time, batch_size in [
        (at(3, "23:59:59"), 230),
        (at(4, "00:00:00"), 7),
        (at(4, "02:30:00"), 120),
    ]:
        for coin in rng.choices(
            [None, "unknown", *REGULAR_COINS, *OCCASIONAL_COINS[:10]], k=batch_size
        ):
            symbol, name, *metrics = _random_record(rng, coin).values()
            polled_at = poll_time + rng.choice([0, 999_999]) * MICROSECOND
            row = make_quote(
                coin, polled_at, None, symbol=symbol, name=name, last_updated=polled_at
            )
            rows.append(
                row
                | dict(
                    zip(
                        ("current_price", "market_cap", "total_volume"),
                        metrics,
                        strict=True,
                    )
                )
            )
    return rows


def _random_raw_record(rng: Random) -> dict:
    numeric_values = [
        1,
        2.5,
        1e-7,
        10**20,
        -3,
        "1.5",
        "2E+3",
        "NaN",
        "Infinity",
        "-Infinity",
        None,
    ]
    malformed_values = [
        "",
        " 1",
        "1\n",
        "+1",
        "01",
        "1.",
        ".5",
        "1d",
        "0x10",
        "inf",
        "nan",
        "1,204.50",
        True,
        {"usd": 1},
        [1],
    ]
    record = {
        "id": rng.choice([None, 7, True, "unknown", *REGULAR_COINS]),
        "symbol": rng.choice([*SYMBOLS, 12.5]),
        "name": rng.choice([None, "Name", {"en": ["Name", 1]}]),
        "ID": "another field",
        "platform": rng.choice([None, {"id": "chain"}, [], False]),
    }
    for field in ("current_price", "market_cap", "total_volume"):
        record[field] = rng.choice(
            malformed_values if rng.random() < 0.12 else numeric_values
        )
    return {field: value for field, value in record.items() if rng.random() < 0.9}


def _generate_raw_files(rng: Random) -> list[dict]:
    valid_body = '[{"id": "a"}]'
    edge_case_bodies = [
        "",
        " ",
        "[]",
        " [ ]\n",
        "[{}]",
        "null",
        "7",
        '{"id": "a"}',
        "<html></html>",
    ] + [
        '[{"id": "a"}, {"id',
        f"{valid_body} trailing",
        f"{valid_body}{valid_body}",
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
        f"[{valid_body}]",
        '[{"id": "a"}, null]',
        '[{"id": "a"}, 1]',
        '[{"id": "a"}, ""]',
        '[{"id": "a"}, "{}"]',
        "[{'id': 'a'}]",
    ]
    bodies = {raw_path(-1): "cut off", raw_path(6): "[]"}
    for day_number in (-20, -10, 2, 4, 5, 8):
        for time_of_day in ("060000", "080000", "090000"):
            records = [_random_raw_record(rng) for _ in range(25)]
            bodies[raw_path(day_number, time_of_day)] = json.dumps(
                records, indent=rng.choice([None, 2])
            )
    bodies |= {
        raw_path(8, f"10{index:04d}"): body
        for index, body in enumerate(edge_case_bodies)
    }
    for name in ("_hidden.json", ".json", "two words + 100%.json", "é[1].json"):
        bodies[f"raw/2026/03/08/{name}"] = json.dumps([{"id": f"from {name}"}])
    for path in (
        "2026/02/30/a.json",
        "2026/03/09/a.json.tmp",
        "2026/03/09/b/a.json",
        "2026/3/9/a.json",
        "a.json",
    ):
        bodies[f"raw/{path}"] = valid_body
    return [
        {
            "path": path,
            "landed_at": at(9, f"08:00:{rng.randrange(60):02d}"),
            "body": body,
        }
        for path, body in bodies.items()
    ]


def _generate_store_objects(rng: Random) -> list[dict]:
    prefixes = [
        "",
        "raw/",
        "Raw/2026/03/01/",
        "raw/2026/02/30/",
        "raw/2026/03/01/b/",
        "silver/other/",
    ]
    for subdir in ("", "_t/"):
        prefixes += [
            f"silver/prices/{subdir}year=2026/month={month}/day=01/"
            for month in ("03", "3")
        ]
    for table in (*schemas.GOLD_TABLES, "another"):
        dates = ["2026-03-01", "2026-03-03", "2026-03-03/nested", "2026-13-01"]
        prefixes += [
            f"gold/{table}/{subdir}report_date={date_str}/"
            for subdir in ("", ".staging-1/")
            for date_str in dates
        ]
    file_names = [
        "part-0.parquet",
        "part-1.parquet",
        "_a.parquet",
        "a.json",
        "a.JSON",
        "_SUCCESS",
    ]
    keys = [prefix + name for prefix in prefixes for name in file_names] + prefixes[1:]
    keys += [raw_path(day_number) for day_number in range(-25, 9)]
    modified_times = [at(9), at(-21), at(-21) + MICROSECOND, at(-40)]
    return [
        {
            "object_key": key,
            "size_bytes": rng.choice([0, 10, 2**33]),
            "modified_at": rng.choice(modified_times),
            "storage_class": rng.choice([None, "standard", "archive", "Archive"]),
        }
        for key in keys
    ]


def _generate_catalog_partitions() -> list[dict]:
    return [
        {
            "table_name": table,
            "report_date": day(day_number),
            "registered_at": at(9) if day_number % 3 else None,
        }
        for table in ("market_leaders", "coin_trends", "Market_Leaders", "retired")
        for day_number in (-30, 1, 2, 3)
    ]
