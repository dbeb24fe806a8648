"""The raw files in these tests are synthetic, and some are deliberately corrupted."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coinstrata import Lake
from coinstrata.errors import NoDataError
from coinstrata.operators import records
from coinstrata.plans import bronze, silver
from coinstrata.queries.bronze import bronze_to_json_lines
from coinstrata.queries.shared_sql import RAW_RECORDS_CTES
from coinstrata.sources.extract import read_quotes
from tests.builders import (
    NAN,
    at,
    day,
    local_path,
    make_quote,
    quotes,
    raw_files,
    raw_path,
)
from tests.compare import to_sorted_rows, run_sql


def read_landed_files(lake: Lake) -> dict[str, list]:
    root = local_path(lake.root)
    files = (path for path in (root / "raw").rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): json.loads(path.read_bytes()) for path in files
    }


def test_ingest_writes_one_json_array_per_poll_sorted_by_market_cap_desc(spark, lake):
    end_of_day = at(1, "23:59:59.900000")
    quotes_df = quotes(
        spark,
        make_quote("unknown-cap", at(1), NAN),
        make_quote("small", at(1), 1.0),
        make_quote("also-unknown", at(1), None),
        make_quote(None, at(1), 5.0),
        make_quote("é", end_of_day, 2.0, name=' "x"\n', last_updated=end_of_day),
    )
    assert bronze.ingest(lake, quotes_df, page_size=3) == 4
    files = read_landed_files(lake)
    assert [record["id"] for record in files.pop(raw_path(1))] == [
        None,
        "small",
        "unknown-cap",
    ]
    record = {
        "id": "é",
        "symbol": "é",
        "name": ' "x"\n',
        "current_price": 1,
        "market_cap": 2,
        "total_volume": 10,
    }
    assert files == {
        raw_path(1, "235959"): [
            record | {"last_updated": "2026-03-01T23:59:59.900000Z"}
        ]
    }


def test_ingest_is_idempotent_and_does_not_rewrite_other_polls(spark, lake):
    quotes_df = quotes(spark, make_quote("a", at(1), 1.0), make_quote("b", at(2), 1.0))
    bronze.ingest(lake, quotes_df)
    files_before = read_landed_files(lake)
    other_poll_path = local_path(lake.path(raw_path(1)))
    written_at = other_poll_path.stat().st_mtime_ns
    bronze.ingest(lake, quotes_df, day(2))
    assert (read_landed_files(lake), other_poll_path.stat().st_mtime_ns) == (
        files_before,
        written_at,
    )


def test_ingest_preserves_new_source_fields(spark, lake, tmp_path):
    quotes(spark, make_quote("a", at(1), 1.0)).withColumn(
        "max_supply", F.lit(21)
    ).write.parquet(f"{tmp_path}/quotes")
    bronze.ingest(lake, read_quotes(spark, f"{tmp_path}/quotes"))
    assert read_landed_files(lake)[raw_path(1)][0]["max_supply"] == 21


def test_ingest_fails_without_quotes(spark, lake):
    with pytest.raises(NoDataError):
        bronze.ingest(lake, quotes(spark, make_quote("a", at(1), 1.0)), day(2))


def test_ingest_fails_on_write_error(spark, lake):
    local_path(lake.path("raw")).write_text("a file where the folder should be")
    with pytest.raises(PySparkException):
        bronze.ingest(lake, quotes(spark, make_quote("a", at(1), 1.0)))


def test_raw_write_rejects_path_traversal(spark, lake):
    with pytest.raises(PySparkException, match="Refusing"):
        lake.raw.write(raw_files(spark, {"raw/../silver/a.json": []}))


def test_raw_files_round_trip_with_special_characters_in_root(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/my lake é")
    bodies = {
        raw_path(1): "[]",
        raw_path(2): "",
        "raw/2026/03/02/_a b.json": "é",
        "raw/notes.txt": "stray",
    }
    lake.raw.write(raw_files(spark, bodies))
    assert dict(lake.raw.read_all().select("path", "body").collect()) == bodies
    assert to_sorted_rows(lake.raw.read_dates([day(2), day(3)]).select("body")) == [
        ("",),
        ("é",),
    ]


def test_validation_quarantines_rejected_records_with_content_idempotently(spark, lake):
    payload = [
        {"id": "ok", "current_price": "1.5"},
        {"id": "x", "market_cap": "1,2", "total_volume": True},
        {"n": 1},
    ]
    files = raw_files(
        spark,
        {
            raw_path(1): payload,
            raw_path(2): '[{"id": "cut',
            raw_path(3): [],
            "raw/a.json": "[]",
        },
    )
    for _ in range(2):
        report = silver.validate_files(lake, files)
    assert (report.files_rejected, report.records_read, report.records_accepted) == (
        3,
        3,
        1,
    )
    assert to_sorted_rows(lake.rejected_records.read()) == [
        (
            raw_path(1),
            2,
            "bad_market_cap",
            "x",
            '{"id":"x","market_cap":"1,2","total_volume":true}',
            day(1),
        ),
        (raw_path(1), 3, "missing_id", None, '{"n":1}', day(1)),
        (raw_path(2), 0, "unreadable", None, '[{"id": "cut', day(2)),
        (raw_path(3), 0, "empty", None, "[]", day(3)),
        ("raw/a.json", 0, "bad_path", None, "[]", day(9)),
    ]


def test_unquoted_non_finite_values_parse_as_numbers(spark):
    body = '[{"id": "a", "current_price": NaN, "market_cap": -Infinity, "total_volume": 1e999}]'
    (row,) = records.validate(raw_files(spark, {raw_path(1): body})).collect()
    assert (
        str((row.reason, row.price_usd, row.market_cap_usd, row.volume_24h))
        == "(None, nan, -inf, inf)"
    )


def test_json_lines_preserve_full_records(spark, market):
    columns = "source_file, record_no, snapshot_date, coin_id, len(json_keys(record)), record::VARCHAR"
    expected = to_sorted_rows(
        run_sql(market, f"WITH {RAW_RECORDS_CTES} SELECT {columns} FROM records")
    )
    actual = to_sorted_rows(bronze_to_json_lines(spark, market))
    assert not any("\n" in row[-1] for row in actual)
    assert [(*row, json.loads(text)) for *row, text in actual] == [
        (*row, json.loads(text)) for *row, text in expected
    ]


def test_repack_preserves_numeric_precision_and_id_formatting(spark, lake):
    body = """[{"id": 1.50, "current_price": 1e999, "roi": {"times": [120000000.123456789012345678, -0]}},
               {"id": "b", "name": "} \\" {",\r\n "market_cap": 1e-999}, {}]"""
    files = raw_files(spark, {raw_path(1): body})
    bronze.repack_as_json_lines(lake, files)
    lines = to_sorted_rows(
        bronze.read_json_lines(lake).select("record_no", "coin_id", "record_json")
    )
    assert [json.loads(text, parse_float=Decimal) for *_, text in lines] == json.loads(
        body, parse_float=Decimal
    )
    ids = [(1, "1.50"), (2, "b"), (3, None)]
    assert (
        [line[:2] for line in lines]
        == to_sorted_rows(
            records.parse_all_records(files).select("record_no", "coin_id")
        )
        == ids
    )


def test_profile_includes_all_fields_despite_duplicate_nested_key(spark):
    body = '[{"id":"c","roi":{"x":1,"x":2},"cap":1e999,"":"true"},{"id":"ok","roi":null,"cap":"1","t":[],"":false}]'
    profile = records.profile_fields(raw_files(spark, {raw_path(1): body}))
    assert to_sorted_rows(
        profile.select("field_name", "json_type", "record_count")
    ) == [
        ("", "boolean", 1),
        ("", "string", 1),
        ("cap", "number", 1),
        ("cap", "string", 1),
        ("id", "string", 2),
        ("roi", "null", 1),
        ("roi", "object", 1),
        ("t", "array", 1),
    ]


def test_supports_custom_landing_folder(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), landing_folder="feeds/incoming")
    lake.raw.write(raw_files(spark, {raw_path(1): [{"id": "a"}]}))
    assert (
        len(list(tmp_path.glob("feeds/incoming/2026/03/01/*.json"))) == 1
        and not (tmp_path / "raw").exists()
    )
    assert to_sorted_rows(lake.list_objects().select("object_key")) == [(raw_path(1),)]
    assert silver.load_day(lake, day(1), fill_missing=False).rows_written == 1


def test_repack_overwrites_affected_partitions_and_reports_skipped_files(spark, lake):
    first = raw_files(spark, {raw_path(1): [{"id": "a"}], raw_path(2): [{"id": "old"}]})
    second = raw_files(
        spark, {raw_path(2): [{"id": "new"}], raw_path(2, "090000"): "not json"}
    )
    assert [
        bronze.repack_as_json_lines(lake, files)
        for files in (first, second, second.limit(0))
    ] == [0, 1, 0]
    assert to_sorted_rows(bronze.read_json_lines(lake).select("coin_id")) == [
        ("a",),
        ("new",),
    ]


def test_list_objects_includes_empty_and_hidden_files(spark, lake):
    bodies = {
        raw_path(1): "",
        "raw/.a.draft": "[",
        "raw/2026/03/01/_temporary/0/deep/down/a.json": "[]",
    }
    lake.raw.write(raw_files(spark, bodies | {"raw/.a.json.crc": ""}))
    object_sizes = dict(
        lake.list_objects().select("object_key", "size_bytes").collect()
    )
    assert object_sizes == {path: len(body) for path, body in bodies.items()}
