from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column

from coinstrata.functions import display, json_values, numbers, paths, times
from coinstrata.sources.scratch import create_local_df
from tests.builders import INFINITY, NAN, at


def evaluate(spark, expression: Column, schema: str, inputs: list) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value
        for (value,) in create_local_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_finite_and_positive(spark):
    values = [1.5, 0.0, -2.0, NAN, INFINITY, -INFINITY, None]
    assert evaluate(spark, numbers.finite_or_null("x"), "x double", values) == [
        1.5,
        0.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate(spark, numbers.positive_or_null("x"), "x double", values)
        == [1.5] + [None] * 6
    )


def test_percent_change_rounds_half_away_from_zero_and_handles_zero_base(spark):
    pairs = [(801.0, 800.0), (799.0, 800.0), (2.0, 0.0), (None, 1.0), (1.0, None)]
    changes = evaluate(
        spark,
        numbers.percent_change("value", "base"),
        "value double, base double",
        pairs,
    )
    assert changes == [0.13, -0.13, None, None, None]


def test_sorted_median(spark):
    arrays = [[], [3.0], [1.0, 2.0], [1.0, 2.0, 9.0]]
    assert evaluate(spark, numbers.sorted_median("x"), "x array<double>", arrays) == [
        None,
        3.0,
        1.5,
        2.0,
    ]


def test_utc_date_and_time_ignore_session_time_zone(spark):
    # 02:30 on 8 March falls in the DST gap of the session time zone.
    timestamps = [
        at(8, "02:30:07"),
        at(8, "23:59:59.999999"),
        datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
    ]
    dates = evaluate(spark, times.utc_date("t"), "t timestamp", timestamps)
    assert dates == [date(2026, 3, 8), date(2026, 3, 8), date(1969, 12, 31)]
    assert evaluate(spark, times.format_utc_time("t"), "t timestamp", timestamps) == [
        "023007",
        "235959",
        "235959",
    ]


def test_raw_file_date_accepts_only_json_files_directly_under_valid_date_partition(
    spark,
):
    valid_path = "raw/2024/02/29/a.json"
    invalid_paths = [
        "raw/2026/02/29/a.json",
        f"{valid_path}.tmp",
        f"{valid_path}\n",
        f"x/{valid_path}",
        "raw/2024/02/29/b/a.json",
    ]
    assert (
        evaluate(
            spark, paths.raw_file_date("p"), "p string", [valid_path, *invalid_paths]
        )
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_parse_json_array_accepts_exactly_one_array(spark):
    invalid_inputs = [
        "",
        "1",
        "[1",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "[1,]",
        "[1, null]",
    ]
    assert evaluate(
        spark, json_values.parse_json_array("t", "int"), "t string", [" [1,\n2] ", "[]"]
    ) == [[1, 2], []]
    assert evaluate(
        spark, json_values.parse_json_array("t", "int"), "t string", invalid_inputs
    ) == [None] * len(invalid_inputs)


@pytest.mark.parametrize("decimals", [0, 2])
def test_format_dollars_matches_python_formatting(spark, decimals):
    amounts = [
        0.0,
        0.005,
        0.015,
        0.5,
        2.5,
        1.005,
        1234.125,
        1234.135,
        -1.0,
        -0.001,
        2.0**53 - 1,
    ]
    amounts += [2.0**60 + 256, 1.2345678901234567e25, -9.87654321e36]
    formatted = evaluate(
        spark, display.format_dollars("x", decimals), "x double", [*amounts, None]
    )
    assert formatted == [f"${amount:,.{decimals}f}" for amount in amounts] + [None]
