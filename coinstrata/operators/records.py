"""Parse raw files (``path``, ``landed_at``, ``body``) into records. Parsing requires no shuffle."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.json_values import (
    STRICT_CASTS,
    split_json_array,
    parse_json_array,
    parse_json_number,
    json_type,
    mark_strings,
    get_marked_field,
    marked_struct_type,
    quote_float_literals,
    unmarked,
)
from coinstrata.functions.paths import raw_file_date
from coinstrata.functions.times import utc_date
from coinstrata.operators.calendar import get_distinct_dates
from coinstrata.sources.scratch import materialize

# Source feed fields mapped to their silver column names.
TEXT_FIELDS = {"id": "coin_id", "symbol": "symbol", "name": "name"}
NUMERIC_FIELDS = {
    "current_price": "price_usd",
    "market_cap": "market_cap_usd",
    "total_volume": "volume_24h",
}
DECLARED_FIELDS = (*TEXT_FIELDS, *NUMERIC_FIELDS)

# Record-level reject reasons, in the order they are checked.
NUMERIC_REJECT_REASONS = ("bad_price", "bad_market_cap", "bad_volume")
RECORD_REJECT_REASONS = ("missing_id", *NUMERIC_REJECT_REASONS)

# Read numeric fields as strings: with a double schema, one quoted number would invalidate the whole file.
_RECORD_TYPE = (
    "struct<" + ", ".join(f"{field}: string" for field in DECLARED_FIELDS) + ">"
)


class AddedField(NamedTuple):
    """An additional feed field to extract as a column. ``path`` uses dot notation for nested fields."""

    column: str
    data_type: str
    path: str


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Keep files matching ``raw/YYYY/MM/DD/*.json`` with a valid date, and add that date as ``snapshot_date``."""
    return files.withColumn("snapshot_date", raw_file_date("path")).filter(
        F.col("snapshot_date").isNotNull()
    )


def get_file_dates(files: DataFrame) -> list[date]:
    """Return the sorted distinct dates of files matching ``raw/YYYY/MM/DD/*.json``."""
    return get_distinct_dates(files, raw_file_date("path"))


def record_count() -> Column:
    """Return the number of records in a file, or null if its body is not a JSON array of objects."""
    return F.array_size(parse_json_array("body", "struct<id: string>"))


def validate(
    files: DataFrame,
    tolerated: Collection[str] = (),
    added_fields: Sequence[AddedField] = (),
) -> DataFrame:
    """Parse and validate files into one typed row per record.

    A file with no records produces one row with ``record_no`` 0. ``reason`` holds the reject reason and is
    null for accepted rows. Rejected rows keep their raw ``content``. Record-level checks listed in
    ``tolerated`` are skipped, so an invalid number just becomes null. ``file_date`` is the date in the path,
    or the landing date if the path is invalid. Any of ``added_fields`` that is missing or has the wrong
    type becomes null and never causes a rejection.
    """
    is_dated = F.col("snapshot_date").isNotNull()
    # Extracting each record's raw JSON requires a second parse, and only rejected records need it.
    may_reject = any(reason not in tolerated for reason in RECORD_REJECT_REASONS)
    empty_array = F.array().cast("array<string>")
    added_schema = f"array<{marked_struct_type(field.path.partition('.')[0] for field in added_fields)}>"
    parsed = files.withColumn("snapshot_date", raw_file_date("path")).withColumns(
        {
            "fields": F.when(
                is_dated,
                parse_json_array(
                    quote_float_literals("body", TEXT_FIELDS), _RECORD_TYPE
                ),
            ),
            "text": F.from_json("body", "array<string>") if may_reject else empty_array,
            "further": (
                F.from_json(mark_strings("body"), added_schema)
                if added_fields
                else empty_array
            ),
        }
    )
    file_reason = (
        F.when(~is_dated, "bad_path")
        .when(F.col("fields").isNull(), "unreadable")
        .when(F.size("fields") == 0, "empty")
    )
    exploded = parsed.withColumns(
        {
            "file_reason": file_reason,
            "body": F.when(file_reason.isNotNull(), F.col("body")),
        }
    ).select(
        "path",
        "landed_at",
        "snapshot_date",
        "file_reason",
        "body",
        F.posexplode_outer(F.arrays_zip("fields", "text", "further")).alias(
            "position", "entry"
        ),
    )

    record = F.col("entry.fields")
    typed = exploded.withColumns(
        {column: record[field] for field, column in TEXT_FIELDS.items()}
        | {
            column: parse_json_number(record[field])
            for field, column in NUMERIC_FIELDS.items()
        }
    )
    reject_rules = {"missing_id": F.col("coin_id").isNull()} | {
        reason: record[field].isNotNull() & F.col(column).isNull()
        for reason, (field, column) in zip(
            NUMERIC_REJECT_REASONS, NUMERIC_FIELDS.items(), strict=True
        )
    }
    record_reasons = [
        F.when(rule, reason)
        for reason, rule in reject_rules.items()
        if reason not in tolerated
    ]
    return typed.withColumn(
        "reason", F.coalesce("file_reason", *record_reasons)
    ).select(
        F.col("path").alias("source_file"),
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("record_no"),
        "snapshot_date",
        F.coalesce("snapshot_date", utc_date("landed_at")).alias("file_date"),
        "landed_at",
        *TEXT_FIELDS.values(),
        *NUMERIC_FIELDS.values(),
        *(
            STRICT_CASTS[data_type](
                get_marked_field(F.col("entry.further"), path.split("."))
            ).alias(column)
            for column, data_type, path in added_fields
        ),
        "reason",
        F.when(F.col("reason").isNotNull(), F.coalesce("body", "entry.text")).alias(
            "content"
        ),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop(
        "reason", "content", "file_date"
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    rejected = validated.filter(F.col("reason").isNotNull()).withColumnRenamed(
        "source_file", "path"
    )
    return rejected.select(
        "path", "record_no", "reason", "coin_id", "content", "file_date"
    )


def parse_all_records(files: DataFrame) -> DataFrame:
    """Parse all records in readable files into typed rows, skipping record-level validation."""
    return filter_accepted(validate(files, tolerated=RECORD_REJECT_REASONS))


def to_json_lines(files: DataFrame) -> DataFrame:
    """Convert each record in the dated files to a JSON ``line`` containing its raw JSON and source metadata.

    A file with no records produces one row with a null ``line``.
    """
    raw_records = split_json_array(F.when(record_count().isNotNull(), F.col("body")))
    exploded = filter_dated_files(files).select(
        "path",
        "snapshot_date",
        F.posexplode_outer(raw_records).alias("position", "text"),
    )
    metadata = F.to_json(
        F.struct(
            F.col("path").alias("source_file"),
            (F.col("position") + 1).alias("record_no"),
        )
    )
    line = F.concat(
        F.rtrim(metadata, F.lit("}")), F.lit(',"record":'), "text", F.lit("}")
    )
    return exploded.select("snapshot_date", line.alias("line"))


def profile_fields(files: DataFrame) -> DataFrame:
    """Count records by date, top-level field and JSON type, and report when each field/type pair first appeared.

    Records are pre-aggregated by shape (their field names and types). A feed has few distinct shapes,
    so very little data is shuffled.
    """

    def describe_field(entry: Column) -> Column:
        return F.struct(
            unmarked(entry["key"]).alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        )

    shape = F.array_distinct(F.transform(F.map_entries("record"), describe_field))
    shape_counts = materialize(
        filter_dated_files(files)
        .select(
            "snapshot_date",
            F.explode(
                parse_json_array(mark_strings("body"), "map<string, string>")
            ).alias("record"),
        )
        .groupBy("snapshot_date", shape.alias("shape"))
        .count()
    )
    daily_totals = shape_counts.groupBy("snapshot_date").agg(
        F.sum("count").alias("date_records")
    )
    return (
        shape_counts.select("snapshot_date", "count", F.inline("shape"))
        .groupBy("snapshot_date", "field_name", "json_type")
        .agg(F.sum("count").alias("record_count"))
        .join(F.broadcast(daily_totals), "snapshot_date")
        .select(
            "snapshot_date",
            "field_name",
            "json_type",
            "record_count",
            (F.col("record_count") / F.col("date_records")).alias("record_share"),
            F.min("snapshot_date")
            .over(Window.partitionBy("field_name", "json_type"))
            .alias("first_date"),
            F.col("field_name").isin(*DECLARED_FIELDS).alias("is_declared"),
        )
    )
