"""The silver prices table, with additive schema evolution: feed fields can be added without rewriting files."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.errors import SchemaError
from coinstrata.functions.json_values import STRICT_CASTS
from coinstrata.operators.records import AddedField
from coinstrata.sources.storage import Folder
from coinstrata.sources.tables import CalendarPartitionedTable

# Column names outside the table schema that are reserved for partitioning and raw file ingestion.
_RESERVED_COLUMNS = {
    "year",
    "month",
    "day",
    "file_date",
    "landed_at",
    "reason",
    "content",
    "copies",
    "outcome",
}


class PricesTable(CalendarPartitionedTable):
    """Tracks added fields in sidecar files, which are reloaded on every read and write to avoid a stale schema."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.PRICES, "snapshot_date")
        self._additions = Folder(spark, f"{path}/_added_fields")

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                schemas.PRICES,
                *(
                    f"`{field.column}` {field.data_type}"
                    for field in self.added_fields()
                ),
            ]
        )

    def added_fields(self) -> list[AddedField]:
        json_texts = map(self._additions.read_text, self._additions.glob("*.json"))
        return [AddedField(*field) for text in json_texts for field in json.loads(text)]

    def widen(self, fields: Sequence[AddedField]) -> None:
        """Add missing fields to the schema; they read as null in existing rows. Any other change is rejected."""
        existing_fields = self.added_fields()
        new_fields = [
            field for field in dict.fromkeys(fields) if field not in existing_fields
        ]
        used_names = _RESERVED_COLUMNS | {name.lower() for name in self.columns}
        for field in new_fields:
            if field.column.lower() in used_names:
                raise SchemaError(
                    f"The name {field.column} is taken, and a column's type and source cannot change"
                )
            if field.data_type not in STRICT_CASTS or not re.fullmatch(
                r"\w+", field.column
            ):
                raise SchemaError(
                    f"{field.column} needs a plain name and a type among {', '.join(STRICT_CASTS)}"
                )
            used_names.add(field.column.lower())
        if new_fields:
            self._additions.create_text(
                f"{len(existing_fields):06d}.json", json.dumps(new_fields)
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        missing = [
            field for field in self.added_fields() if field.column not in df.columns
        ]
        return super()._conform(
            df.select(
                "*",
                *(F.lit(None).cast(dtype).alias(name) for name, dtype, _ in missing),
            )
        )
