"""Synthetic texts for the tests. None of them comes from a real document."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.sources.scratch import create_local_df

_SYLLABLES = (
    "an en in on ra re ri ta te to la le mi mo su sa ke ko ber der ung ch é ü".split()
)
_RNG = random.Random(0)
_VOCABULARY = sorted(
    {"".join(_RNG.choices(_SYLLABLES, k=_RNG.randint(1, 4))) for _ in range(4000)}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "Ünï\u00a0cödé 😀 \ufeff İx\x00y z",
    "a " * 300,
    "x" * 70_000,
]


def make_prose(seed: int, word_count: int) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=word_count))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_df(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add constant columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("mine")))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
