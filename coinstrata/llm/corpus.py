"""Schemas and Parquet readers for the tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


class Corpus:
    """Reads tables from ``<folder>/<table>.parquet`` (a file or a directory) using explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def documents(self) -> DataFrame:
        return self._read("documents", DOCUMENTS_SCHEMA)

    def labels(self) -> DataFrame:
        """Read the binary (0 or 1) quality and toxicity labels, which cover a subset of the documents."""
        return self._read("labels", LABELS_SCHEMA)

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must not leak into training data."""
        return self._read("benchmark", BENCHMARK_SCHEMA)

    def pages(self) -> DataFrame:
        """Read the raw web pages."""
        return self._read("pages", PAGES_SCHEMA)

    def conversations(self) -> DataFrame:
        """Read the conversations, with one row per turn."""
        return self._read("conversations", CONVERSATIONS_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
