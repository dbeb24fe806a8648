"""Queries that run each operator on a full corpus with production parameters. All take ``(spark, data_dir)``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm import (
    decontamination,
    licences,
    mixing,
    passages,
    pii,
    quality,
    simhash,
    toxicity,
    web_archives,
)
from coinstrata.llm.corpus import Corpus
from coinstrata.llm.pii_candidates import BASE_KINDS
from coinstrata.llm.quality_limits import apply_limits, fit_limits
from coinstrata.sources.scratch import materialize, create_scratch_folder


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's well-formed PII, plus all spans to redact."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    detections = pii.find_personal_data(
        _read_texts(spark, data_dir), pii.train_default_detector(spark)
    )
    base_spans = F.filter("spans", lambda span: span["base"])
    counts = {
        f"n_{kind}": F.size(base_spans)
        - F.size(F.array_remove(base_spans["kind"], kind))
        for kind in BASE_KINDS
    }
    return detections.select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and length."""
    docs = Corpus(spark, data_dir).documents().select("doc_id", "text", "lang")
    assessed = materialize(quality.assess_quality(docs).drop("text"))
    return apply_limits(assessed, fit_limits(assessed)).drop("lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels, score each document, and flag those held out of training."""
    docs = _read_texts(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity.train(docs, Corpus(spark, data_dir).labels())
    )
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = Corpus(spark, data_dir).documents()
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    mix_plan = mixing.plan_mix(doc_sizes, mixing.assign_round_robin_weights(doc_sizes))
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document. ``has_repeat`` flags both the source and the duplicate."""
    docs = _read_texts(spark, data_dir)
    repeated_passages = passages.find_repeated_passages(docs)
    matched_ids = repeated_passages.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    )
    repeat_counts = matched_ids.groupBy("doc_id").agg(F.count("*").alias("n_repeats"))
    cleaned = passages.remove_passages(
        docs.join(repeat_counts, "doc_id", "left"), repeated_passages
    ).fillna(0, "n_repeats")
    has_repeat = (F.col("n_repeats") > 0).alias("has_repeat")
    return cleaned.select(
        "doc_id", has_repeat, "n_repeats", "removed_bytes", "source_ids", "text"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a temporary folder, read them back, and return each page's record metadata."""
    root = create_scratch_folder(spark, "archive").path
    packages = web_archives.write_packages(
        Corpus(spark, data_dir).pages(), root, datetime.now(UTC)
    )
    records = web_archives.resolve_revisits(
        web_archives.read_packages(packages, root, with_payload=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and minimum edit distance to any of them.

    Rows with the same id, including null, get the same result, in which each item is counted once.
    """
    docs = _read_texts(spark, data_dir)
    matches = decontamination.find_contamination(
        docs, Corpus(spark, data_dir).benchmark()
    )
    contamination = matches.groupBy(F.col("doc_id").alias("holder")).agg(
        F.lit(True).alias("contaminated"),
        F.size(F.collect_set(F.struct("item_id"))).cast("bigint").alias("n_items"),
        F.array_join(
            F.sort_array(F.collect_set("item_id")).cast("array<string>"), ","
        ).alias("items"),
        F.min("distance").alias("min_distance"),
    )
    defaults = {"contaminated": False, "n_items": 0, "items": ""}
    join_condition = F.col("doc_id").eqNullSafe(F.col("holder"))
    return (
        docs.select("doc_id")
        .join(contamination, join_condition, "left")
        .drop("holder")
        .fillna(defaults)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, their most restrictive category, and the best Dice score."""
    scanned = licences.scan_licences(_read_texts(spark, data_dir))
    return scanned.select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct("licences.licence")), ",").alias(
            "licence_ids"
        ),
        "licence_category",
        F.array_max("licences.dice").alias("best_dice"),
        F.to_json("licences").alias("matches"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).documents().select("doc_id", "text")
