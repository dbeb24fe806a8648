"""From raw documents to a training mix: toxicity, near copies, benchmark leaks, personal data, source weights.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder containing the labels and the
benchmark. Every stage except the last returns the same columns as its input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm import decontamination, mixing, pii, simhash, toxicity
from coinstrata.llm.corpus import Corpus
from coinstrata.session import build_session
from coinstrata.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled subset. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, Corpus(spark, sf_dir).labels())
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, radius=3, shingle_words=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept, and those with null text are unchanged."""
    redacted_df = pii.redact(docs, pii.train_default_detector(spark))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with ``size`` and ``copy_no``. Texts with no words are excluded."""
    sized_df = docs.withColumn("size", mixing.word_count())
    mixed_df = mixing.expand_copies(
        mixing.plan_mix(sized_df, mixing.assign_round_robin_weights(docs))
    )
    return mixed_df.drop("source_size", "target", "rate", "copies")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the training mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
