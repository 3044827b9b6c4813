"""Filter, deduplicate, redact and pack raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. All stages except the last preserve the input columns. See each
operator's module for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from frostlane.llm.corpus import read_table, releasing_shuffles
from frostlane.llm.credentials import redact_secrets
from frostlane.llm.decontamination import decontaminate
from frostlane.llm.near_duplicates import drop_near_duplicates
from frostlane.llm.packing import pack_documents, build_training_sequences
from frostlane.llm.quality import filter_by_policy
from frostlane.session import build_session, configure
from frostlane.sources.scratch import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest ID in each cluster."""
    configure(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's `benchmark` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` without dropping any documents."""
    configure(spark)
    return redact_secrets(docs, length_column="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build a Parquet table of training sequences from a corpus directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--local-cores", type=int, help="run here instead of on a cluster"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline", args.local_cores)
    build_training_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
