"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages
except the last preserve the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchlytics.llm.contamination import drop_contaminated
from matchlytics.llm.language import drop_unidentified, train_language_identifier
from matchlytics.llm.near_duplicates import drop_near_duplicates
from matchlytics.llm.packing import pack_documents
from matchlytics.llm.queries import read_table
from matchlytics.llm.repeated_lines import remove_repeated_runs
from matchlytics.scratch import Scratch, scratch_scope
from matchlytics.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it cannot identify."""
    return drop_unidentified(docs, train_language_identifier(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop any documents left empty."""
    return remove_repeated_runs(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share at least 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, including lightly reworded ones."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, saving intermediate results to the shared scratch directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            with scratch_scope(spark):
                docs = scratch.save(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)
