"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns. Each result is materialized as Parquet in the
shared directory and read back, so losing an executor only recomputes part of one stage. Empty
input produces empty output.

    spark-submit corpus_pipeline.py --data tables/ --output out/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trialmill.llm.language import filter_by_language, train_language_model
from trialmill.llm.mixing import assign_cyclic_weights, mix_sources
from trialmill.llm.near_duplicates import drop_near_duplicates
from trialmill.llm.packing import pack_sequences
from trialmill.llm.pii import redact_personal_data, train_detector
from trialmill.llm.pii_examples import generate_synthetic_examples
from trialmill.llm.queries import (
    EOD_TOKEN_ID,
    MIX_PARAMS,
    PAD_TOKEN_ID,
    SOURCE_WEIGHTS,
    read_table,
)
from trialmill.llm.texts import word_count
from trialmill.session import build_session
from trialmill.sources import files
from trialmill.sources.exchange import write_table
from trialmill.sources.scratch import materialize_steps


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` column and keep confidently classified documents.

    Texts that are null, contain no letters or are ambiguous are dropped. A null `lang` alone does
    not drop a document, but if every `lang` is null there are no labels and the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate group, plus all documents with no words."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars` if present. No rows are dropped; null text stays null."""
    redacted_df = redact_personal_data(
        docs, train_detector(generate_synthetic_examples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 0-2 copies of each document so each source, including null, gets its target share."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        word_count("text"),
        **MIX_PARAMS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents without truncation. Null text yields only the EOD token."""
    return pack_sequences(docs, EOD_TOKEN_ID, PAD_TOKEN_ID)


STAGES = [
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = stages[-1]
        # Build each stage's input inside its own `materialize_steps` call, so that the input is
        # released once the stage's output is materialized.
        return materialize_steps(
            spark, name, lambda: stage(spark, run_stages(stages[:-1]), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    """Run the pipeline and write the result to the `sequences` output subdirectory."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="the folder to write below")
    args = parser.parse_args()
    sequences_df = run(build_session("corpus pipeline"), args.data)
    write_table(sequences_df, files.join(args.output, "sequences"))


if __name__ == "__main__":
    main()
