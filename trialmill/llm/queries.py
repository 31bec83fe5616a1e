"""Named queries that apply the corpus operators to the full tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from trialmill.llm.language import identify_language, train_language_model
from trialmill.llm.mixing import assign_cyclic_weights, plan_mix
from trialmill.llm.near_duplicates import find_near_duplicate_groups
from trialmill.llm.neighbours import nearest_neighbours
from trialmill.llm.packing import chunk_documents, pack_chunks
from trialmill.llm.passages import remove_repeated_passages
from trialmill.llm.pii import find_personal_data, train_detector
from trialmill.llm.pii_candidates import RULE_BASED_KINDS
from trialmill.llm.pii_examples import generate_synthetic_examples
from trialmill.llm.quality import score_quality, train_quality_model
from trialmill.llm.texts import word_count
from trialmill.llm.top_products import top_products
from trialmill.sources import files
from trialmill.sources.scratch import materialize

# Defaults: round-robin source weights, mix size and repetition cap, and special token ids.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PARAMS = {"total_share": 1.5, "max_copies": 2}
EOD_TOKEN_ID = 1
PAD_TOKEN_ID = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a data folder."""
    path = files.join(str(folder), f"{name}.parquet")
    files.require(spark, path, f"table {name}")
    return spark.read.parquet(path)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the 20 nearest neighbours of every twentieth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_personal_data(
        docs, train_detector(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ],
        sha2(serialize_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token id checksum."""
    chunks = chunk_documents(read_table(spark, folder, "documents"), EOD_TOKEN_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quantised_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise embeddings to steps of 1 / 1024 and find the exact top 10 for every hundredth."""

    def quantise(x: Column) -> Column:
        scaled = x.cast("double") * 1024
        return when(F.abs(x) < float("inf"), floor(scaled))

    embeddings = read_table(spark, folder, "embeddings")
    embeddings = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return top_products(embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document under the default mix."""
    docs = read_table(spark, folder, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    mix_plan = plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), col("size"), **MIX_PARAMS
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    flagged_docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return score_quality(flagged_docs, model).drop("text")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
