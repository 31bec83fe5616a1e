"""Test the corpus pipeline end to end. The documents and the email address are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from trialmill.llm.tokens import read_tokenizer


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(1)

    def generate_text(alphabet, n_words=80):
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(n_words))

    alphabets = ["abcde", "vwxyz"]
    rows = [
        (n, generate_text(alphabets[n % 2]), f"l{n % 2}", f"s{n % 3}")
        for n in range(60)
    ]
    rows += [
        (60, None, "l0", "s0"),
        (61, "", None, None),
        (62, "12 34", "l1", "s0"),
        rows[0],
    ]
    rows += [
        (63, rows[3][1].upper(), None, "s0"),
        (64, rows[3][1] + " vwxyz", "l1", "s1"),
    ]
    rows += [(65, generate_text("abcde") + " ann@example.org", None, "s0")]
    rows += [(None, generate_text("vwxyz", 30_000), None, None)]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    path = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(docs_df, "score", "size", "copy").write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def stages(spark, folder):
    """Return the input and each stage's output, written to Parquet and read back."""
    results = {"input": (docs_df := spark.read.parquet(f"{folder}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{folder}/{name}")
    return results


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_schema(stages):
    for name in list(stages)[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
        assert_conflicting_columns_preserved(stages[name].collect())


def test_drops_only_unknown_language_documents_and_duplicates(stages):
    assert ids(stages["input"]) - ids(stages["language_id"]) == {60: 1, 61: 1, 62: 1}
    assert ids(stages["language_id"]) - ids(stages["near_dedup"]) == {
        0: 1,
        63: 1,
        64: 1,
    }


def test_redaction_changes_only_documents_with_pii(stages):
    (changed,) = stages["pii"].exceptAll(stages["near_dedup"]).collect()
    assert changed.text.endswith(" [EMAIL]") and changed.n_chars == len(changed.text)
    assert ids(stages["pii"]) == ids(stages["near_dedup"])


def test_packing_preserves_token_counts_of_all_sampled_copies(stages):
    copy_counts = ids(stages["mixing"])
    assert max(copy_counts.values()) == copy_counts[0] == 2
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected, actual = Counter(), Counter()
    for row in stages["mixing"].collect():
        expected[row.doc_id] += len(tokenizer.encode(row.text)) + 1
    for row in stages["packing"].collect():
        for doc_id, length in zip(row.doc_ids, row.lengths):
            actual[doc_id] += length
    assert actual == expected


def test_full_run_matches_stage_by_stage_output(spark, folder, stages):
    assert_same_rows(
        corpus_pipeline.run(spark, folder).collect(), stages["packing"].collect()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
