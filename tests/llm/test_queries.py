"""Test the named corpus queries on sample tables, using reference SQL or held-out documents."""

import zlib

import duckdb
import pytest

from tests.support import assert_same_rows
from trialmill.llm import cli, queries, statements


@pytest.fixture(scope="module")
def database(sample_folder):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                table
            )
        yield connection


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.quantised_top_products, statements.QUANTISED_TOP_PRODUCTS_SQL),
        (queries.source_mix, statements.SOURCE_TARGETS_SQL),
    ],
    ids=["near duplicates", "top products", "mix"],
)
def test_query_matches_reference_sql(spark, sample_folder, database, query, statement):
    expected = database.sql(statement)
    actual_df = query(spark, sample_folder).select(*expected.columns)
    assert_same_rows(actual_df.collect(), expected.fetchall())


def test_neighbour_recall_is_at_least_90_percent(spark, sample_folder, database):
    exact = {
        (row[0], row[2])
        for row in database.sql(statements.EXACT_NEIGHBOURS_SQL).fetchall()
    }
    approx_df = queries.embedding_neighbours(spark, sample_folder).select(
        "query_id", "vec_id"
    )
    assert approx_df.count() == len(exact) and len(
        exact & set(approx_df.collect())
    ) >= 0.9 * len(exact)


@pytest.mark.parametrize(
    "query, table, truth, guess, fold, folds",
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 2, 4),
        (queries.document_quality, "labels", "quality", "predicted", 1, 3),
    ],
)
def test_classifies_held_out_documents_accurately(
    spark, sample_folder, database, query, table, truth, guess, fold, folds
):
    actual = query(spark, sample_folder).toPandas()
    assert sorted(actual.doc_id) == sorted(database.table("documents").df().doc_id)
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in actual.doc_id
    ]
    held_out = actual[actual.held_out].merge(database.table(table).df())
    assert (held_out[guess] == held_out[truth]).mean() > 0.97 and actual.score.between(
        0, 1
    ).all()


def test_pii_counts_and_digests_are_consistent_with_spans(
    spark, sample_folder, database
):
    actual = queries.personal_data_spans(spark, sample_folder).toArrow()
    database.register("found", actual)
    assert database.sql(r"""
        SELECT count(*), sum(n_email) > 0, bool_and(
            n_email = len(regexp_extract_all(text, '[\w.%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'))
            AND base_sha256 = sha256(
                rtrim(regexp_extract(spans, '^((email|ip|card|phone):\d+:\d+,?)*'), ',')))
        FROM found JOIN documents USING (doc_id)
        """).fetchall() == [(len(actual), True, True)]


def test_cli_saves_result_or_reports_missing_input(
    spark, sample_folder, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path)]
    missing_path = str(tmp_path / "absent")
    assert (
        cli.main(["packed_pieces", "--data", sample_folder, *output_args], spark) == 0
    )
    assert "ids_crc32" in spark.read.parquet(str(tmp_path / "packed_pieces")).columns
    assert (
        cli.main(
            [
                "fixity_audit",
                "--primary",
                missing_path,
                "--replica",
                missing_path,
                *output_args,
            ],
            spark,
        )
        == 1
    )
    assert missing_path in capsys.readouterr().err
