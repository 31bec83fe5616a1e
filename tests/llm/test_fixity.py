"""Tests for WARC I/O and fixity audits. All pages and corruption are synthetic."""

import gzip
import shutil
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import random_words, with_conflicting_columns
from tests.support import assert_same_rows
from trialmill.llm import fixity
from trialmill.llm.warc import (
    read_archives,
    build_response_record,
    split_records,
    write_archives,
)

DATE = "2026-01-01T00:00:00Z"
FINDING_COLUMNS = ["replica", "file", "offset", "length", "finding"]


def make_warc_records(count, n_words=30):
    rng = Random(count)
    pages = [" ".join(random_words(rng, n_words)) for _ in range(count)]
    return [
        build_response_record(f"http://example.org/{n}", page, DATE)
        for n, page in enumerate(pages)
    ]


def create_archives_df(spark, rows):
    return spark.createDataFrame(rows, "file string, content binary")


@pytest.mark.parametrize("compress", [True, False])
def test_written_archives_match_input_pages(spark, tmp_path, compress):
    nested_record = make_warc_records(1)[0].decode()
    pages = [
        (1, "http://example.org/é\r\nX: y", f"𝔸\0\r\n\r\n{nested_record}"),
        (None, None, None),
    ]
    pages += [(2, "http://example.org/", "")] * 2 + [
        (3, "http://example.org/3", "x" * (17 << 20))
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, ["page_id", "url", "html"]), "record"
    )
    write_archives(
        pages_df.coalesce(1), str(tmp_path / "out"), DATE, compress, records_per_file=3
    )

    contents = [path.read_bytes() for path in sorted((tmp_path / "out").glob("part-*"))]
    expected = [
        build_response_record(url, html, DATE, str(page_id))
        for page_id, url, html in pages
    ]
    assert len(contents) == 2
    assert b"".join(map(gzip.decompress if compress else bytes, contents)) == b"".join(
        expected
    )
    fields = [
        extent.fields for content in contents for extent in split_records(content)
    ]
    assert None not in fields and sum(map(bool, fields)) == len(pages)
    assert fields[0][b"warc-target-uri"] == b"http://example.org/%C3%A9%0D%0AX:%20y"


@pytest.mark.parametrize("encode", [gzip.compress, bytes])
def test_corrupt_record_does_not_affect_adjacent_records(encode):
    records = list(map(encode, make_warc_records(3)))
    first_len, second_len, _ = map(len, records)
    for offset in range(first_len, first_len + second_len):
        content = bytearray(b"".join(records))
        content[offset] ^= 0x04
        before, corrupt, after = split_records(bytes(content))
        assert (
            (corrupt.offset, corrupt.length) == (first_len, second_len)
            and before.fields
            and after.fields
        )


def test_audit_locates_each_mismatch_type(spark):
    a, b, c = make_warc_records(3)
    corrupted = b[:-10] + b"?" + b[-9:]
    redated = b.replace(b"2026", b"2027")
    primary = dict.fromkeys(["same", "flipped", "redated", "shifted", "cut"], a + b + c)
    replica = {
        "same": a + b + c,
        "flipped": a + corrupted + c,
        "redated": a + redated + c,
    }
    replica |= {"shifted": a + b + b"junk" + c, "cut": a + b + c[:-1], "stray": a}
    offset_b, offset_c = len(a), len(a + b)
    findings_df = fixity.audit_replicas(
        *(create_archives_df(spark, files.items()) for files in (primary, replica))
    )
    expected = [
        ("primary", "flipped", offset_b, len(b), "only_here"),
        ("replica", "flipped", offset_b, len(b), "damaged"),
        ("primary", "redated", offset_b, len(b), "altered"),
        ("replica", "redated", offset_b, len(b), "altered"),
        ("primary", "shifted", offset_c, len(c), "moved"),
        ("replica", "shifted", offset_c, 4, "damaged"),
        ("replica", "shifted", offset_c + 4, len(c), "moved"),
        ("primary", "cut", offset_c, len(c), "only_here"),
        ("replica", "cut", offset_c, len(c) - 1, "damaged"),
        ("replica", "stray", 0, len(a), "only_here"),
    ]
    assert_same_rows(findings_df.select(*FINDING_COLUMNS).collect(), expected)


def test_copies_share_root_digest_and_only_mismatched_subtree_is_traversed(
    spark, tmp_path
):
    records = make_warc_records(300, n_words=1_000)
    (tmp_path / "a b" / "day=1").mkdir(parents=True)
    for name in ("one.warc", "day=1/two.warc"):
        (tmp_path / "a b" / name).write_bytes(b"".join(records))
    shutil.copytree(tmp_path / "a b", tmp_path / "far" / "copy")

    def build_merkle_tree(folder, name):
        return fixity.build_tree(
            read_archives(spark, str(tmp_path / folder)), str(tmp_path / name)
        )

    ingest_tree = build_merkle_tree("a b", "ingest")
    assert fixity.root_digest(ingest_tree) == fixity.root_digest(
        build_merkle_tree("far/copy", "first")
    )

    records[200] = records[200][:-20] + b"?" + records[200][-19:]
    (tmp_path / "far" / "copy" / "day=1" / "two.warc").write_bytes(b"".join(records))
    # Records under a matching node are never compared, so incorrect digests there are not reported.
    is_pruned = (col("level") == fixity.RECORD_LEVEL) & (col("offset") < 1_000_000)
    digest = when(is_pruned, lit(b"false")).otherwise(col("digest"))
    replica_tree = build_merkle_tree("far/copy", "second").withColumn("digest", digest)
    location = (
        "day=1/two.warc",
        [0, *accumulate(map(len, records))][200],
        len(records[200]),
    )
    assert_same_rows(
        fixity.compare_trees(ingest_tree, replica_tree)
        .select(*FINDING_COLUMNS, "url")
        .collect(),
        [
            ("primary", *location, "only_here", "http://example.org/200"),
            ("replica", *location, "damaged", None),
        ],
    )


def test_handles_edge_case_rows(spark):
    (record,) = make_warc_records(1)
    primary = [
        ("twice", record),
        ("twice", record),
        (None, record),
        ("null", None),
        ("lost", b""),
    ]
    replica = [("twice", record), ("", record), ("null", b"")]
    primary = with_conflicting_columns(
        create_archives_df(spark, primary), "replica", "level", "digest"
    )
    findings_df = fixity.audit_replicas(primary, create_archives_df(spark, replica))
    assert_same_rows(
        findings_df.select(*FINDING_COLUMNS).collect(),
        [("primary", "lost", 0, 0, "only_here")],
    )


def test_empty_input_returns_no_findings(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages_df, str(tmp_path / "out"), DATE)
    empty_df = read_archives(spark, str(tmp_path / "out"))
    assert fixity.audit_replicas(empty_df, empty_df).isEmpty()
