"""Tests for file I/O and stored tables. The malformed text and corrupt files are synthetic."""

import csv
import gzip
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import (
    assert_same_rows,
    collect_as_dict,
    column,
    make_nested_study,
    get_physical_plan,
    raw_row,
    create_trials_df,
)
from trialmill.errors import (
    ConcurrentWriteError,
    InvalidInputError,
    MissingInputError,
    OutputConflictError,
    TrialmillError,
)
from trialmill.plans.studies import study_listing
from trialmill.schemas import RAW_TRIALS
from trialmill.sources import files, page_files, scratch
from trialmill.sources.exchange import read_table, write_table
from trialmill.sources.extracts import read_extracts
from trialmill.sources.stored import KeyedTable, StoredTable
from trialmill.sources.trials_table import TrialsTable

HEADER = ",".join(RAW_TRIALS)
TWO_COLUMN_SCHEMA = {"a": "STRING", "b": "STRING"}


def test_csv_round_trips_arbitrary_text_and_is_readable_by_stdlib(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('a,"\\\r\n #\t\0é𝔸', k=rng.randrange(6)))
        for _ in range(2000)
    ]
    rows = [*zip(texts, texts[1:]), (None, None), ("", None), ("x" * 200_000, "null")]
    write_table(
        spark.createDataFrame(rows, list(TWO_COLUMN_SCHEMA)), str(tmp_path), "csv"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), TWO_COLUMN_SCHEMA, "csv").collect(), rows
    )

    csv.field_size_limit(300_000)
    records = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (record["a"], record["b"]) for record in csv.DictReader(csv_file)
            ]
    assert_same_rows(records, [(a or "", b or "") for a, b in rows])


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_read_table_reports_missing_input_and_missing_columns(
    spark, tmp_path, file_format
):
    with pytest.raises(MissingInputError, match="not found at .*absent"):
        read_table(spark, str(tmp_path / "absent"), TWO_COLUMN_SCHEMA, file_format)
    with pytest.raises(MissingInputError, match="no .* files"):
        read_table(spark, str(tmp_path), TWO_COLUMN_SCHEMA, file_format)
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="has not finished"):
        read_table(spark, str(tmp_path), TWO_COLUMN_SCHEMA, file_format)
    write_table(spark.range(1).selectExpr("'x' AS a"), str(tmp_path), file_format)
    with pytest.raises(InvalidInputError, match="lacks the columns: b"):
        read_table(spark, str(tmp_path), TWO_COLUMN_SCHEMA, file_format)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OutputConflictError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_register_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    table = TrialsTable(spark, str(tmp_path))
    table.load(create_trials_df(spark, [raw_row()]))
    with pytest.raises(OutputConflictError):
        table.register("precious")
    assert spark.table("precious").count() == 3


def test_read_extracts_validates_each_file_and_record(spark, tmp_path):
    contents = {
        "raw_1.csv": f'\n{HEADER}\r\nA,"x\r\n""y"""\r\n\r\nB{"," * 13}\nC{"," * 12} z ',
        "raw_2.csv": f"id,title\n{HEADER}\nD,x\n",
        "raw_3.csv": "\n",
        "file_id=4/part-77.txt": f"{HEADER}\nE\n",
        "raw_5.csv": HEADER,
        "raw_6.csv": f'{HEADER}\nF{"," * 12}"x\r"\nG{"," * 12}"y\r"\r\nH{"," * 12}z\r\n',
        "raw_7.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    valid_df, rejected_df = read_extracts(spark, str(tmp_path))
    assert_same_rows(
        valid_df.select(
            "file_id", "nct_id", "brief_title", "lead_sponsor_class"
        ).collect(),
        [(1, "A", 'x\r\n"y"', None), (1, "C", None, " z "), (4, "E", None, None)]
        + [(6, "F", None, "x\r"), (6, "G", None, "y\r"), (6, "H", None, "z")],
    )
    expected_reasons = {
        1: "too_many_fields",
        2: "wrong_header",
        3: "empty_file",
        7: "empty_file",
    }
    assert (
        collect_as_dict(rejected_df, "file_id", "reason") == expected_reasons
        and rejected_df.count() == 4
    )
    assert collect_as_dict(rejected_df, "file_id", "record")[1] == "B" + "," * 13


def test_reads_multiline_page_files(spark, tmp_path):
    page_path = tmp_path / "area=oncology" / "pull_id=7" / "page_no=2" / "page.json"
    page_path.parent.mkdir(parents=True)
    body = json.dumps(
        {"studies": [{}, make_nested_study("A", "é")], "total": 2}, indent=2
    )
    page_path.write_text(body)
    listing_df = study_listing(page_files.read_page_files(spark, str(tmp_path)))
    assert [row[:6] for row in listing_df.collect()] == [
        (7, "oncology", 2, 1, None, None),
        (7, "oncology", 2, 2, "A", "é"),
    ]


def test_writes_each_page_verbatim_to_one_file_partitioned_by_area(spark, tmp_path):
    body = json.dumps(
        {"studies": [make_nested_study("A", "é")]}, indent=2, ensure_ascii=False
    )
    pages = [("oncology", pull_id, 1, body) for pull_id in range(3)]
    pages_df = spark.createDataFrame(pages, ["area", "pull_id", "page_no", "body"])
    page_files.write_page_files(pages_df, str(tmp_path))
    area_dir, *written_files = sorted(tmp_path.rglob("*"))
    assert written_files == [
        area_dir / f"pull_id={pull_id},page_no=1.json" for pull_id in range(3)
    ]
    assert {file.read_bytes() for file in written_files} == {body.encode()}

    gzip_path = area_dir / "pull_id=3" / "page_no=1" / "page.json.gz"
    gzip_path.parent.mkdir(parents=True)
    gzip_path.write_bytes(gzip.compress(body.encode()))
    listing_df = study_listing(page_files.read_page_files(spark, str(tmp_path)))
    assert collect_as_dict(listing_df, "pull_id", "brief_title") == dict.fromkeys(
        range(4), "é"
    )
    written_files[1].write_bytes(b"")
    with pytest.raises(InvalidInputError, match="pull_id=1,page_no=1.json"):
        page_files.read_page_files(spark, str(tmp_path))


def test_page_files_preserve_arbitrary_area_names(spark, tmp_path):
    pages = [("HER2+ 5%/é", -7, 1, "{}"), ("2020", 1, 2, "{}")]
    columns = ["area", "pull_id", "page_no", "body"]
    page_files.write_page_files(spark.createDataFrame(pages, columns), str(tmp_path))
    result_df = page_files.read_page_files(spark, str(tmp_path)).select(*columns[:3])
    assert_same_rows(result_df.collect(), [page[:3] for page in pages])


@pytest.mark.parametrize(
    "body",
    [b"", b" \n", b"[]", b"{}{}", b"{} junk", b'{"studies": [{}', b'{"a": "\xff"}'],
)
def test_corrupt_page_error_includes_path(spark, tmp_path, body):
    for page_no, content in enumerate([b"{}", body]):
        partition_dir = (
            tmp_path / "area=rare disease" / "pull_id=7" / f"page_no={page_no}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "page.json").write_bytes(content)
    with pytest.raises(InvalidInputError, match="page_no=1/page.json"):
        page_files.read_page_files(spark, str(tmp_path))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_dirs(
    spark, settings, tmp_path
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    unscoped_dir = Path(scratch.create_scratch_folder(spark, "kept"))
    with scratch.scratch_scope():
        assert scratch.materialize(spark.range(3), "freed").count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [unscoped_dir]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TrialmillError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(3), batch=1)
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(9).filter(
            assert_true(col("id") < 8, "made-up failure").isNull()
        )
        StoredTable(spark, str(tmp_path)).replace(failing_df, batch=2)
    table = StoredTable(spark, str(tmp_path))
    assert (table.read().count(), table.notes) == (3, {"batch": 1})


def test_table_instance_deletes_only_its_own_superseded_dirs(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = StoredTable(spark, str(tmp_path))
    table.commits_of_grace = 1
    for n_rows in (2, 3, 4):
        previous_df = table.read()
        table.replace(spark.range(n_rows))
    assert (previous_df.count(), table.read().count()) == (3, 4)
    assert (
        len(table.unused_folders()) == 2
        and str(previous_run_dir) in table.unused_folders()
    )


def test_write_conflict_raises_and_preserves_concurrent_commit(spark, tmp_path):
    class ConflictingTable(StoredTable):
        def _writer(self, df):
            StoredTable(spark, self.location).append(spark.range(10))
            return df.write

    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        ConflictingTable(spark, str(tmp_path)).append(spark.range(100))
    assert StoredTable(spark, str(tmp_path)).read().count() == 11


def test_catalog_name_tracks_table_until_reassigned(spark, tmp_path):
    table, other_table = (
        TrialsTable(spark, str(tmp_path / name)) for name in ("it's", "other")
    )
    table.commits_of_grace = 0
    table.load(create_trials_df(spark, [raw_row("A")]), "followed")
    table.load(create_trials_df(spark, [raw_row("B", area="NA")]))
    assert (
        column(spark.table("followed"), "nct_id") == ["B"]
        and not table.unused_folders()
    )
    other_table.load(create_trials_df(spark, [raw_row("C")]), "followed")
    table.add(create_trials_df(spark, [raw_row("D")]))
    assert column(spark.table("followed"), "nct_id") == ["C"]


@pytest.mark.parametrize("max_change_share", [0, 1000])
def test_change_set_merging_and_compaction_preserve_upserts(
    spark, tmp_path, max_change_share
):
    def create_versions_df(*rows):
        return spark.createDataFrame(rows, "key STRING, n INT")

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.max_change_sets, table.max_change_share = 2, max_change_share
    table.replace(create_versions_df(("a", None), ("b", 5), ("c", None), (None, 1)))
    for batch in [
        [("a", 3), ("a", 1)],
        [("b", 4), (None, 2)],
        [("a", 7)],
        [("a", 2), ("d", 0)],
    ]:
        table.merge_latest(create_versions_df(*batch), ["n"])
    assert_same_rows(
        table.read().collect(), [("a", 7), ("b", 5), ("c", None), ("d", 0), (None, 2)]
    )


def test_find_pushes_down_filter_and_slice_prunes_partitions(spark, tmp_path):
    rows = [raw_row("A"), raw_row("B", phase="PHASE1"), raw_row("C", area="cardiology")]
    table = TrialsTable(spark, str(tmp_path))
    table.load(create_trials_df(spark, rows))
    assert collect_as_dict(table.find("B", "Z"), "nct_id", "phase_clean") == {
        "B": "Phase 1"
    }
    assert "In(nct_id, [B,Z])" in get_physical_plan(table.find("B", "Z"))

    for part_file in tmp_path.rglob("*.parquet"):
        if "=oncology/phase_clean=Phase 2" not in str(part_file):
            part_file.write_text("made-up damage")
    assert column(table.slice("oncology", "Phase 2"), "nct_id") == ["A"]
    assert table.slice("oncology", "Phase 9").isEmpty()


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    for name in ("draft", "final"):
        files.write_text(spark, str(tmp_path / name), f"{name} é")
    with pytest.raises(OSError):
        files.rename(spark, str(tmp_path / "draft"), str(tmp_path / "final"))
    assert files.read_text(spark, str(tmp_path / "final")) == "final é"
