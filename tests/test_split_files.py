"""Parsing a large CSV or ZIP file in parallel must return the same rows as a sequential read."""

import csv
import gzip
import io
import random
import zipfile
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gravamen.errors import MissingColumnsError
from gravamen.plans.load import RawComplaints, load_feature_file
from gravamen.schemas import COMPLAINT_FIELDS, FEATURE_FIELDS, NARRATIVE
from gravamen.sources import csv_splits, landed, unzip
from gravamen.sources.archives import BulkExport, list_archives
from gravamen.sources.csv_files import scan_csv
from gravamen.sources.csv_stream import parse_chunks, split_header
from gravamen.sources.snapshots import list_snapshot_files, snapshot_records
from gravamen.storage.table import Table
from tests.support import (
    EXPORT_HEADERS,
    complaint,
    csv_text,
    feature,
    collect_sorted,
    make_zip_bytes,
)

# Synthetic test data, much of it intentionally malformed CSV.
CSV_EDGE_CASE_TOKENS = [
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    "a",
    "é",
    "\ufeff",
    '",',
    ',"',
    "x,y,z\n",
]
NARRATIVES = [
    'said "no"\r\nand\rleft',
    'a,b\n"1","2"\n\n"3","4"\n',
    "plain",
    "line\n" * 90,
]


def parse_csv_reference(text):
    """Parse CSV text character by character and return the first three fields of each record."""
    records, cells, state, pos = [], None, "start", 0
    while pos < len(text):
        char, pos = text[pos], pos + 1
        if state != "quoted" and (char == "\n" or text[pos - 1 : pos + 1] == "\r\n"):
            cells, state = None, "start"
            continue
        if cells is None:
            records.append(cells := [""])
        if char == '"' and state != "plain":
            cells[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif char == "," and state != "quoted":
            cells.append("")
            state = "start"
        else:
            cells[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    return [tuple([*cells, None, None][:3]) for cells in records]


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Return a session that divides files of a few kilobytes into many input splits and chunks."""
    monkeypatch.setattr(landed, "CHUNK_BYTES", 150)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "12")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    return session


def told(count):
    return [complaint(str(i), **{NARRATIVE: NARRATIVES[i % 4]}) for i in range(count)]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(CSV_EDGE_CASE_TOKENS), max_size=50),
    st.sets(st.integers(0, 12)),
)
def test_parsing_is_independent_of_chunk_boundaries(tokens, boundaries):
    text = "\na,b,c\r\n" + "".join(tokens)
    lines = io.BytesIO(text.encode()).readlines()
    chunks = [
        b"".join(lines[start:end])
        for start, end in pairwise([0, *sorted(boundaries), None])
    ]
    header, body = split_header(chunks)
    actual = [
        row for batch in parse_chunks(body, header, "abc") for row in batch.to_pylist()
    ]
    expected = [
        (record_no, *cells) for record_no, cells in enumerate(parse_csv_reference(text))
    ]
    assert [tuple(row.values()) for row in actual] == expected[1:]


def test_split_files_match_sequential_records_and_numbering(small_splits, tmp_path):
    rng, valid_csv = random.Random(0), io.StringIO()
    csv.writer(valid_csv).writerows((i, rng.choice(NARRATIVES), "z") for i in range(60))
    file_contents = {
        "regular.csv": "\ufeffa,b,c\r\n" + valid_csv.getvalue(),
        "noise.csv": "a,b,c\n"
        + "".join(rng.choices(CSV_EDGE_CASE_TOKENS, k=5_000))
        + "\n",
        "no quotes.csv": "\n" * 400 + "a,b,c\n" + "1,2,3\n" * 1_000 + "4,5",
        "one long cell.csv": 'a,b,c\n1,"' + "1,2,3\n" * 2_000 + '",3\n4,5,6\n',
        "long header.csv": 'a,b,c,"' + "x\n" * 3_000 + '"\n1,2,3,4\n',
        "small.csv": "a,b,c\n1,2,3\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    actual_df = snapshot_records(
        list_snapshot_files(small_splits, tmp_path), ["a", "b", "c"]
    )
    assert collect_sorted(actual_df.drop("file_id")) == [
        (name, record_no, *(cell or None for cell in cells))
        for name, text in sorted(file_contents.items())
        for record_no, cells in enumerate(parse_csv_reference(text)[1:], 1)
    ]


def test_large_feature_file_without_extension_is_parsed_once_in_parallel(
    small_splits, tmp_path, monkeypatch
):
    rows = [feature(str(i), topic_keywords=NARRATIVES[i % 4]) for i in range(200)]
    path = tmp_path / "features"
    table = Table(small_splits, tmp_path / "table")
    path.write_bytes(csv_text(rows, dict(zip(FEATURE_FIELDS, FEATURE_FIELDS))).encode())
    parse = csv_splits.parse_pieces
    parsed_count = small_splits.sparkContext.accumulator(0)
    task_counts = []

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def spy_on_parse(splits_df, fields):
        task_counts.append(splits_df.select(F.spark_partition_id()).distinct().count())
        return (parsed_df := parse(splits_df, fields)).mapInArrow(
            count_rows, parsed_df.schema
        )

    monkeypatch.setattr(csv_splits, "parse_pieces", spy_on_parse)
    assert load_feature_file(path, table).rows_loaded == parsed_count.value == 200
    assert task_counts[0] >= 4
    stored_rows = collect_sorted(table.read(), "complaint_id", "topic_keywords")
    assert stored_rows == sorted(
        (row["complaint_id"], row["topic_keywords"]) for row in rows
    )


def test_load_reads_each_file_once_and_rejects_missing_columns(
    small_splits, tmp_path, monkeypatch
):
    (input_dir := tmp_path / "in").mkdir()
    incomplete_headers = dict(zip(COMPLAINT_FIELDS[1:], COMPLAINT_FIELDS[1:]))
    for i, text in enumerate(
        [csv_text(told(60)), csv_text(told(60), incomplete_headers)]
    ):
        (input_dir / f"complaints_raw_{i}.csv").write_bytes(text.encode())
    unread_files = sorted(input_dir.iterdir())
    original_scratch_table = csv_splits.scratch_table

    def materialize_and_corrupt_source(df, purpose, **options):
        materialized_df = original_scratch_table(df, purpose, **options)
        if purpose == "csv-content":
            unread_files.pop(0).write_text("spoiled")
        return materialized_df

    monkeypatch.setattr(csv_splits, "scratch_table", materialize_and_corrupt_source)
    raw_complaints = RawComplaints(small_splits, tmp_path / "raw")
    results = raw_complaints.load_all(list_snapshot_files(small_splits, input_dir))
    assert [
        (result.status, result.record_count, result.missing_columns)
        for result in results
    ] == [
        ("loaded", 60, None),
        ("missing_columns", 60, COMPLAINT_FIELDS[0]),
    ]
    expected = sorted((row["complaint_id"], row[NARRATIVE]) for row in told(60))
    assert collect_sorted(raw_complaints.read(), "complaint_id", NARRATIVE) == expected


def test_scan_validates_every_header_and_replaces_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"a,b\n" + b"1,\xff\n" * 30_000))
    assert collect_sorted(scan_csv(spark, tmp_path, ["b"]).groupBy("b").count()) == [
        ("\ufffd", 30_000)
    ]
    (tmp_path / "z.csv").write_text("a\n1\n")
    with pytest.raises(MissingColumnsError, match="columns b"):
        scan_csv(spark, tmp_path, ["a", "b"])


@pytest.mark.parametrize("in_memory_bytes", [2**30, 1], ids=["held", "streamed"])
def test_split_and_unsplit_archives_return_same_rows_and_statuses(
    spark, tmp_path, monkeypatch, in_memory_bytes
):
    monkeypatch.setattr(unzip, "IN_MEMORY_BYTES", in_memory_bytes)
    text = "\ufeff" + csv_text(told(200), EXPORT_HEADERS) + "\nshort"
    with zipfile.ZipFile(uncompressed_zip := io.BytesIO(), "w") as archive:
        archive.writestr("a.csv", text)
    contents = [
        make_zip_bytes({"notes.txt": "first", "a.CSV": text}),
        make_zip_bytes({"a.csv": text.encode() + b"\xff"}),
        uncompressed_zip.getvalue().replace(b"short", b"shirt"),
        make_zip_bytes({"a.csv": text.replace("Tags", "Togs")}),
        make_zip_bytes({"a.csv": text.replace("Tags", "Togs").encode() + b"\xff"}),
        make_zip_bytes({"a.txt": text}),
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.zip").write_bytes(content)
    archives = list_archives(spark, tmp_path)
    split, unsplit = (
        BulkExport.of(archives, piece_bytes=size).stored() for size in (300, 2**20)
    )
    assert (
        collect_sorted(split.verdicts())
        == collect_sorted(unsplit.verdicts())
        == [
            (1, "ok", "a.CSV", None, 201),
            (2, "unreadable", None, None, 0),
            (3, "unreadable", None, None, 0),
            (4, "missing_columns", "a.csv", "tags", 0),
            (5, "unreadable", None, None, 0),
            (6, "no_csv", None, None, 0),
        ]
    )
    assert collect_sorted(split.records()) == collect_sorted(unsplit.records())
    assert collect_sorted(split.records(), "record_no", NARRATIVE)[:4] == list(
        enumerate(NARRATIVES, 1)
    )


def test_large_archive_is_parsed_in_parallel(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        complaint(i, **{NARRATIVE: rng.randbytes(4_000).hex() + "\n"})
        for i in range(4_000)
    ]
    with zipfile.ZipFile(tmp_path / "export.zip", "w") as archive:
        archive.writestr("a.csv", csv_text(rows, EXPORT_HEADERS))
    actual_df = BulkExport.of(list_archives(spark, tmp_path)).records()
    # Each parsing task writes its own file, so the file count reflects the task count.
    assert actual_df.select(F.input_file_name()).distinct().count() > 2
    assert actual_df.filter("record_no = complaint_id + 1").count() == len(rows)
