"""Test that landed files are read consistently at any size and that none is silently skipped."""

import csv
import io
import os
import zipfile

import pyarrow as pa
import pytest

from gravamen.errors import GateFailed
from gravamen.plans.load import RawComplaints
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources import unzip
from gravamen.sources.archives import BulkExport, list_archives
from gravamen.sources.csv_files import scan_csv
from gravamen.sources.landed import list_files, read_splits
from gravamen.sources.search import (
    flatten_hits,
    list_search_responses,
    unreadable_responses,
)
from gravamen.sources.snapshots import list_snapshot_files, snapshot_records
from tests.support import (
    EXPORT_HEADERS,
    make_archive_row,
    complaint,
    csv_text,
    make_table_df,
    response,
    collect_sorted,
)

CODECS = [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]


@pytest.fixture
def small_splits(spark):
    """Return a session configured to divide even tiny files into many splits and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


def test_read_splits_preserves_file_bytes(small_splits, tmp_path):
    contents = {
        "ended [1].bin": b"\n\nline\r\n" * 500,
        "open 100%+.BIN": bytes(range(256)) * 20 + b"\r",
        "marked {a,b}.bin": b"\xef\xbb\xbfone\n",
        "only a break.bin": b"\n",
        "empty ü.bin": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = list_files(small_splits, tmp_path)
    assert {file.name: file.length for file in files} == {
        name: len(data) for name, data in contents.items()
    }

    def read_split(split, chunks):
        yield {"length": split.file_length, "content": b"".join(chunks)}

    schema = pa.schema(
        [("_file", pa.int64()), ("length", pa.int64()), ("content", pa.binary())]
    )
    actual_df = read_splits(
        small_splits, [file.uri for file in files], read_split, schema, divide=False
    )
    assert collect_sorted(actual_df, "length", "content") == sorted(
        (len(data), data.removeprefix(b"\xef\xbb\xbf").removesuffix(b"\n") + b"\n")
        for data in filter(None, contents.values())
    )


@pytest.mark.parametrize("in_memory_bytes", [2**20, 1], ids=["held", "streamed"])
def test_corrupt_archive_status_is_consistent_across_codecs_and_read_paths(
    spark, tmp_path, monkeypatch, in_memory_bytes
):
    # The archives and their corruption are synthetic test data.
    contents = [b""]
    for codec in CODECS:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", codec) as archive:
            archive.writestr(
                "a.csv", csv_text([complaint(n) for n in range(50)], EXPORT_HEADERS)
            )
        intact = buffer.getvalue()
        contents += [
            intact,
            intact[:60] + bytes(20) + intact[80:],
            intact[:-1],
            intact[40:],
        ]
    for archive_id, content in enumerate(contents, 1):
        (tmp_path / f"{archive_id:02d}.zip").write_bytes(content)
    monkeypatch.setattr(unzip, "IN_MEMORY_BYTES", in_memory_bytes)

    file_export = BulkExport.of(list_archives(spark, tmp_path))
    archives_df = make_table_df(
        spark,
        "bulk_archives",
        [make_archive_row(*args) for args in enumerate(contents, 1)],
    )
    audit_rows = collect_sorted(file_export.verdicts())
    assert audit_rows == collect_sorted(BulkExport.of(archives_df).verdicts())
    assert [row[1] for row in audit_rows] == ["unreadable"] + [
        "ok",
        *["unreadable"] * 3,
    ] * len(CODECS)
    with pytest.raises(GateFailed, match="'unreadable': 13"):
        file_export.check(strict=True)


def test_load_is_rejected_when_latest_snapshot_is_empty(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i, text in enumerate([csv_text([complaint("1")]), ""]):
        path = tmp_path / "in" / f"complaints_raw_{i}.csv"
        path.write_text(text)
        os.utime(path, (i + 10, i + 10))
    attempt = RawComplaints(spark, tmp_path / "raw").load_latest(
        list_snapshot_files(spark, path.parent)
    )
    assert (attempt.snapshot_name, attempt.status) == (path.name, "missing_columns")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_embedded_newlines_are_preserved_with_lf_and_crlf(
    small_splits, tmp_path, ending
):
    cells = ["x\r\ny", "lone\rreturn", "ends in\r", "\n", '"', "plain"]
    rows = [
        complaint(str(i), product=cell, sub_issue=cell) for i, cell in enumerate(cells)
    ]
    text = (
        "﻿"
        + csv_text(rows, lineterminator=ending, quoting=csv.QUOTE_ALL)
        + ending
        + "short"
    )
    (tmp_path / "a.csv").write_bytes(text.encode())
    expected = [(None, "short", None)] + [
        (str(i), cell, cell) for i, cell in enumerate(cells)
    ]
    for actual_df in (
        snapshot_records(list_snapshot_files(small_splits, tmp_path)),
        scan_csv(small_splits, tmp_path / "a.csv", COMPLAINT_FIELDS),
    ):
        assert (
            collect_sorted(actual_df, "complaint_id", "product", "sub_issue")
            == expected
        )


def test_response_must_be_one_complete_json_value(spark, tmp_path):
    body = response(0, "2026-01-01", complaint("1"))["body_json"]
    # The malformed bodies are synthetic test data.
    malformed = [
        "",
        body + ',"x":1',
        f"{body},{body}",
        body + '],"ended":1}',
        body[:-1] + ',"n":NaN}',
    ]
    for i, text in enumerate([f" {body}\n", *malformed]):
        (tmp_path / f"{i}.json").write_text(text)
    responses = list_search_responses(spark, tmp_path)
    assert collect_sorted(flatten_hits(responses), "complaint_id") == [("1",)]
    assert collect_sorted(unreadable_responses(responses), "body_json") == sorted(
        zip(malformed)
    )
