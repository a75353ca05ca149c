import base64
import gzip
import hashlib
import zlib

import pytest

from gravamen.llm import queries, warc
from gravamen.operators import joins
from gravamen.operators.frames import create_local_df
from tests.llm.corpus import stored, with_columns_named
from tests.support import records, collect_sorted

CAPTURE_SCHEMA = "page_id long, url string, date string, payload binary"
DATE = "2026-01-02T03:04:05Z"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def members(path):
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def round_trip_warc(spark, output_dir, rows, **options):
    captures_df = with_columns_named(
        create_local_df(spark, rows, CAPTURE_SCHEMA), "original", "sha1"
    )
    warc.write_archives(
        warc.deduplicate(captures_df.coalesce(2), **options), str(output_dir)
    )
    return warc.read_archives(spark, str(output_dir))


def test_pages_table_round_trips(spark, corpus_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in stored(corpus_dir, "pages")
    }
    max_id_by_payload = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = [
        (page_id, len(payload), digest(payload))
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert collect_sorted(queries.archive_revisits(spark, corpus_dir)) == expected


def test_writes_one_gzip_member_per_well_formed_record(spark, tmp_path):
    rows = [
        (1, "http://a.example/ x\r\n", DATE, b"same"),
        (2, "http://b.example/", DATE, b"same"),
    ]
    round_trip_warc(spark, tmp_path / "out", rows)
    headers_by_type = {}
    for record in (
        member
        for path in (tmp_path / "out").glob("*.warc.gz")
        for member in members(path)
    ):
        header_bytes, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert headers["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest(b'same')}"
        assert (b"same" in block) == (headers["WARC-Type"] == "response")
        headers_by_type[headers["WARC-Type"]] = headers
    revisit = headers_by_type["revisit"]
    response = headers_by_type["response"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert revisit["WARC-Target-URI"] == "http://a.example/%20x%0D%0A"


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_resolve_revisits_restores_arbitrary_payloads(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    nested_warc = b"WARC/1.1\r\nContent-Length: 1\r\n\r\nWARC/1.WARC/WARC/1."
    payloads = [bytes(range(256)), nested_warc, b"", b"\xef\xbb\xbf\r\n\r\n", b"WARC/1"]
    rows = [(i, "http://x.example/WARC/1.1", DATE, payloads[i % 5]) for i in range(40)]
    resolved_df = warc.resolve_revisits(round_trip_warc(spark, tmp_path / "out", rows))
    assert collect_sorted(
        resolved_df, "page_id", "payload", "refers_to", "problem"
    ) == [(i, payloads[i % 5], 35 + i % 5 if i < 35 else None, None) for i in range(40)]


def test_handles_nulls_duplicates_and_extreme_payload_sizes(spark, tmp_path):
    large_payload = b"page " * 4_000_000
    rows = [
        (None, None, DATE, large_payload),
        (1, "u", DATE, large_payload),
        (1, "u", DATE, large_payload),
    ]
    rows += [(2, "u", None, None), (3, "u", DATE, b"")]
    resolved_df = warc.resolve_revisits(
        round_trip_warc(spark, tmp_path / "out", rows, min_bytes=1)
    )
    assert collect_sorted(
        resolved_df, "page_id", "url", "record_type", "payload_bytes", "refers_to"
    ) == [
        (None, "about:blank", "revisit", len(large_payload), 1),
        (1, "u", "response", len(large_payload), None),
        (1, "u", "response", len(large_payload), None),
        (2, "u", "response", 0, None),
        (3, "u", "response", 0, None),
    ]


def test_reports_corrupt_records(spark, tmp_path):
    def make_record(page_id, record_type, claimed_payload, content_length, block):
        fields = f"WARC-Type: {record_type}\r\nWARC-Page-ID: {page_id}\r\nContent-Length: {content_length}"
        header = f"WARC/1.0\r\n{fields}\r\nWARC-Payload-Digest: sha1:{digest(claimed_payload)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    # The corrupt records are synthetic.
    warc_records = [
        make_record(1, "response", b"fine", 4, b"fine"),
        make_record(2, "response", b"other", 4, b"text"),
        make_record(3, "revisit", b"absent", 0, b""),
        make_record(4, "response", b"", "many", b""),
        make_record(5, "response", b"short", 500, b"short"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(warc_records)))
    resolved_rows = records(
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    )
    problems = [
        row["problem"] for row in sorted(resolved_rows, key=lambda row: row["page_id"])
    ]
    assert problems == [None, "wrong digest", "no original", "malformed", "cut off"]
