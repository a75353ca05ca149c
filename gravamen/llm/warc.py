"""Read and write deduplicated web archives in the WARC 1.1 format.

A *capture* is a row with ``page_id``, ``url``, an ISO ``date`` and ``payload``. Among captures with
the same payload, one is stored as a ``response`` record and the rest as ``revisit`` records that
reference it. Only headers are grouped by digest, and they are partially aggregated before the
shuffle, so a payload can have any number of duplicates.

Files are streamed through Spark's text data source. They can therefore be any size and live on any
file system Spark supports, and task retries do not leave duplicate files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gravamen.operators.joins import lookup_join
from gravamen.storage.files import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
RECORD_SCHEMA = (
    "file string, record_type string, record_id string, page_id long, url string, date string, "
    "refers_to_id string, payload_digest string, payload_bytes long, payload binary, problem string"
)

_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n"
)
_BATCH_BYTES = 4 * 2**20


def pages_to_captures(
    pages: DataFrame, captured_at: datetime, html_col: str = "html"
) -> DataFrame:
    """Convert pages to captures with UTF-8 HTML payloads. Null HTML becomes an empty payload."""
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return pages.select(
        "page_id", "url", F.lit(date).alias("date"), payload.alias("payload")
    )


def deduplicate(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Generate headers for each capture as a ``response`` or a ``revisit`` of its ``original``.

    Among identical payloads of at least ``min_bytes``, the capture with the highest page id is the
    response. Null ids sort lowest, and ties are broken by record id. Smaller payloads are always
    responses, and a null payload is treated as empty. Each input row produces one record, so exact
    duplicate rows produce identical records. Other columns are ignored, and empty input produces
    no records.
    """
    payload = F.coalesce("payload", F.lit(b""))
    records = captures.select(
        F.col("page_id").cast("long"),
        "url",
        "date",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    ).withColumn("record_id", _record_id("page_id", "url", "date", "sha1"))
    header = F.struct("page_id", "record_id", "url", "date")
    originals = (
        records.where(F.length("payload") >= min_bytes)
        .select("sha1", header.alias("header"))
        .groupBy("sha1")
        .agg(F.max("header").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return lookup_join(records, originals, "sha1", "left").withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "original": F.when(is_revisit, F.col("original")),
            "payload_bytes": F.length("payload"),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def write_archives(
    records: DataFrame, path: str, content_type: str = "text/html; charset=utf-8"
) -> None:
    """Write the output of :func:`deduplicate` to ``.warc.gz`` files in the new folder ``path``.

    Each record is a separate gzip member, as archive tools expect. Whitespace and control
    characters in URLs are percent-encoded, and a missing URL is written as ``about:blank``.
    """

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), chunk_size):
                rows = batch.slice(start, chunk_size).to_pylist()
                members = [
                    _build_truncated_gzip_member(_serialize_record(row, content_type))
                    for row in rows
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    # The text data source writes each value's bytes unchanged, followed by the line separator.
    lines = records.mapInArrow(compress_batches, "member binary").select(
        F.col("member").cast("string")
    )
    lines.write.text(path, compression="none", lineSep="\0")
    folder = Folder(records.sparkSession, path)
    for name in folder.names():
        folder.reveal(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files in ``path`` into one ``RECORD_SCHEMA`` row per record.

    A response's size and digest are computed from its payload, while a revisit uses its declared
    digest. Truncated or malformed records and digest mismatches are flagged in ``problem``. If
    ``payloads`` is false, the ``payload`` column is null, which greatly reduces data transfer.
    """
    spark_schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        file_fragments = chain.from_iterable(
            zip(batch["file"].to_pylist(), batch["piece"]) for batch in batches
        )
        for file, group in groupby(file_fragments, itemgetter(0)):
            for record in _reassemble_records(
                fragment.as_py() for _, fragment in group
            ):
                row = _parse_record(record) | {"file": file}
                rows.append(row if payloads else row | {"payload": None})
                if (size := size + len(record)) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Each gzip file is read sequentially by one task and split at every potential record start.
    lines = spark.read.text(
        path, lineSep=_RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    fragments = lines.selectExpr(
        "_metadata.file_path AS file", "CAST(value AS BINARY) AS piece"
    )
    return fragments.mapInArrow(parse_batches, spark_schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response on the payload digest. ``records`` is read twice.

    A revisit takes the response's ``payload`` and ``payload_bytes``, and its page id as
    ``refers_to``, which is null for other records. If several responses match, the one with the
    highest page id is used. Unmatched revisits keep their nulls and are flagged in ``problem``.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisit_digests = records.where(is_revisit).select("payload_digest").distinct()
    responses = records.where(
        (F.col("record_type") == "response") & F.isnull("problem")
    )
    originals = (
        lookup_join(responses, revisit_digests, "payload_digest")
        .groupBy("payload_digest")
        .agg(F.max(F.struct("page_id", "payload_bytes", "payload")).alias("original"))
    )
    original = F.when(is_revisit, F.col("original"))
    resolved_columns = {
        "refers_to": original["page_id"],
        "payload_bytes": F.coalesce(original["payload_bytes"], "payload_bytes"),
        "payload": F.coalesce(original["payload"], "payload"),
        "problem": F.coalesce(
            "problem", F.when(is_revisit & original.isNull(), "no original")
        ),
    }
    joined = lookup_join(records.drop("original"), originals, "payload_digest", "left")
    return joined.withColumns(resolved_columns).drop("original")


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same id."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(record: dict, content_type: str) -> bytes:
    block = (
        _HTTP_HEADER_TEMPLATE % (content_type.encode(), record["payload_bytes"])
        + record["payload"]
    )
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": _escape_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(record['sha1']))}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
    }
    if original := record["original"]:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _build_truncated_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer restores as the separator.

    That byte is the most significant byte of the gzip size field. If it is nonzero, an empty
    member is appended first.
    """
    member = zlib.compress(record, 4, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _reassemble_records(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Yield records, rejoining any that were split on a start marker inside their content."""
    if preamble := next(fragments, b""):
        yield preamble
    parts, size, expected_size = [], 0, None
    for fragment in fragments:
        parts += _RECORD_START, fragment
        size += len(_RECORD_START) + len(fragment)
        if expected_size is None and _BLANK_LINE in fragment:
            header = b"".join(parts).partition(_BLANK_LINE)[0]
            expected_size = (
                len(header) + len(_BLANK_LINE) + (_parse_content_length(header) or 0)
            )
        if expected_size is not None and size >= expected_size:
            yield b"".join(parts)
            parts, size, expected_size = [], 0, None
    if parts:
        yield b"".join(parts)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    page_id = fields.get("warc-page-id", "")
    length = _parse_content_length(header)
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_digest": (
            declared_digest
            if algorithm == "SHA1" and len(declared_digest) == 32
            else None
        ),
    }
    if not record.startswith(_RECORD_START) or length is None:
        return row | {"problem": "malformed"}
    if len(body) < length:
        return row | {"problem": "cut off"}
    if row["record_type"] != "response":
        return row
    payload = body[:length]
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    digest = _base32(hashlib.sha1(payload).digest())
    return row | {
        "problem": None if row["payload_digest"] in (None, digest) else "wrong digest",
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _parse_content_length(header: bytes) -> int | None:
    match = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})", header)
    return int(match[1]) if match else None


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or UNKNOWN_URL
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
