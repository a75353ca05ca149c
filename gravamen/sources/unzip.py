"""Executor-side extraction of ZIP archives, which Spark can't read natively.

Each member is decompressed once, as a stream, so memory use doesn't depend on its size. Small
members are parsed immediately. Decompression can't be parallelized, but parsing can, so large
members are emitted as record-aligned pieces for :func:`gravamen.sources.csv_splits.parse_pieces`.
"""

from __future__ import annotations

import codecs
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa

from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources.csv_splits import record_schema
from gravamen.sources.csv_stream import (
    concat_binary,
    parse_chunks,
    split_header,
    iter_complete_records,
)
from gravamen.sources.landed import FileSplit

# Maps normalized export headers to complaint field names, where the two differ.
HEADER_RENAMES = {
    "consumer_complaint_narrative": "complaint_what_happened",
    "company_response_to_consumer": "company_response",
    "timely_response": "timely",
}

# A ZIP's central directory is at the end, so tasks buffer archives up to this size in memory. For
# larger archives, the job locates the member up front and the task only streams it.
IN_MEMORY_BYTES = 64 * 2**20
UNREADABLE, NO_CSV = "unreadable", "no_csv"
_BUFFER_BYTES = 2**20
# Exceptions that zipfile and its codecs raise for truncated, corrupt, encrypted or undecodable data.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def normalize_header(header: str) -> str:
    """The complaint field that a column header stands for: "Timely response?" gives "timely"."""
    name = "_".join(re.findall("[a-z0-9]+", header.lower().replace("?", "")))
    return HEADER_RENAMES.get(name, name)


def unpacked_schema(fields: Sequence[str]) -> pa.Schema:
    """Build the schema for an archive's records or pieces (with ``_header``) and its status row."""
    piece_fields = [("_header", pa.list_(pa.string())), ("_content", pa.binary())]
    status_fields = [
        (name, pa.string()) for name in ("status", "member_name", "missing_columns")
    ]
    return pa.schema(
        [
            *record_schema(fields),
            *piece_fields,
            *status_fields,
            ("record_count", pa.int64()),
        ]
    )


@dataclass(frozen=True)
class ZipMember:
    """An archive's first CSV file, and the ``offset`` at which its compressed bytes begin."""

    info: zipfile.ZipInfo
    offset: int


def find_csv_member(file: BinaryIO) -> ZipMember | str:
    """Seek to the first CSV member and return it, or return an error status. Reads only metadata."""
    try:
        archive = zipfile.ZipFile(file)
        for info in archive.infolist():
            if info.filename.lower().endswith(".csv"):
                with archive.open(info):
                    return ZipMember(info, file.tell())
    except _DAMAGE:
        return UNREADABLE
    return NO_CSV


@dataclass(frozen=True)
class ArchiveUnpacker:
    """Unpacks archives into :func:`unpacked_schema` rows, with pieces of about ``piece_bytes``."""

    fields: tuple[str, ...]
    piece_bytes: int

    def from_bytes(self, content: bytes) -> Iterator:
        file = io.BytesIO(content)
        return self._rows(find_csv_member(file), file)

    def from_stream(
        self, members: Mapping, split: FileSplit, chunks: Iterable[bytes]
    ) -> Iterator:
        """Unpack a whole-file split, buffering it in memory unless it has a ``members`` entry."""
        stream = io.BufferedReader(_ConcatenatedStream(chunks), _BUFFER_BYTES)
        if (member := members.get(split.file)) is None:
            return self.from_bytes(stream.read(split.file_length))
        if isinstance(member, ZipMember):
            for skipped in range(0, member.offset, _BUFFER_BYTES):
                stream.read(min(_BUFFER_BYTES, member.offset - skipped))
        return self._rows(member, stream)

    def _rows(self, member: ZipMember | str, file: BinaryIO) -> Iterator:
        """Yield the member's data, followed by a status row.

        Corruption may only be detected at the end, so the status can invalidate earlier pieces.
        """
        if isinstance(member, str):
            status_row = {"status": member}
        else:
            try:
                status_row = yield from self._read(member.info, file)
            except _CorruptMemberError:
                status_row = {"status": UNREADABLE}
        yield {"record_count": 0} | status_row

    def _read(self, info: zipfile.ZipInfo, file: BinaryIO) -> Iterator:
        chunks = self._inflate(info, file)
        is_small = info.file_size <= self.piece_bytes
        header, chunks = split_header(list(chunks) if is_small else chunks)
        header = list(map(normalize_header, header))
        status_row = {"member_name": info.filename}
        if missing := sorted(set(COMPLAINT_FIELDS) - set(header)):
            for _ in chunks:
                pass
            return status_row | {
                "status": "missing_columns",
                "missing_columns": ",".join(missing),
            }
        count = 0
        if is_small:
            for records in parse_chunks(chunks, header, self.fields):
                yield records
                count += len(records)
        else:
            for records in iter_complete_records(chunks):
                yield {
                    "_record_no": count + 1,
                    "_header": header,
                    "_content": concat_binary(records),
                }
                count += len(records)
        return status_row | {"status": "ok", "record_count": count}

    def _inflate(self, info: zipfile.ZipInfo, file: BinaryIO) -> Iterator[bytes]:
        """Decompress into line-aligned chunks, validating UTF-8 and stripping a leading BOM."""
        try:
            member, bom = zipfile.ZipExtFile(file, "r", info), codecs.BOM_UTF8
            while chunk := member.read(self.piece_bytes) + member.readline():
                pa.array([chunk], pa.large_binary()).cast(pa.large_string())
                yield chunk.removeprefix(bom)
                bom = b""
        except _DAMAGE as error:
            raise _CorruptMemberError from error


class _CorruptMemberError(Exception):
    """The member can't be decompressed, fails its checksum or isn't valid UTF-8."""


class _ConcatenatedStream(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._parts = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._rest = self._rest or memoryview(next(self._parts, b""))
        count = min(len(buffer), len(self._rest))
        buffer[:count], self._rest = self._rest[:count], self._rest[count:]
        return count
