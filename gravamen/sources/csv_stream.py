"""Executor-side parsing of CSV byte chunks into Arrow record batches.

Spark's CSV reader converts a quoted CRLF to LF in files with CRLF line endings, and can't split
files with multiline values. Narratives must be preserved exactly, so files are parsed here.

A *chunk* is a sequence of complete lines. Arrow parses well-formed records one chunk at a time.
Records with the wrong field count, a stray quote or a bare CR fall back to the csv module.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

# Up to this size, Arrow's setup overhead makes it slower than the csv module.
_SMALL_CHUNK_BYTES = 2**16
_MAX_CELL_CHARS = 2**31 - 1
# The csv module treats a bare carriage return as a record terminator, but here it is data. During
# parsing it is replaced with a placeholder that can't occur in decoded UTF-8.
_BARE_CR = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = "\udc0d"

# An opening quote must be at the start of a cell; elsewhere in unquoted text it is a literal.
_QUOTED, _UNQUOTED = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_QUOTED_CELL_START = f'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"'
# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_ENDS_INSIDE_QUOTES = (
    f"^{_QUOTED_CELL_START}{_QUOTED}$",
    f'^(?:{_QUOTED}"{_UNQUOTED},{_QUOTED_CELL_START})?{_QUOTED}$',
)
_WELL_FORMED_CELL = rf'(?:"{_QUOTED}"|[^",\r\n]*)'


class ChunkLines:
    """Line offsets of a chunk, and each line's effect on the *state* (whether a quote is open)."""

    def __init__(self, chunk: bytes) -> None:
        newlines = np.flatnonzero(np.frombuffer(chunk, np.uint8)[:-1] == ord("\n"))
        self.offsets = np.concatenate([[0], newlines + 1, [len(chunk)]])
        lines = _slice_at_offsets(chunk, self.offsets)
        self.is_blank = _is_blank(lines)
        self._ends_inside = [
            _matches(lines, pattern) for pattern in _ENDS_INSIDE_QUOTES
        ]

    def states(self, in_quotes: bool, line_range: slice = slice(None)) -> np.ndarray:
        """Return the quote state before each line and after the last, starting from ``in_quotes``.

        Each line preserves, toggles or unconditionally sets the state, so it can be computed from
        the last line that set it and a prefix sum of the toggles since then.
        """
        from_outside, from_inside = (mask[line_range] for mask in self._ends_inside)
        flips = np.append(0, np.cumsum(from_outside & ~from_inside))
        is_set = np.append(True, from_outside == from_inside)
        last_set = np.maximum.accumulate(is_set * np.arange(len(is_set)))
        return np.append(in_quotes, from_outside)[last_set] ^ (
            (flips - flips[last_set]) % 2 == 1
        )


def split_header(chunks: Iterable[bytes]) -> tuple[list[str], Iterator[bytes]]:
    """Return the parsed header (empty if there are no records) and the remaining chunks."""
    chunks, buffer = iter(chunks), io.BytesIO()

    def iter_lines() -> Iterator[bytes]:
        nonlocal buffer
        for buffer in map(io.BytesIO, chunks):
            yield from iter(buffer.readline, b"")

    header = next(_split_records(iter_lines()), [])
    return header, filter(None, chain([buffer.read()], chunks))


def iter_complete_records(chunks: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield the records that end in each chunk, keeping line endings and skipping blank lines."""
    pending = []
    for chunk in chunks:
        lines = ChunkLines(chunk)
        offsets = lines.offsets[~lines.states(bool(pending))]
        if not len(offsets):
            pending.append(chunk)
            continue
        records = _slice_at_offsets(chunk, offsets)
        if (is_blank := _is_blank(records)).any():
            records = records.filter(pa.array(~is_blank))
        if pending:
            completed = pa.array(
                [b"".join([*pending, chunk[: offsets[0]]])], records.type
            )
            records = pa.concat_arrays([completed, records])
        pending = [chunk[offsets[-1] :]] if offsets[-1] < len(chunk) else []
        yield records
    if pending:
        yield pa.array([b"".join(pending)], pa.large_binary())


def parse_chunks(
    chunks: Iterable[bytes],
    header: Sequence[str],
    fields: Sequence[str],
    first_record_no: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Parse chunks into batches of ``_record_no`` and ``fields``, with nulls for missing fields."""
    chunks = iter(chunks)
    head = list(islice(chunks, 2))
    indices = _field_indices(header, fields)
    if len(head) < 2 and sum(map(len, head)) <= _SMALL_CHUNK_BYTES:
        parsed = [_parse_with_stdlib(b"".join(head), indices)]
    else:
        parsed = (
            _parse_records(records, len(header), indices)
            for records in iter_complete_records(chain(head, chunks))
        )
    for count, columns in parsed:
        record_numbers = np.arange(
            first_record_no, first_record_no := first_record_no + count
        )
        yield pa.record_batch([record_numbers, *columns], ["_record_no", *fields])


def concat_binary(values: pa.Array) -> bytes:
    """Concatenate the values of a ``large_binary`` array, which must not contain nulls."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return bytes(memoryview(data or b"")[offsets[0] : offsets[-1]])


def _parse_records(
    records: pa.Array, num_cols: int, indices: Sequence[int | None]
) -> tuple[int, list]:
    selected_cols = sorted({str(index) for index in indices if index is not None})
    if not selected_cols:
        return len(records), [pa.nulls(len(records), pa.string()) for _ in indices]
    is_well_formed = _matches(
        records, rf"^{','.join([_WELL_FORMED_CELL] * num_cols)}\r?\n$"
    )
    # Prepend a blank line so a record's leading U+FEFF isn't treated as a byte-order mark.
    content = b"\n" + _to_valid_utf8(
        records if is_well_formed.all() else records.filter(is_well_formed)
    )
    table = arrow_csv.read_csv(
        pa.BufferReader(content),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(num_cols))),
            use_threads=False,
            block_size=len(content),
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(selected_cols, pa.string()),
            include_columns=selected_cols,
            check_utf8=False,
        ),
    )
    null_column = pa.nulls(len(table), pa.string())
    columns = [
        null_column if i is None else table[str(i)].combine_chunks() for i in indices
    ]
    if not is_well_formed.all():
        _, fallback_columns = _parse_with_stdlib(
            concat_binary(records.filter(~is_well_formed)), indices
        )
        order = np.argsort(np.argsort(~is_well_formed, kind="stable"))
        columns = [
            pa.concat_arrays(pair).take(order)
            for pair in zip(columns, fallback_columns)
        ]
    return len(records), columns


def _parse_with_stdlib(
    content: bytes, indices: Sequence[int | None]
) -> tuple[int, list]:
    rows = list(_split_records(io.BytesIO(content)))
    columns = (
        [None if index is None or index >= len(row) else row[index] for row in rows]
        for index in indices
    )
    return len(rows), [pa.array(cells, pa.string()) for cells in columns]


def _split_records(raw_lines: Iterable[bytes]) -> Iterator[list[str]]:
    replacements = 0

    def decode_lines() -> Iterator[str]:
        nonlocal replacements
        for line in raw_lines:
            text, count = _BARE_CR.subn(_CR_PLACEHOLDER, line.decode(errors="replace"))
            replacements += count
            yield text

    csv.field_size_limit(_MAX_CELL_CHARS)
    for cells in filter(None, csv.reader(decode_lines())):
        yield (
            [cell.replace(_CR_PLACEHOLDER, "\r") for cell in cells]
            if replacements
            else cells
        )
        replacements = 0


def _to_valid_utf8(records: pa.Array) -> bytes:
    """Concatenate the records, replacing invalid UTF-8 bytes with U+FFFD."""
    try:
        records.cast(pa.large_string())
    except pa.ArrowInvalid:
        return concat_binary(records).decode(errors="replace").encode()
    return concat_binary(records)


def _field_indices(header: Sequence[str], fields: Sequence[str]) -> list[int | None]:
    return [header.index(name) if name in header else None for name in fields]


def _slice_at_offsets(content: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_blank(lines: pa.Array) -> np.ndarray:
    return _matches(lines, r"^\r?\n")


def _matches(values: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)
