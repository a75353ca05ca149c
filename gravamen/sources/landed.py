"""List landed files that Spark can't parse natively and stream their bytes to tasks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gravamen.errors import MissingInputError
from gravamen.functions.sql import aliased_exprs
from gravamen.operators.frames import create_empty_df, create_local_df, union_all
from gravamen.storage.files import Folder

# Approximate number of bytes of a file that a task processes at a time.
CHUNK_BYTES = 4 * 2**20
_BATCH_BYTES = 2 * 2**20
_BATCH_OVERHEAD_BYTES = 2**12


class LandedFile(NamedTuple):
    """File metadata. ``name`` is relative to the listed folder; ``uri`` is percent-encoded."""

    name: str
    modified_at: datetime
    uri: str
    length: int


class FileSplit(NamedTuple):
    """The lines starting within a byte range. ``file`` is the ``xxhash64`` of the file's URI."""

    file: int
    start: int
    length: int
    file_length: int

    @property
    def is_whole_file(self) -> bool:
        return self.length == self.file_length


# Parses a split's line-aligned chunks into record batches or single rows (dictionaries).
SplitReader = Callable[[FileSplit, Iterator[bytes]], Iterable[pa.RecordBatch | dict]]


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[LandedFile]:
    """Recursively list non-hidden files in ``folder`` that match ``pattern``, including empty ones.

    The result is no larger than the file listing Spark already keeps in memory for every scan.
    """
    root, files = _read_binary_files(spark, folder, pattern)
    metadata_df = files.select(
        _name(root), "modificationTime", "_metadata.file_path", "length"
    )
    landed_files = [
        LandedFile(*row.values()) for row in metadata_df.toArrow().to_pylist()
    ]
    # Empty files produce no rows in the scan, but still appear in inputFiles().
    scanned_names = {_relative_path(root, file.uri) for file in landed_files}
    for uri in files.inputFiles():
        if (name := _relative_path(root, uri)) not in scanned_names:
            landed_files.append(LandedFile(name, root.modified_at(name), uri, 0))
    return sorted(landed_files)


def read_whole_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read small, single-document files as rows of ``name``, ``modified_at`` and ``content``."""
    root, files = _read_binary_files(spark, folder, pattern)
    empty_files = [
        (*file[:2], b"")
        for file in list_files(spark, folder, pattern)
        if not file.length
    ]
    empty_files_df = create_local_df(
        spark, empty_files, "name string, modified_at timestamp, content binary"
    )
    return empty_files_df.union(
        files.select(_name(root), "modificationTime", "content")
    )


def read_splits(
    spark: SparkSession,
    uris: Iterable[str],
    read: SplitReader,
    schema: pa.Schema,
    divide: bool = True,
) -> DataFrame:
    """Apply ``read`` to each split of the non-empty files and add a ``_file`` column.

    Columns that ``read`` omits are null. If ``divide`` is false, each file with an extension is
    read as a single split.

    Bytes are streamed in batches using Spark's file systems and credentials, so there is no file
    size limit. A storage error fails the task before ``read`` can mistake it for corrupt data.
    A leading byte-order mark is stripped, and a trailing newline is added if missing.
    """
    chunk_bytes = CHUNK_BYTES

    def parse_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for split, parts in groupby(_concat_lines_by_split(batches), itemgetter(0)):
            chunks = _buffer_chunks((part for _, part in parts), chunk_bytes)
            yield from ((split.file, result) for result in read(split, chunks))

    paths_by_suffix = defaultdict(list)
    for uri in uris:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        paths_by_suffix[None if divide else uri.rpartition(".")[2].lower()].append(
            escaped_path
        )
    if not paths_by_suffix:
        return create_empty_df(spark, from_arrow_schema(schema))
    lines = union_all(
        _read_lines(spark, paths, suffix) for suffix, paths in paths_by_suffix.items()
    )
    return lines.mapInArrow(
        lambda batches: coalesce_batches(parse_splits(batches), schema),
        from_arrow_schema(schema),
    )


def coalesce_batches(
    results: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Combine ``(_file, rows)`` pairs into batches of a few MB, null-filling missing columns."""
    buffer, size = [], 0
    for file_hash, rows in results:
        if isinstance(rows, dict):
            rows = pa.RecordBatch.from_pylist(
                [rows], pa.schema(map(schema.field, rows))
            )
        columns = dict(
            zip(rows.schema.names, rows.columns), _file=pa.repeat(file_hash, len(rows))
        )
        null_columns = {
            f.name: pa.nulls(len(rows), f.type) for f in schema if f.name not in columns
        }
        buffer.append(pa.record_batch(columns | null_columns, schema))
        size += rows.get_total_buffer_size() + _BATCH_OVERHEAD_BYTES
        if size >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_binary_files(
    spark: SparkSession, folder: str, pattern: str
) -> tuple[Folder, DataFrame]:
    root = Folder(spark, folder)
    if not root.exists():
        raise MissingInputError(f"{folder} does not exist")
    options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    return root, spark.read.load(root.path, format="binaryFile", **options)


def _name(root: Folder) -> Column:
    encoded = F.regexp_extract("_metadata.file_path", rf"\Q{root.uri_path()}/\E(.*)", 1)
    # Escape "+": it is literal in a path, but url_decode assumes form encoding and reads a space.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("name")


def _relative_path(root: Folder, uri: str) -> str:
    return unquote(uri.partition(f"{root.uri_path()}/")[2])


def _read_lines(
    spark: SparkSession, paths: list[str], undivided_suffix: str | None
) -> DataFrame:
    """Read lines with their split metadata.

    Files with ``undivided_suffix`` use Hadoop's pass-through codec, which makes them
    non-splittable without changing their bytes.
    """
    codec_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": f".{undivided_suffix}",
        # The same setting, under the key used by Spark's shaded Hadoop client.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": f".{undivided_suffix}",
    }
    lines = spark.read.options(**codec_options if undivided_suffix else {}).text(
        paths, lineSep="\n"
    )
    return lines.select(
        *aliased_exprs(
            line="binary(value)",
            file="xxhash64(_metadata.file_path)",
            start="_metadata.file_block_start",
            length="_metadata.file_block_length",
            file_length="_metadata.file_size",
        )
    )


def _concat_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, bytes]]:
    for batch in filter(len, batches):
        files = batch["file"].to_numpy()
        starts = batch["start"].to_numpy()
        offsets = np.flatnonzero(
            np.append(True, (files[1:] != files[:-1]) | (np.diff(starts) != 0))
        )
        line_groups = pa.ListArray.from_arrays(
            np.append(offsets, len(batch)).astype("i4"), batch["line"]
        )
        splits = batch.select(FileSplit._fields).take(offsets).to_pylist()
        for split, content in zip(
            splits, pc.binary_join(line_groups, pa.scalar(b"\n", batch["line"].type))
        ):
            yield FileSplit(**split), content.as_py()


def _buffer_chunks(parts: Iterable[bytes], chunk_bytes: int) -> Iterator[bytes]:
    buffer, size = [], 0
    for part in parts:
        buffer += part, b"\n"
        if (size := size + len(part) + 1) >= chunk_bytes:
            yield b"".join(buffer)
            buffer, size = [], 0
    if buffer:
        yield b"".join(buffer)
