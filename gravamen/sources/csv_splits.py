"""Parallel, single-scan reader for multiline CSV files of any name and size.

Spark splits files at line breaks. A task that gets a whole file parses it directly. A task that
starts mid-file can't tell whether it is inside a quoted field, so it stores its lines as
*fragments*, along with each one's final quote state and number of record starts for both possible
initial states. Prefix sums over this metadata then resolve every fragment's actual state and first
record number, and the fragments are parsed in parallel.

Fragments of complete records are parsed in place; only records that cross a fragment boundary are
shuffled for reassembly. The two states converge quickly in a file with quotes, so most content is
marked ``whole`` up front, and reassembly scans only the remaining ``loose`` content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gravamen.functions.sql import identifier, aliased_exprs
from gravamen.operators.joins import RelationSize, lookup_join_stored, lookup_join
from gravamen.sources.csv_stream import ChunkLines, parse_chunks, split_header
from gravamen.sources.landed import FileSplit, read_splits
from gravamen.storage.scratch import LARGE_ROW_WRITE_OPTIONS, checkpoint, scratch_table

_PLACE = ["_file", "split", "number"]
_PLACED_BYTES = 128
_PIECE = pa.struct(
    {
        "split": pa.int64(),
        "number": pa.int64(),
        "open_from_outside": pa.bool_(),
        "open_from_inside": pa.bool_(),
        "records_from_outside": pa.int64(),
        "records_from_inside": pa.int64(),
        "whole": pa.binary(),
        "loose": pa.binary(),
    }
)


@dataclass(frozen=True)
class CsvContent:
    """The parsed ``_header`` (if any) and records of each ``_file``, numbered by ``_record_no``."""

    headers: DataFrame
    records: DataFrame


def read_csv_files(
    spark: SparkSession,
    uris: Iterable[str],
    fields: Sequence[str],
    reread: bool = False,
) -> CsvContent:
    """Eagerly read the files into scratch storage. ``_file`` is the ``xxhash64`` of a file's URI.

    Fields are resolved by name against each file's own header. With ``reread``, fragments of split
    files are also parsed eagerly, so they aren't reparsed on every action.
    """
    schema = record_schema(fields).append(pa.field("_header", pa.list_(pa.string())))
    schema = schema.append(pa.field("_piece", _PIECE))
    raw_df = read_splits(spark, uris, partial(_read_split, tuple(fields)), schema)
    stored_df = scratch_table(raw_df, "csv-content", **LARGE_ROW_WRITE_OPTIONS)
    headers_df = stored_df.where("_header IS NOT NULL").select("_file", "_header")
    records_df = stored_df.where("_record_no IS NOT NULL").select(
        *map(identifier, schema.names[:-2])
    )
    fragments_df = stored_df.where("_piece.number IS NOT NULL").select(
        "_file", "_piece.*"
    )
    if not (count := fragments_df.count()):
        return CsvContent(headers_df, records_df)

    split_headers_df, parsed_df = _parse_split_files(
        fragments_df, RelationSize(count, count * _PLACED_BYTES), fields
    )
    parsed_df = scratch_table(parsed_df, "csv-records") if reread else parsed_df
    return CsvContent(headers_df.union(split_headers_df), parsed_df.union(records_df))


def stream_csv_files(
    spark: SparkSession, uris: Iterable[str], fields: Sequence[str]
) -> DataFrame:
    """Read records without materializing, for files with an extension that need no splitting."""

    def read_file(_: FileSplit, chunks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
        header, data_chunks = split_header(chunks)
        return parse_chunks(data_chunks, header, fields)

    return read_splits(spark, uris, read_file, record_schema(fields), divide=False)


def record_schema(fields: Sequence[str]) -> pa.Schema:
    metadata_fields = [("_file", pa.int64()), ("_record_no", pa.int64())]
    return pa.schema([*metadata_fields, *((name, pa.string()) for name in fields)])


def parse_pieces(pieces: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each row's ``_content`` into records, numbered starting from its ``_record_no``."""

    def parse_batches(batches):
        for batch in batches:
            for file_key, record_no, header, content in zip(*batch.columns):
                for records in parse_chunks(
                    [content.as_py()], header.as_py(), fields, record_no.as_py()
                ):
                    yield records.add_column(
                        0, "_file", pa.repeat(file_key, len(records))
                    )

    input_df = pieces.select("_file", "_record_no", "_header", "_content")
    return input_df.mapInArrow(parse_batches, from_arrow_schema(record_schema(fields)))


def _parse_split_files(
    pieces: DataFrame, size: RelationSize, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    indexed_df = lookup_join(
        pieces, checkpoint(_index_fragments(pieces)), _PLACE, size=size
    )
    sorted_fragments_expr = (
        "array_sort(collect_list(struct(split, number, loose))).loose"
    )
    concat_expr = f"aggregate({sorted_fragments_expr}, X'', (so_far, piece) -> concat(so_far, piece))"
    fragment_groups = indexed_df.where("is_cut OR _record_no = 0").groupBy(
        "_file", "run"
    )
    reassembled_df = checkpoint(
        fragment_groups.agg(
            *aliased_exprs(_record_no="min(_record_no)", _content=concat_expr)
        )
    )
    raw_headers_df = reassembled_df.where("_record_no = 0")
    headers_df = checkpoint(
        raw_headers_df.mapInArrow(_parse_headers, "_file long, _header array<string>")
    )
    complete_df = indexed_df.where("NOT is_cut")
    content_df = complete_df.selectExpr(
        "_file", "_record_no", "coalesce(whole, loose) AS _content"
    )
    data_df = content_df.union(reassembled_df.drop("run")).where("_record_no > 0")
    return headers_df, parse_pieces(
        lookup_join_stored(data_df, headers_df, "_file"), fields
    )


def _index_fragments(pieces: DataFrame) -> DataFrame:
    """Compute each fragment's first ``_record_no``, ``is_cut`` flag and reassembly group ``run``.

    The header is record 0. This mirrors :meth:`ChunkLines.states` over a few narrow rows per chunk.
    """
    window_sql = "OVER (PARTITION BY _file ORDER BY split, number)"
    state_reset_expr = (
        "IF(open_from_outside = open_from_inside, int(open_from_inside) + flips, NULL)"
    )
    record_count_expr = "IF(is_inside, records_from_inside, records_from_outside)"
    return (
        pieces.selectExpr(
            "*", f"count_if(open_from_outside > open_from_inside) {window_sql} AS flips"
        )
        .selectExpr(
            "*",
            f"coalesce(last({state_reset_expr}, true) {window_sql}, 0) + flips AS parity",
        )
        .selectExpr("*", f"lag(parity % 2 = 1, 1, false) {window_sql} AS is_inside")
        .selectExpr(
            *_PLACE,
            f"sum({record_count_expr}) {window_sql} - {record_count_expr} AS _record_no",
            f"count_if(NOT is_inside) {window_sql} AS run",
            "is_inside OR parity % 2 = 1 AS is_cut",
        )
    )


def _read_split(
    fields: Sequence[str], split: FileSplit, chunks: Iterable[bytes]
) -> Iterator:
    if split.is_whole_file:
        header, chunks = split_header(chunks)
        yield {"_header": header or None}
        yield from parse_chunks(chunks, header, fields)
    else:
        for index, fragment in enumerate(
            _split_into_fragments(chunks, may_be_inside=split.start > 0)
        ):
            yield {"_piece": {"split": split.start, "number": index, **fragment}}


def _split_into_fragments(
    chunks: Iterable[bytes], may_be_inside: bool
) -> Iterator[dict]:
    """Split each chunk after its first and last record, for both possible quote states.

    One of these split points is a real record boundary, so reassembled fragments are never much
    larger than a chunk. The first record is always marked ``loose`` because it may be the header.
    """
    start_states = False, may_be_inside
    for chunk in chunks:
        lines = ChunkLines(chunk)
        state_seqs = [lines.states(in_quotes) for in_quotes in start_states]
        start_states, boundaries = [seq[-1] for seq in state_seqs], {
            0,
            len(lines.is_blank),
        }
        for seq in state_seqs:
            record_ends = np.flatnonzero(~seq[1:] & ~lines.is_blank) + 1
            boundaries.update(record_ends[:1], record_ends[-1:])
        for start, end in pairwise(sorted(boundaries)):
            is_complete = bool(start) and not any(
                seq[start] or seq[end] for seq in state_seqs
            )
            content = chunk[lines.offsets[start] : lines.offsets[end]]
            fragment = {"whole" if is_complete else "loose": content}
            for state_name, in_quotes in (("outside", False), ("inside", True)):
                states = lines.states(in_quotes, slice(start, end))
                fragment[f"open_from_{state_name}"] = bool(states[-1])
                fragment[f"records_from_{state_name}"] = np.sum(
                    ~states[:-1] & ~lines.is_blank[start:end]
                )
            yield fragment


def _parse_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [
            split_header([content])[0] or None
            for content in batch["_content"].to_pylist()
        ]
        headers = pa.array(parsed, pa.list_(pa.string()))
        yield pa.record_batch({"_file": batch["_file"], "_header": headers}).drop_null()
