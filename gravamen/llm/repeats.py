"""Find and remove long repeated substrings in a corpus using a suffix array.

The suffix array is built in partitions, and only at positions where a maximal repeat can start:

1. Texts are stored in blocks and never shuffled. Counting their anchors
   (:mod:`gravamen.llm.anchors`) identifies the *pieces* of text in which a repeat may start.
2. Identical pieces are deduplicated with a copy count, so their bytes are shuffled only once.
3. Suffixes that share a window share an anchor, so each anchor's pieces form an independent
   partition. A task sorts and scans its suffixes (:mod:`gravamen.llm.suffix_array`).
4. A skewed anchor, with too many pieces for one scan, falls back to a Spark sort of its suffixes
   followed by a blockwise scan.

Hashes only select candidates and identify duplicate pieces. Lengths come from comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from gravamen.llm.anchors import (
    NO_CONTEXT,
    find_runs,
    compute_piece_boundaries,
    hash_substrings,
)
from gravamen.llm.arrays import (
    as_numpy,
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    positions_in_runs,
    run_offsets,
)
from gravamen.llm.batches import (
    pack_passthrough_columns,
    iter_text_chunks,
    unpack_passthrough_columns,
    iter_group_chunks,
)
from gravamen.llm.blocks import StoredBlocks
from gravamen.llm.suffix_array import (
    LEFT_DIVERSE,
    REPEAT_COLUMNS,
    BlockSize,
    LcpIntervalTree,
    find_maximal_repeats,
)
from gravamen.operators.joins import lookup_join_stored
from gravamen.sources.tables import task_count
from gravamen.storage.scratch import Materializer, scratch_table, temporary_tables

_SCAN_CHUNK_BYTES = 2**18
# Force one in this many anchors to be a junction, so a very long text never becomes a single piece.
_FORCED_JUNCTIONS = 2**12
_SUFFIX_SCHEMA = "suffix struct<piece: binary, offset: int>"
_PIECE_SCHEMA = "piece binary, anchor long, n_starts int, left int"


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for finding repeats of at least ``min_length`` bytes.

    A suffix extends across at most ``reach`` junctions, or ``min_length`` periods of periodic text.
    Longer repeats are reported as overlapping parts, each with all its occurrences. The bytes
    covered do not depend on this splitting, the stored block size or the ``scan`` size.
    """

    min_length: int = 200
    reach: int = 8
    block_bytes: int = 2 * 2**20
    scan: BlockSize = BlockSize(rows=1_024, bytes=4 * 2**20)

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.reach < 1:
            raise ValueError(
                "a repeat needs at least two bytes, and the reach must be positive"
            )


def find_repeats(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    settings: RepeatSettings = RepeatSettings(),
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat.

    The output has ``repeat_id``, ``length``, ``n_occurrences``, the document key and ``start``, a
    0-based UTF-8 byte offset. Occurrences may overlap or share a document, but never span
    documents. Null or empty texts have no occurrences, and long texts are not truncated. Duplicate
    rows count as repeats of each other, and keys may be null. Other columns are ignored, and empty
    input returns no rows.
    """
    keyed_docs = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    blocks = _store_texts(pack_passthrough_columns(keyed_docs, "text", ()), settings)
    with temporary_tables(docs.sparkSession, "repeats") as materialize:
        locations, repeats = _search(blocks, settings, True, materialize)
        occurrences = scratch_table(
            _expand_to_occurrences(locations, repeats, materialize),
            "repeat-occurrences",
        )
    annotated_blocks = blocks.with_notes(occurrences).select(
        "texts", "carried", "notes"
    )
    schema = f"{REPEAT_COLUMNS}, key {keyed_docs.schema['key'].dataType.simpleString()}, start long"
    return annotated_blocks.mapInArrow(_locate_occurrences, schema).withColumnRenamed(
        "key", key_col
    )


def remove_repeats(
    docs: DataFrame, text_col: str = "text", settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove all :func:`find_repeats` occurrences, replacing the text column with ``kept``.

    ``removed`` lists the ``start`` and exclusive ``end`` of each maximal span of removed bytes.
    Repeats are detected on the original input. A span may split a multi-byte character, so ``kept``
    is binary. Null texts are treated as empty, and long texts are not truncated. Each input row
    yields one output row, duplicate rows count as repeats of each other, and empty input returns
    no rows. Other columns pass through; existing ``kept`` and ``removed`` columns are overwritten.
    """
    rows = pack_passthrough_columns(docs, text_col, ("kept", "removed"))
    blocks = _store_texts(rows, settings)
    with temporary_tables(docs.sparkSession, "repeats") as materialize:
        # Skip nested repeats: the longest repeat at a start offset covers the shorter ones.
        locations, repeats = _search(blocks, settings, False, materialize)
        spans = scratch_table(
            _expand_to_occurrences(
                locations, _merge_repeat_spans(repeats), materialize
            ),
            "repeated-spans",
        )
    annotated_blocks = blocks.with_notes(spans, "left").select(
        "texts", "carried", "notes"
    )
    schema = StructType.fromDDL(
        "kept binary, removed array<struct<start: long, end: long>>"
    )
    schema.add("carried", annotated_blocks.schema["carried"].dataType.elementType)
    return unpack_passthrough_columns(
        annotated_blocks.mapInArrow(_remove_spans, schema)
    )


def _store_texts(rows: DataFrame, settings: RepeatSettings) -> StoredBlocks:
    schema = StructType.fromDDL("texts array<binary>")
    arrow_schema = to_arrow_schema(
        schema.add("carried", ArrayType(rows.schema["carried"].dataType))
    )

    def pack_blocks(batches):
        for chunk in iter_text_chunks(batches, settings.block_bytes):
            columns = chunk["text"].cast(pa.binary()), chunk["carried"]
            yield pa.record_batch(
                [build_list_array(col, np.array([0, len(col)])) for col in columns],
                arrow_schema,
            )

    return StoredBlocks(
        rows.mapInArrow(pack_blocks, schema), task_count(rows), "text-blocks"
    )


def _search(
    blocks: StoredBlocks,
    settings: RepeatSettings,
    nested: bool,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of each ``piece`` and the repeats that ``start`` in it."""
    annotated_blocks = blocks.with_notes(_find_repeated_runs(blocks, settings)).select(
        "block", "texts", "notes"
    )
    schema = f"{_PIECE_SCHEMA}, block long, at int, size int"
    locations = materialize(
        annotated_blocks.mapInArrow(partial(_identify_pieces, settings), schema)
    )
    pieces = materialize(
        locations.groupBy("piece", "anchor", "n_starts", "left", "size")
        .agg(
            F.count("*").alias("copies"), F.min(F.struct("block", "at")).alias("first")
        )
        .select("*", "first.*")
        .drop("first")
    )
    scan_load = F.sum(settings.scan.share(F.col("size"))).alias("load")
    skewed_anchors = materialize(
        pieces.groupBy("anchor").agg(scan_load).where("load > 1")
    )
    pieces = lookup_join_stored(pieces, skewed_anchors, "anchor", "left")

    def attach_texts(selected_pieces: DataFrame) -> DataFrame:
        source_blocks = blocks.with_notes(selected_pieces.drop("load")).select(
            "texts", "notes"
        )
        return source_blocks.mapInArrow(
            _fetch_pieces, f"{_PIECE_SCHEMA}, copies long, text binary"
        )

    repeats = (
        attach_texts(pieces.where("load IS NULL"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_scan_anchors, settings, nested),
            f"{_SUFFIX_SCHEMA}, {REPEAT_COLUMNS}",
        )
    )
    if not skewed_anchors.isEmpty():
        suffixes = _list_suffixes(
            materialize(attach_texts(pieces.where("load > 1"))), settings, materialize
        )
        skewed_repeats = find_maximal_repeats(
            suffixes, settings.min_length, nested, settings.scan, materialize
        )
        repeats = repeats.union(skewed_repeats)
    repeat_starts = repeats.select(
        "suffix.piece", F.col("suffix.offset").alias("start"), "*"
    )
    return locations.select("piece", "block", "at"), repeat_starts.drop("suffix")


def _find_repeated_runs(blocks: StoredBlocks, settings: RepeatSettings) -> DataFrame:
    """Return the runs whose anchor repeats. Even a frequent anchor has only one row per block."""
    schema = "block long, anchor long, context long, is_again boolean, edges array<int>"
    texts = blocks.read().select("block", "texts")
    anchor_runs = texts.mapInArrow(partial(_emit_anchor_runs, settings), schema)
    anchor_window = Window.partitionBy("anchor")
    is_junction = (
        (F.min("context").over(anchor_window) != F.max("context").over(anchor_window))
        | (F.col("context") == NO_CONTEXT)
        | (F.col("anchor") % _FORCED_JUNCTIONS == 0)
    )
    flagged_runs = anchor_runs.select(
        "block",
        "edges",
        F.when(is_junction, F.col("anchor")).alias("junction"),
        (F.col("is_again") | (F.count("*").over(anchor_window) > 1)).alias(
            "is_repeated"
        ),
    )
    return flagged_runs.where("is_repeated").drop("is_repeated")


def _list_suffixes(
    pieces: DataFrame, settings: RepeatSettings, materialize: Materializer
) -> DataFrame:
    """Materialize a row per suffix that :func:`_scan_anchors` would sort if they fit in a task."""

    def emit_windows(batches):
        for chunk in iter_text_chunks(batches, _SCAN_CHUNK_BYTES):
            piece_indices, offsets, hashes, left_bytes = _extract_windows(
                chunk, settings.min_length
            )
            columns = {
                name: chunk[name].take(piece_indices) for name in ("piece", "copies")
            }
            columns |= {
                "offset": offsets.astype(np.int32),
                "window": hashes,
                "left": left_bytes,
            }
            yield pa.record_batch(columns)

    def emit_suffixes(batches):
        for chunk in iter_text_chunks(batches, _SCAN_CHUNK_BYTES):
            offsets, list_offsets = flatten_list_array(chunk["offsets"])
            piece_indices = offsets_to_parent_indices(list_offsets)
            texts, suffix_ranks, left_bytes = _extract_suffixes(
                chunk, piece_indices, offsets, settings.min_length
            )
            texts = pa.array(texts, pa.binary())
            copies = chunk["copies"].take(piece_indices)
            rows = pa.record_batch(
                {
                    "suffix": _build_suffix_keys(chunk, piece_indices, offsets),
                    "left": left_bytes,
                }
            )
            rows = rows.append_column("copies", copies)
            for start in range(0, len(rows), settings.scan.rows):
                row_slice = slice(start, start + settings.scan.rows)
                yield rows[row_slice].append_column(
                    "text", texts.take(suffix_ranks[row_slice])
                )

    window_schema = "piece binary, copies long, offset int, window long, left int"
    windows = pieces.mapInArrow(emit_windows, window_schema)
    is_candidate = (
        f"(min(left) < max(left) OR max(left) = {LEFT_DIVERSE}) AND sum(copies) > 1"
    )
    window_flags = windows.groupBy("window").agg(
        F.expr(is_candidate).alias("is_opening")
    )
    candidates = lookup_join_stored(
        windows,
        materialize(window_flags.where("is_opening").select("window")),
        "window",
    )
    starts = candidates.groupBy("piece").agg(
        F.sort_array(F.collect_list("offset")).alias("offsets")
    )
    output_schema = f"{_SUFFIX_SCHEMA}, left int, copies long, text binary"
    return materialize(
        pieces.join(starts, "piece").mapInArrow(emit_suffixes, output_schema)
    )


def _merge_repeat_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent repeat spans in each piece to limit the rows per copy."""
    piece_window = Window.partitionBy("piece").orderBy("start", "length")
    preceding_rows = piece_window.rowsBetween(Window.unboundedPreceding, -1)
    spans = repeats.selectExpr("piece", "start", "length", "start + length AS end")
    flagged_spans = spans.withColumn(
        "is_apart", F.col("start") > F.max("end").over(preceding_rows)
    )
    return (
        flagged_spans.withColumn("span", F.count_if("is_apart").over(piece_window))
        .groupBy("piece", "span")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
        )
        .drop("span")
    )


def _expand_to_occurrences(
    locations: DataFrame, matches: DataFrame, materialize: Materializer
) -> DataFrame:
    """Expand each piece's matches to all its locations, with offsets relative to the ``block``."""
    match_list = F.collect_list(F.struct(*matches.drop("piece").columns)).alias("found")
    joined = lookup_join_stored(
        locations, materialize(matches.groupBy("piece").agg(match_list)), "piece"
    )
    occurrences = joined.select("block", "at", F.inline("found"))
    return occurrences.withColumn("start", F.expr("bigint(at) + start")).drop("at")


def _iter_blocks(
    batches: Iterable,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block's row, concatenated text bytes and text offsets."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch[i : i + 1], *flatten_binary_array(batch["texts"][i].values)


def _read_block_notes(block: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(block["notes"].flatten())


def _emit_anchor_runs(
    settings: RepeatSettings, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Emit the run boundaries (``edges``) and any shared context for each block and anchor."""
    for block, data, offsets in _iter_blocks(batches):
        runs = find_runs(data, offsets, settings.min_length)
        order = np.argsort(runs["anchor"])
        group_offsets = run_offsets(runs["anchor"][order])
        contexts = runs["context"][order]
        group_starts = group_offsets[:-1]
        same_context = np.minimum.reduceat(
            contexts, group_starts
        ) == np.maximum.reduceat(contexts, group_starts)
        boundaries = (
            np.column_stack([runs["start"], runs["end"]])[order]
            .ravel()
            .astype(np.int32)
        )
        columns = {
            "block": pa.repeat(block["block"][0], len(group_starts)),
            "anchor": runs["anchor"][order[group_starts]],
            "context": np.where(same_context, contexts[group_starts], NO_CONTEXT),
            "is_again": (np.diff(group_offsets) > 1)
            | runs["is_periodic"][order[group_starts]],
            "edges": build_list_array(boundaries, 2 * group_offsets),
        }
        yield pa.record_batch(columns)


def _identify_pieces(
    settings: RepeatSettings, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    for block, data, offsets in _iter_blocks(batches):
        runs = _read_block_notes(block)
        boundaries, list_offsets = flatten_list_array(runs["edges"])
        order = np.argsort(boundaries[::2])
        run_starts = boundaries[::2][order]
        run_ends = boundaries[1::2][order]
        anchors = runs["junction"].take(
            offsets_to_parent_indices(list_offsets // 2)[order]
        )
        is_junction = as_numpy(anchors.is_valid())
        piece_ends, is_continuation = compute_piece_boundaries(
            run_starts, run_ends, is_junction, settings.reach
        )

        starts, sizes = (
            run_starts[is_junction],
            piece_ends - run_starts[is_junction] + settings.min_length - 1,
        )
        left_bytes = np.where(
            is_continuation | np.isin(starts, offsets),
            LEFT_DIVERSE,
            data[starts - 1].astype(np.int32),
        )
        hashes = (
            xxhash.xxh3_128_digest(data[start : start + length], seed=left_byte)
            for start, length, left_byte in zip(
                starts.tolist(), sizes.tolist(), left_bytes.tolist()
            )
        )
        columns = {
            "piece": pa.array(hashes, pa.binary()),
            "anchor": anchors.drop_null(),
            "n_starts": run_ends[is_junction] - starts,
            "left": left_bytes,
            "block": pa.repeat(block["block"][0], len(starts)),
            "at": starts,
            "size": sizes,
        }
        yield pa.record_batch(columns)


def _fetch_pieces(batches: Iterable) -> Iterator[pa.RecordBatch]:
    for block, data, _ in _iter_blocks(batches):
        pieces = _read_block_notes(block)
        locations = zip(pieces["at"].to_pylist(), pieces["size"].to_pylist())
        texts = pa.array(
            (data[start : start + size].tobytes() for start, size in locations),
            pa.binary(),
        )
        metadata = pieces.select(["piece", "anchor", "n_starts", "left", "copies"])
        yield metadata.append_column("text", texts)


def _scan_anchors(
    settings: RepeatSettings, nested: bool, batches: Iterable
) -> Iterator:
    """Sort and scan the suffixes whose first window repeats with different preceding bytes."""
    for pieces in iter_group_chunks(batches, "anchor", _SCAN_CHUNK_BYTES):
        piece_indices, offsets, hashes, left_bytes = _extract_windows(
            pieces, settings.min_length
        )
        buckets, distinct_hashes = pd.factorize(hashes)
        copies = as_numpy(pieces["copies"])[piece_indices]
        left_bytes, counts = _aggregate_by_slot(
            buckets, len(distinct_hashes), left_bytes, copies
        )
        candidates = np.flatnonzero(
            ((left_bytes == LEFT_DIVERSE) & (counts > 1))[buckets]
        )
        piece_indices = piece_indices[candidates]
        offsets = offsets[candidates]

        texts, suffix_ranks, left_bytes = _extract_suffixes(
            pieces, piece_indices, offsets, settings.min_length
        )
        left_bytes, counts = _aggregate_by_slot(
            suffix_ranks, len(texts), left_bytes, copies[candidates]
        )
        tree = LcpIntervalTree.scan(texts, left_bytes, counts, settings.min_length)
        member_ranks, intervals = tree.members(tree.is_maximal_repeat(), nested)
        indices_by_rank = build_list_array(
            np.argsort(suffix_ranks),
            lengths_to_offsets(np.bincount(suffix_ranks, minlength=len(texts))),
        )
        match_indices, list_offsets = flatten_list_array(
            indices_by_rank.take(member_ranks)
        )
        suffixes = _build_suffix_keys(
            pieces, piece_indices[match_indices], offsets[match_indices]
        )
        yield pa.record_batch(
            {
                "suffix": suffixes,
                **tree.describe(intervals[offsets_to_parent_indices(list_offsets)]),
            }
        )


def _extract_windows(pieces: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return the piece index, offset, hash and preceding byte per window in each piece's own run."""
    data, piece_offsets = flatten_binary_array(pieces["text"])
    n_starts = as_numpy(pieces["n_starts"])
    boundaries = np.column_stack(
        [piece_offsets[:-1], piece_offsets[:-1] + n_starts + length - 1]
    ).ravel()
    run_bytes, run_starts = flatten_binary_array(
        build_binary_array(data, boundaries)[::2]
    )
    piece_indices = offsets_to_parent_indices(lengths_to_offsets(n_starts))
    offsets = positions_in_runs(piece_indices)
    hashes = hash_substrings(run_bytes, length)[
        run_starts[piece_indices] + offsets
    ].view(np.int64)
    return (
        piece_indices,
        offsets,
        hashes,
        _get_preceding_bytes(pieces, piece_indices, offsets),
    )


def _get_preceding_bytes(
    pieces: pa.RecordBatch, piece_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    data, piece_offsets = flatten_binary_array(pieces["text"])
    return np.where(
        offsets,
        data[piece_offsets[piece_indices] + offsets - 1],
        as_numpy(pieces["left"])[piece_indices],
    )


def _extract_suffixes(
    pieces: pa.RecordBatch, piece_indices: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the sorted distinct suffixes, plus the suffix rank and preceding byte at each offset.

    Only periodic runs have more than ``length`` offsets. In those, a suffix is truncated where the
    one ``length`` entries later continues it, so the total size is not quadratic in the run length.
    """
    data, piece_offsets = flatten_binary_array(pieces["text"])
    starts = piece_offsets[piece_indices] + offsets
    ends = piece_offsets[piece_indices + 1]
    left_bytes = _get_preceding_bytes(pieces, piece_indices, offsets)
    truncated = np.flatnonzero(piece_indices[length:] == piece_indices[:-length])
    ends[truncated], left_bytes[truncated + length] = (
        starts[truncated + length] + length - 1,
        LEFT_DIVERSE,
    )
    buffer, suffix_to_id = data.tobytes(), {}
    id_iter = (
        suffix_to_id.setdefault(buffer[start:end], len(suffix_to_id))
        for start, end in zip(starts, ends)
    )
    suffix_ids = np.fromiter(id_iter, np.int64, len(starts))
    texts = sorted(suffix_to_id)
    return (
        texts,
        np.argsort([suffix_to_id[text] for text in texts])[suffix_ids],
        left_bytes,
    )


def _aggregate_by_slot(
    slots: np.ndarray, n_slots: int, left_bytes: np.ndarray, copies: np.ndarray
) -> tuple:
    """Return each slot's preceding byte (``LEFT_DIVERSE`` if entries differ) and total copies."""
    common_bytes = np.zeros(n_slots, np.int32)
    common_bytes[slots] = left_bytes
    common_bytes[slots[common_bytes[slots] != left_bytes]] = LEFT_DIVERSE
    return common_bytes, np.bincount(slots, copies, n_slots).astype(np.int64)


def _build_suffix_keys(
    pieces: pa.RecordBatch, piece_indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    fields = [pieces["piece"].take(piece_indices), offsets.astype(np.int32)]
    return pa.StructArray.from_arrays(fields, ["piece", "offset"])


def _locate_occurrences(batches: Iterable) -> Iterator[pa.RecordBatch]:
    for block, _, offsets in _iter_blocks(batches):
        occurrences = _read_block_notes(block)
        starts = as_numpy(occurrences["start"])
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        keys = block["carried"].flatten().field("key").take(doc_indices)
        keyed_occurrences = occurrences.drop_columns("start").append_column("key", keys)
        yield keyed_occurrences.append_column(
            "start", pa.array(starts - offsets[doc_indices])
        )


def _remove_spans(batches: Iterable) -> Iterator[pa.RecordBatch]:
    for block, data, offsets in _iter_blocks(batches):
        spans = _read_block_notes(block).sort_by("start")
        starts = as_numpy(spans["start"])
        max_ends = np.maximum.accumulate(starts + as_numpy(spans["length"]))
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        has_gap = np.append(False, starts[1:] > max_ends[:-1])[: len(starts)]
        group_offsets = run_offsets(doc_indices, np.cumsum(has_gap))
        starts = starts[group_offsets[:-1]]
        ends = max_ends[group_offsets[1:] - 1]
        doc_indices = doc_indices[group_offsets[:-1]]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        deduped_texts = build_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        relative_bounds = [starts - offsets[doc_indices], ends - offsets[doc_indices]]
        removed_spans = build_list_array(
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), span_offsets
        )
        columns = {"kept": deduped_texts.cast(pa.binary()), "removed": removed_spans}
        yield pa.record_batch(columns | {"carried": block["carried"].flatten()})
