"""Reader for the bulk export: ZIP archives that each contain one CSV file with a header row."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gravamen.errors import GateFailed
from gravamen.functions.csv_text import null_if_missing
from gravamen.functions.sql import aliased_exprs
from gravamen.operators.frames import create_local_df
from gravamen.operators.joins import lookup_join_stored
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources import unzip
from gravamen.sources.csv_splits import parse_pieces
from gravamen.sources.landed import (
    CHUNK_BYTES,
    coalesce_batches,
    list_files,
    read_splits,
)
from gravamen.storage.files import Folder
from gravamen.storage.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    Materializer,
    scratch_table,
    temporary_tables,
)

log = logging.getLogger(__name__)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ZIP files under ``folder`` as an archive table, with IDs assigned in name order.

    Archive contents are not loaded into rows. Each non-empty archive has a ``zip_uri`` from which
    its task streams it.
    """
    rows = [
        (
            archive_id,
            file.name,
            file.modified_at,
            None,
            file.uri if file.length else None,
            file.length,
        )
        for archive_id, file in enumerate(
            list_files(spark, folder, "*.[zZ][iI][pP]"), 1
        )
    ]
    base_schema = (
        "archive_id long, archive_name string, fetched_at timestamp, zip_bytes binary"
    )
    return create_local_df(
        spark, rows, f"{base_schema}, zip_uri string, zip_length long"
    )


@dataclass(frozen=True)
class ExportSummary:
    """Archive and record counts for an export. ``unusable`` counts archives by failure reason."""

    usable_archives: int
    records: int
    unusable: dict[str, int]


class BulkExport:
    """The records extracted from an archive table, with each archive's validation status."""

    def __init__(self, unpacked_df: DataFrame, fields: Sequence[str]) -> None:
        self._unpacked = unpacked_df
        self._fields = tuple(fields)

    @classmethod
    def of(
        cls,
        archives_df: DataFrame,
        fields: Sequence[str] = COMPLAINT_FIELDS,
        piece_bytes: int = CHUNK_BYTES,
    ) -> BulkExport:
        """Unpack lazily, keeping only ``fields``. Members larger than ``piece_bytes`` are split.

        An archive needs all sixteen fields to be usable, regardless of which are selected.
        """
        unpacker = unzip.ArchiveUnpacker(tuple(fields), piece_bytes)
        schema = unzip.unpacked_schema(fields)

        def unpack_rows(batches):
            for batch in batches:
                for archive_id, content in zip(
                    batch["archive_id"].to_pylist(), batch["zip_bytes"]
                ):
                    outputs = unpacker.from_bytes(content.as_py() or b"")
                    yield from ((archive_id, output) for output in outputs)

        is_file_listing = "zip_uri" in archives_df.columns
        inline_df = (
            archives_df.where("zip_uri IS NULL") if is_file_listing else archives_df
        )
        unpacked_df = inline_df.select("archive_id", "zip_bytes").mapInArrow(
            lambda batches: coalesce_batches(unpack_rows(batches), schema),
            from_arrow_schema(schema),
        )
        if is_file_listing:
            unpacked_df = unpacked_df.union(_unpack_files(archives_df, unpacker))
        return cls(unpacked_df, fields)

    def stored(
        self, predicate: Column | None = None, store: Materializer | None = None
    ) -> BulkExport:
        """Unpack once and materialize to Parquet, parsing fragments of large members in parallel.

        If ``predicate`` is given, only matching records are stored. The per-archive counts still
        include all records.
        """
        predicate = F.lit(True) if predicate is None else predicate
        store = store or partial(scratch_table, purpose="unpacked-export")
        is_fragment = F.isnotnull("_header")
        filtered_df = self._unpacked.where(
            is_fragment | F.isnotnull("status") | predicate
        )
        unpacked_df = store(
            filtered_df.withColumn("is_piece", is_fragment), **LARGE_ROW_WRITE_OPTIONS
        )
        result_df = unpacked_df.where("NOT is_piece").drop(
            "is_piece", "_header", "_content"
        )
        if not (fragments_df := unpacked_df.where("is_piece")).isEmpty():
            valid_df = lookup_join_stored(
                fragments_df, result_df.where("status = 'ok'").select("_file"), "_file"
            )
            parsed_df = store(parse_pieces(valid_df, self._fields).where(predicate))
            result_df = result_df.unionByName(parsed_df, allowMissingColumns=True)
        return BulkExport(result_df, self._fields)

    @contextmanager
    def stored_briefly(self) -> Iterator[BulkExport]:
        """Materialize the export to temporary files, deleted when the ``with`` block exits."""
        with temporary_tables(self._unpacked.sparkSession, "unpacked-export") as store:
            yield self.stored(store=store)

    def records(self) -> DataFrame:
        """Return all data records from usable archives, with ``archive_id`` and ``record_no``.

        If the export hasn't been materialized with :meth:`stored`, it is unpacked on each call.
        """
        unpacked_df = (
            self.stored() if "_content" in self._unpacked.columns else self
        )._unpacked
        return (
            unpacked_df.where("status IS NULL")
            .selectExpr("_file AS archive_id", "_record_no AS record_no", *self._fields)
            .withColumns({name: null_if_missing(name) for name in self._fields})
        )

    def verdicts(self) -> DataFrame:
        """Return one row per archive with its status: ok, unreadable, no_csv or missing_columns."""
        return self._unpacked.where("status IS NOT NULL").selectExpr(
            "_file AS archive_id",
            "status",
            "member_name",
            "missing_columns",
            "record_count",
        )

    def check(self, strict: bool = False) -> ExportSummary:
        """Report unusable archives and all missing columns. Raise instead of warn if ``strict``."""
        reason = F.concat_ws(": ", "status", "missing_columns").alias("reason")
        reason_counts = (
            self.verdicts()
            .groupBy(reason)
            .agg(*aliased_exprs(archives="count(*)", records="sum(record_count)"))
            .collect()
        )
        unusable = {row.reason: row.archives for row in sorted(reason_counts)}
        usable_count = unusable.pop("ok", 0)
        if unusable and strict:
            raise GateFailed(f"the export has unusable archives: {unusable}")
        if unusable:
            log.warning("Skipping unusable archives: %s", unusable)
        return ExportSummary(
            usable_count, sum(row.records for row in reason_counts), unusable
        )


def _unpack_files(listing_df: DataFrame, unpacker: unzip.ArchiveUnpacker) -> DataFrame:
    spark, csv_members = listing_df.sparkSession, {}
    files_df = listing_df.where("zip_uri IS NOT NULL").withColumn(
        "_file", F.xxhash64("zip_uri")
    )
    file_rows = files_df.select("zip_uri", "zip_length", "_file").collect()
    for uri, length, file_key in file_rows:
        if length > unzip.IN_MEMORY_BYTES:
            folder, _, name = unquote(uri).rpartition("/")
            with Folder(spark, folder).open(name) as file:
                csv_members[file_key] = unzip.find_csv_member(file)
    reader = partial(unpacker.from_stream, csv_members)
    schema = unzip.unpacked_schema(unpacker.fields)
    unpacked_df = read_splits(
        spark, [file.zip_uri for file in file_rows], reader, schema, divide=False
    )
    joined_df = lookup_join_stored(
        unpacked_df, files_df.select("_file", "archive_id"), "_file"
    )
    return joined_df.withColumn("_file", F.col("archive_id")).drop("archive_id")
