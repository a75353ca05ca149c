"""Read and write CSV snapshots, the dated extracts used by the loader and the narrative job.

A snapshot is a CSV file or a folder of CSV files. Readers take a table with one row per file
(``schemas.SNAPSHOT_FILES``), either landed directly or built from a folder listing. A listed file
has a ``csv_uri`` instead of inline text, and is read from that URI once, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.errors import MissingInputError
from gravamen.functions.csv_text import (
    split_csv_record,
    parse_csv_header,
    csv_records,
    parse_csv_value,
    null_if_missing,
)
from gravamen.functions.sql import (
    prevent_filter_pushdown,
    literal,
    sql_literals,
    aliased_exprs,
)
from gravamen.operators.frames import create_local_df
from gravamen.operators.joins import lookup_join_stored
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources import landed
from gravamen.sources.csv_files import write_csv
from gravamen.sources.csv_splits import read_csv_files, stream_csv_files
from gravamen.storage.files import Folder, new_pending_name

NAME_PREFIX = "complaints_raw_"
NAME_SUFFIX = ".csv"


def list_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the CSV files in ``folder``. Files in a subfolder form one snapshot."""
    schema = "name string, at timestamp, uri string, length long"
    return create_local_df(
        spark, landed.list_files(spark, folder, "*.csv"), schema
    ).selectExpr(
        "xxhash64(name) AS file_id",
        "substring_index(name, '/', 1) AS snapshot_name",
        "at AS modified_at",
        "IF(length > 0, uri, NULL) AS csv_uri",
        "length AS csv_length",
    )


@dataclass(frozen=True)
class SnapshotContent:
    """The parsed content of a set of snapshot files.

    ``records`` has one row per data record, with its file, ``record_no`` and raw string fields.
    Fields are resolved by name against each file's header, and are null if missing from the header
    or record. ``missing_fields`` has one row per snapshot and ``field`` missing from a header.
    """

    records: DataFrame
    missing_fields: DataFrame


def read_snapshots(
    files: DataFrame, fields: Sequence[str] = COMPLAINT_FIELDS, reread: bool = False
) -> SnapshotContent:
    """Parse snapshot ``files``. Listed files are read eagerly; see :func:`read_csv_files`."""
    if is_file_listing(files):
        records, files_with_header = _read_listed_files(files, fields, reread)
    else:
        files_with_header = files.withColumn("header", parse_csv_header("csv_text"))
        records = _parse_inline_csv(files_with_header, fields)
    missing = F.array_except(F.expr(f"array({sql_literals(fields)})"), "header")
    missing_df = files_with_header.select(
        "snapshot_name", F.explode(missing).alias("field")
    ).distinct()
    return SnapshotContent(records, missing_df)


def snapshot_records(
    files: DataFrame, fields: Sequence[str] = COMPLAINT_FIELDS
) -> DataFrame:
    """Return the ``records`` of :func:`read_snapshots`, lazily if all listed files are small."""
    if is_file_listing(files):
        file_sizes = dict(files.select("csv_uri", "csv_length").dropna().collect())
        if max(file_sizes.values(), default=0) <= landed.CHUNK_BYTES:
            return _with_file_metadata(
                stream_csv_files(files.sparkSession, file_sizes, fields), files
            )
    return read_snapshots(files, fields).records


def is_file_listing(files: DataFrame) -> bool:
    return "csv_uri" in files.columns


def snapshot_history(files: DataFrame) -> DataFrame:
    """Return one row per validly named snapshot, with its last write time in epoch microseconds."""
    return (
        files.filter(
            f"startswith(snapshot_name, '{NAME_PREFIX}') "
            f"AND endswith(snapshot_name, '{NAME_SUFFIX}')"
        )
        .groupBy("snapshot_name")
        .agg(*aliased_exprs(written_at="unix_micros(max(modified_at))"))
    )


def recent_snapshot_names(files: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` names, most recently written first (not necessarily name order)."""
    history = snapshot_history(files).orderBy(
        F.desc("written_at"), F.desc("snapshot_name")
    )
    return [snapshot.snapshot_name for snapshot in history.take(limit)]


def latest_snapshot_name(files: DataFrame) -> str:
    """Return the name of the most recently written snapshot, or raise if there is none."""
    names = recent_snapshot_names(files, 1)
    if not names:
        raise MissingInputError(
            f"there is no snapshot named {NAME_PREFIX}*{NAME_SUFFIX}"
        )
    return names[0]


def filter_snapshot_files(files: DataFrame, *names: str) -> DataFrame:
    """Return the files that belong to the named snapshots."""
    return files.filter(F.col("snapshot_name").isin(list(names)))


def write_snapshot(
    complaints: DataFrame, folder: str, taken_at: datetime | None = None
) -> str:
    """Write a snapshot of the sixteen complaint fields to ``folder`` and return its name.

    The snapshot becomes visible only once complete, and never overwrites an existing one.
    """
    root = Folder(complaints.sparkSession, folder)
    pending = new_pending_name()
    write_csv(complaints.select(*COMPLAINT_FIELDS), f"{root.path}/{pending}")
    taken_at = taken_at or datetime.now(timezone.utc)
    while root.exists(name := f"{NAME_PREFIX}{taken_at:%Y%m%d_%H%M%S}{NAME_SUFFIX}"):
        taken_at += timedelta(seconds=1)
    root.reveal(pending, name)
    return name


def _parse_inline_csv(files_with_header: DataFrame, fields: Sequence[str]) -> DataFrame:
    indices_sql = ", ".join(
        f"array_position(header, {literal(name)}) - 1" for name in fields
    )
    field_exprs = {name: f"get(cells, places[{i}])" for i, name in enumerate(fields)}
    return (
        files_with_header.withColumn(
            "places", F.expr(f"CAST(array({indices_sql}) AS ARRAY<INT>)")
        )
        .select("*", F.posexplode(csv_records("csv_text")).alias("record_no", "record"))
        .filter("record_no > 0")
        .withColumn("cells", prevent_filter_pushdown(split_csv_record("record")))
        .select("file_id", "snapshot_name", "record_no", *aliased_exprs(**field_exprs))
        .withColumns({name: parse_csv_value(name) for name in fields})
    )


def _read_listed_files(
    files: DataFrame, fields: Sequence[str], reread: bool
) -> tuple[DataFrame, ...]:
    """Return the parsed records, and the file metadata with a ``header`` column."""
    uris = [uri for (uri,) in files.select("csv_uri").dropna().collect()]
    content = read_csv_files(files.sparkSession, uris, fields, reread)
    files_with_header = _file_metadata(files).join(content.headers, "_file", "left")
    header = F.coalesce("_header", F.array())
    return _with_file_metadata(content.records, files), files_with_header.withColumn(
        "header", header
    )


def _file_metadata(files: DataFrame) -> DataFrame:
    return files.selectExpr("xxhash64(csv_uri) AS _file", "file_id", "snapshot_name")


def _with_file_metadata(records: DataFrame, files: DataFrame) -> DataFrame:
    return lookup_join_stored(records, _file_metadata(files), "_file").select(
        "file_id",
        "snapshot_name",
        F.col("_record_no").alias("record_no"),
        *(
            null_if_missing(name).alias(name)
            for name in records.drop("_file", "_record_no").columns
        ),
    )
