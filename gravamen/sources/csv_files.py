"""Read and write CSV files with a header row. Values may contain commas, quotes and newlines."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.errors import BadSettings, MissingColumnsError, MissingInputError
from gravamen.functions.csv_text import NULL_VALUES, null_if_missing
from gravamen.sources.csv_splits import read_csv_files
from gravamen.storage.files import Folder
from gravamen.storage.journal import Journal

# Spark's defaults would trim values and treat a backslash as an escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Most readers can't split multiline CSV files, so cap the size of each file.
MAX_RECORDS_PER_FILE = 100_000
_EXPORT_MARKER_FILE = "_export.json"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder as CSV with headers, preserving row order and whitespace."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).csv(path)


def read_native_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` with Spark's built-in CSV reader, loading all columns as strings."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        str(path)
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    null_cells: Sequence[str] = NULL_VALUES,
    reread: bool = False,
) -> DataFrame:
    """Read ``columns`` from a CSV file or folder as raw strings.

    Files are read eagerly, and even a single file uses all cores; see :func:`read_csv_files`.
    Raises if the path doesn't exist or any header lacks a column, listing all missing columns.
    """
    if not Folder(spark, path).exists():
        raise MissingInputError(f"{path} does not exist")
    content = read_csv_files(
        spark, spark.read.text(str(path)).inputFiles(), columns, reread
    )
    presence_df = content.headers.agg(
        *(F.every(F.array_contains("_header", c)) for c in columns)
    )
    if missing := sorted(
        name for name, is_present in zip(columns, presence_df.first()) if not is_present
    ):
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    return content.records.select(
        *(null_if_missing(c, null_cells).alias(c) for c in columns)
    )


class CsvExport:
    """A folder at a fixed ``path`` containing only the current export, readable by any CSV reader.

    A new export is staged under the hidden sibling folder ``_<name>.versions`` and swapped in once
    complete. The previous export is kept there until a retention job removes it.

    Each swap is journaled first, then applied as two renames. If a job fails between them,
    :meth:`read` still finds the new export, and the next writer completes the swap before anything
    else. This requires a file system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent, self._name = Folder(spark, self.path).parent_and_name()
        self._swaps = Journal(
            spark, f"{self._parent.path}/_{self._name}.versions/_swaps"
        )

    def exists(self) -> bool:
        return self._parent.exists(
            f"{self._unswapped() or self._name}/{_EXPORT_MARKER_FILE}"
        )

    def read(self, reread: bool = False) -> DataFrame:
        """Read the current export as string columns, treating empty values as null."""
        if not self.exists():
            raise MissingInputError(f"nothing has been exported to {self.path}")
        current_dir = self._unswapped() or self._name
        columns = self._parent.read_json(f"{current_dir}/{_EXPORT_MARKER_FILE}")[
            "columns"
        ]
        return scan_csv(
            self.spark, f"{self._parent.path}/{current_dir}", columns, (), reread
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the export with ``df``. If the job fails, the previous export is preserved."""
        self.swap_in(self.prepare(df))

    def prepare(self, df: DataFrame) -> str:
        """Write ``df`` to a staging folder and return the version to pass to :meth:`swap_in`."""
        self.finish_swap()
        if not self.exists() and self._parent.names(self._name):
            raise BadSettings(f"{self.path} holds something other than an export")
        version = f"_{self._name}.versions/{uuid.uuid4().hex}"
        write_csv(df, f"{self._parent.path}/{version}")
        self._parent.create_json(
            f"{version}/{_EXPORT_MARKER_FILE}", {"columns": df.columns}
        )
        return version

    def swap_in(self, version: str) -> None:
        """Publish a staged version as the current export, unless it was already published."""
        self.finish_swap()
        if self._parent.exists(version):
            self._swaps.add({"version": version})
            self.finish_swap()

    def finish_swap(self) -> None:
        """Complete the last journaled swap if it is still pending."""
        if version := self._unswapped():
            if self._parent.exists(self._name):
                self._parent.reveal(self._name, f"{version}-superseded")
            self._parent.reveal(version, self._name)

    def _unswapped(self) -> str | None:
        version = self._swaps.last().get("version")
        return version if version and self._parent.exists(version) else None


class ExportSet:
    """Related exports in one ``folder``, committed together by a single journal entry."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._swaps = Journal(spark, f"{folder}/_swaps")

    def export(self, name: str) -> CsvExport:
        return CsvExport(self._spark, f"{self._folder}/{name}")

    def swap_in(self, versions: Mapping[str, str]) -> None:
        """Publish the staged ``versions``, keyed by export name."""
        self._swaps.add(versions)
        self.finish_swaps()

    def finish_swaps(self) -> None:
        """Complete the last commit if an interrupted job left a mix of old and new exports."""
        for name, version in self._swaps.last().items():
            self.export(name).swap_in(version)
