"""Versioned tables with atomic commits, using the write-audit-publish pattern.

Spark's overwrite mode deletes the old data before the new data is committed. Here every write
goes to a new folder and becomes visible once its manifest is published. A failed audit or an
interrupted job therefore leaves the previous version intact, and active readers keep their files::

    <table>/_data/table_version=0000000001-<random>/part-*.parquet
    <table>/_data/table_version=0000000002-<random>/part-*.parquet
    <table>/_versions/0000000002.json    manifest listing the current data folders

Readers skip names that start with an underscore, so a direct read of ``<table>`` can't mix versions
or expose rows that failed an audit. Other tools access tables via :mod:`gravamen.storage.catalog`.

Nothing is ever deleted; :meth:`Table.unused_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from gravamen.errors import MissingInputError
from gravamen.functions.sql import identifier
from gravamen.storage.buckets import BucketSpec
from gravamen.storage.files import Folder
from gravamen.storage.journal import Journal

VERSION_COLUMN = "table_version"
_BUCKET = "_bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32

Audit = Callable[[DataFrame], object]


@dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table. Version 0 means that the table doesn't exist yet."""

    number: int = 0
    schema: dict[str, Any] | None = None
    # Maps each partition to its data folder.
    folders: dict[str, str] = field(default_factory=dict)
    # ID of the batch that produced this version, so a restarted job can tell it was committed.
    batch: str | None = None
    # Bucketing metadata, in a format defined by the writer.
    layout: dict[str, Any] | None = None


@dataclass(frozen=True)
class BucketedWrite:
    """Options for a bucketed write: bucket spec, approximate task count and ``layout`` metadata.

    The ``hidden`` columns are stored for joins but excluded from the table schema.
    """

    buckets: BucketSpec
    tasks: int
    layout: dict[str, Any]
    hidden: Sequence[str] = ()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures them.

    Otherwise Spark sorts and spills all of a task's rows, even if they span only a few partitions.
    """
    is_unset = spark.conf.get(_OPEN_FILES_SETTING, None) is None
    if is_unset:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_OPEN_FILES_SETTING)


class Table:
    """A versioned Parquet table at ``path``, optionally partitioned by one column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.data = Folder(spark, f"{self.path}/_data")
        self._last_scan: tuple[list[str], DataFrame] | None = None
        self._versions = Journal(spark, f"{self.path}/_versions")

    def version(self) -> TableVersion:
        number = len(self._versions)
        return (
            TableVersion(**self._versions.entry(number)) if number else TableVersion()
        )

    def exists(self) -> bool:
        return len(self._versions) > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is unaffected by later writes."""
        version = self.version()
        if not version.number:
            raise MissingInputError(f"nothing has been published at {self.path}")
        return self._scan(
            StructType.fromJson(version.schema), list(version.folders.values())
        )

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` produced the current version."""
        return self.version().batch == batch

    def count(self) -> int:
        """Return the number of published rows, or 0 if the table doesn't exist yet."""
        return self.read().count() if self.exists() else 0

    def replace(
        self,
        df: DataFrame,
        audit: Audit | None = None,
        batch: str | None = None,
        bucketed: BucketedWrite | None = None,
    ) -> None:
        """Overwrite the table with ``df``. ``audit`` gets the written rows and raises to reject them."""
        base_version = self.version()
        folders = self._write(df, base_version, bucketed)
        schema = df.drop(*bucketed.hidden).schema if bucketed else df.schema
        if audit:
            audit(self._scan(schema, list(folders.values())))
        layout = bucketed and bucketed.layout
        self._publish(
            TableVersion(
                base_version.number + 1, schema.jsonValue(), folders, batch, layout
            )
        )

    def replace_partitions(
        self,
        df: DataFrame,
        batch: str | None = None,
        partitions_to_drop: Iterable[date | None] = (),
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others in ``partitions_to_drop``.

        The remaining partitions keep their files. Pass ``gather=False`` to skip the shuffle when
        the rows are already clustered by partition.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        base_version = self.version()
        dropped = {
            f"{self.partition_by}={value or _NULL_PARTITION}"
            for value in partitions_to_drop
        }
        retained = {
            name: folder
            for name, folder in base_version.folders.items()
            if name not in dropped
        }
        folders = retained | self._write(df, base_version, gather=gather)
        self._publish(
            TableVersion(base_version.number + 1, df.schema.jsonValue(), folders, batch)
        )

    def current_folders(self) -> list[str]:
        """Return the current data folders, for tools that read the files without this library."""
        return [
            f"{self.data.path}/{folder}" for folder in self.version().folders.values()
        ]

    def location(self) -> str:
        """Return the single data folder of a table written by :meth:`replace`."""
        (version_folder,) = {
            folder.split("/")[0] for folder in self.version().folders.values()
        }
        return f"{self.data.path}/{version_folder}"

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned folders, safe to delete once no job is reading or writing."""
        referenced = {
            folder.split("/")[0] for folder in self.version().folders.values()
        }
        version_folders = (
            name for name in self.data.names() if name.startswith(f"{VERSION_COLUMN}=")
        )
        return [
            f"{self.data.path}/{name}"
            for name in version_folders
            if name not in referenced
        ]

    def _write(
        self,
        df: DataFrame,
        base_version: TableVersion,
        bucketed: BucketedWrite | None = None,
        gather: bool = True,
    ) -> dict[str, str]:
        """Write ``df`` to a new version folder and return its data folders by partition.

        The rebalance hint clusters rows by partition and bucket and splits only large groups, so
        the file count scales with the data size rather than the number of upstream tasks.
        """
        name = (
            f"{VERSION_COLUMN}={base_version.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        )
        path = f"{self.data.path}/{name}"
        partition_columns = filter(None, [self.partition_by])
        if bucketed:
            with_bucket_id = df.withColumn(_BUCKET, bucketed.buckets.number())
            output_df = with_bucket_id.hint(
                "rebalance", bucketed.tasks, *partition_columns, _BUCKET
            )
            bucketed.buckets.write(output_df.drop(_BUCKET), path, self.partition_by)
        else:
            output_df = (
                df.hint("rebalance", *partition_columns)
                if self.partition_by and gather
                else df
            )
            output_df.write.parquet(path, partitionBy=self.partition_by)
        if not self.partition_by:
            return {"all": name}
        partitions = {
            partition: f"{name}/{partition}" for partition in self.data.names(name)
        }
        return partitions or {"none": name}

    def _publish(self, version: TableVersion) -> None:
        self._versions.add(asdict(version), version.number)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, reusing the last file listing if they match. Data folders are immutable."""
        cached_scan = self._last_scan
        if not cached_scan or cached_scan[0] != list(folders):
            cached_scan = self._last_scan = list(folders), self._list(schema, folders)
        return cached_scan[1]

    def _list(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        read_schema = StructType(list(schema)).add(VERSION_COLUMN, StringType())
        reader = self.spark.read.schema(read_schema).option("basePath", self.data.path)
        df = reader.parquet(*(f"{self.data.path}/{folder}" for folder in folders))
        return df.selectExpr(*map(identifier, schema.names))
