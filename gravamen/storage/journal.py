"""An append-only log of job activity."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gravamen.storage.files import Folder


class Journal:
    """A folder of single-line JSON files, numbered consecutively from 1.

    Entries hold only a few counts per load or stage, so they are written without a Spark job.
    A journal supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        # Exponential search: a long-running stream's journal is too large to list on every batch.
        count, step = 0, 1
        while step:
            if self._folder.exists(_file_name(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def entry(self, number: int) -> dict[str, Any]:
        return self._folder.read_json(_file_name(number))

    def last(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the journal is empty."""
        return self.entry(number) if (number := len(self)) else {}

    def entries(self) -> list[dict[str, Any]]:
        return [self.entry(number) for number in range(1, len(self) + 1)]

    def add(self, entry: Mapping[str, Any], number: int | None = None) -> None:
        """Append an entry. If ``number`` is given, fail if another writer has already used it."""
        self._folder.create_json(_file_name(number or len(self) + 1), entry)

    def read(self, schema: str) -> DataFrame:
        """Read the entries as a DataFrame with the given schema."""
        paths = [self._folder.path] if len(self) else []
        return self._spark.read.schema(schema).json(paths)


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
