"""Plain, append-only Parquet partitioned by batch, readable from any Spark session."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from gravamen.errors import MissingInputError
from gravamen.storage.files import Folder, new_pending_name

_SCHEMA_FILE = "_schema.json"


class BatchLog:
    """A log of immutable ``<path>/batch=<name>`` partitions, each committed once, atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = Folder(spark, self.path)

    def __len__(self) -> int:
        return len(self._folder.names())

    def exists(self) -> bool:
        return self._folder.exists(_SCHEMA_FILE)

    def has_batch(self, batch: str) -> bool:
        return self._folder.exists(_partition_name(batch))

    def append(self, df: DataFrame, batch: str, **options: object) -> None:
        """Append a named batch unless it already exists. ``options`` are Parquet writer options."""
        if self.has_batch(batch):
            return
        df.write.options(**options).parquet(
            f"{self.path}/{(pending := new_pending_name())}"
        )
        if not self.exists():
            self._folder.create_json(_SCHEMA_FILE, df.schema.jsonValue())
        self._folder.reveal(pending, _partition_name(batch))

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        return self.spark.read.schema(
            self._schema().add("batch", StringType())
        ).parquet(self.path)

    def read_batch(self, batch: str) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(
            f"{self.path}/{_partition_name(batch)}"
        )

    def _schema(self) -> StructType:
        if not self.exists():
            raise MissingInputError(f"nothing has been appended to {self.path}")
        return StructType.fromJson(self._folder.read_json(_SCHEMA_FILE))


def _partition_name(batch: str) -> str:
    return f"batch={quote(batch, safe=' ')}"
