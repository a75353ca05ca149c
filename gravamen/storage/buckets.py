"""Read and write bucketed Parquet, so that joins on the bucket keys avoid a shuffle.

Spark only tracks bucketing in its catalog, so reads and writes temporarily register the files as
an external table. Dropping that table leaves the files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gravamen.functions.sql import identifier, literal
from gravamen.storage.files import Folder


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing of rows into ``count`` buckets on the ``keys`` columns."""

    count: int
    keys: tuple[str, ...]

    # Spark's default limit on the number of buckets.
    MAX_COUNT = 100_000

    def number(self) -> Column:
        """Return the bucket ID of each row."""
        return F.pmod(F.hash(*self.keys), F.lit(self.count))

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: str | None = None,
        **options: object,
    ) -> None:
        """Write to a new folder. Each task writes one file per bucket present in its rows."""
        writer = df.write.options(**options).bucketBy(self.count, *self.keys)
        location = Folder(df.sparkSession, path).qualified_path()
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", partitionBy=partition_by, path=location)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read ``path`` recursively with one task per bucket. Partition columns aren't read."""
        location_sql = literal(Folder(spark, path).qualified_path())
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
                "OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({', '.join(map(identifier, self.keys))}) "
                f"INTO {self.count} BUCKETS LOCATION {location_sql}"
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
