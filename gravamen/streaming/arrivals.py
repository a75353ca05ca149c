"""Streaming file sources for landed Parquet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gravamen.sources.tables import SCHEMAS, read_table, table_path
from gravamen.storage.files import Folder
from gravamen.storage.scratch import new_scratch_path


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the declared schema of the landed ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def backfill(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a landed table as a stream of about ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied into several
    smaller files, since the file source can't split a file across micro-batches.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        folder = new_scratch_path(spark, "arrivals")
        target_num_files = num_batches * max(df.rdd.getNumPartitions(), 1)
        df.write.option(
            "maxRecordsPerFile", -(-df.count() // target_num_files)
        ).parquet(folder)
        num_files = len(Folder(spark, folder).names())
    return watch_folder(spark, folder, table, -(-num_files // num_batches))
