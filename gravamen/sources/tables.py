"""Read the landed input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gravamen import schemas

SCHEMAS = {
    "raw_complaints": schemas.RAW_COMPLAINTS,
    "bulk_archives": schemas.BULK_ARCHIVES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "search_responses": schemas.SEARCH_RESPONSES,
    "feature_rows": schemas.FEATURE_ROWS,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
    "stop_words": schemas.STOP_WORDS,
    "reviewed_topics": schemas.REVIEWED_TOPICS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a landed table with the schema stored in its files, for jobs that validate it."""
    return spark.read.parquet(table_path(data_dir, name))


def task_count(df: DataFrame) -> int:
    """Return the target task count for a scan: one per partition, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan across all cores before costly per-row work, if it has too few partitions.

    A large input already has enough partitions and is not shuffled. Partitioning by a unique key
    (``key_cols``) avoids a later shuffle on that key.
    """
    num_tasks = task_count(df)
    return (
        df.repartition(num_tasks, *key_cols)
        if num_tasks > df.rdd.getNumPartitions()
        else df
    )
