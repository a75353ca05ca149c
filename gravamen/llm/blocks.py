"""Blocks of documents that are materialized once and joined with the results of later steps.

A plain join back to the corpus would shuffle all of its text. Instead, each task's blocks share a
partition key, ``shelf``. The table is bucketed by that key, so only the results are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.storage.buckets import BucketSpec
from gravamen.storage.scratch import LARGE_ROW_WRITE_OPTIONS, new_scratch_path

# A block id stores its task's partition id above this many low bits.
_BLOCK_BITS = 33
_TRIES_PER_BUCKET = 20


class StoredBlocks:
    """A bucketed table of ``blocks`` from about ``n_tasks`` tasks, with a ``block`` id per row.

    Materializing keeps the blocks and their ids stable for later steps, even if tasks are retried.
    """

    def __init__(self, blocks: DataFrame, n_tasks: int, purpose: str) -> None:
        spark = blocks.sparkSession
        path = new_scratch_path(blocks.sparkSession, purpose)
        self._buckets = BucketSpec(min(n_tasks, BucketSpec.MAX_COUNT), ("shelf",))
        self._shelf = _block_partition_key(spark, self._buckets)
        blocks_with_ids = blocks.withColumn("block", F.monotonically_increasing_id())
        keyed_blocks = blocks_with_ids.withColumn("shelf", self._shelf)
        self._buckets.write(
            keyed_blocks, path, compression="zstd", **LARGE_ROW_WRITE_OPTIONS
        )
        self._shelved = self._buckets.read(spark, path, keyed_blocks.schema)

    def read(self) -> DataFrame:
        return self._shelved.drop("shelf")

    def with_notes(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``results`` on ``block``, collecting each block's matching rows into ``notes``.

        A block's results must have roughly the same size bound as the block itself. In a left
        join, ``notes`` may be null.
        """
        notes_agg = F.collect_list(F.struct(*results.drop("block").columns)).alias(
            "notes"
        )
        results_by_block = (
            results.withColumn("for_shelf", self._shelf)
            .repartition(self._buckets.count, "for_shelf")
            .groupBy("for_shelf", F.col("block").alias("for_block"))
            .agg(notes_agg)
        )
        # Compare block ids by subtraction: a second join key would make Spark reshuffle both sides.
        join_condition = F.expr("shelf = for_shelf AND block - for_block = 0")
        joined = self._shelved.join(
            results_by_block.hint("shuffle_hash"), join_condition, how
        )
        return joined.drop("shelf", "for_shelf", "for_block")


def _block_partition_key(spark: SparkSession, bucket_spec: BucketSpec) -> Column:
    """Build the partition key from values that hash to distinct buckets, to avoid task skew."""
    candidates = spark.range(
        0, _TRIES_PER_BUCKET * bucket_spec.count, numPartitions=1
    ).toDF("shelf")
    keys = sorted(
        key
        for _, key in candidates.groupBy(bucket_spec.number()).min("shelf").collect()
    )
    partition_id = F.shiftright("block", _BLOCK_BITS)
    return F.from_json(F.lit(str(keys)), "array<long>")[partition_id % len(keys)]
