"""Bucket two tables identically so they join without a shuffle, salting hot keys to avoid skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.operators.frames import create_local_df
from gravamen.operators.joins import compute_salt_counts
from gravamen.storage.buckets import BucketSpec
from gravamen.storage.scratch import new_scratch_path

SALT = "_salt"


@dataclass(frozen=True)
class SaltedBuckets:
    """A layout of ``count`` buckets by ``key`` and a salt, which is 0 except for ``hot`` keys.

    ``hot`` lists the hash and salt count of each hot key. Null can be a hot key. The salt counts
    sum to a small multiple of ``count``.
    """

    key: str
    count: int
    hot: Sequence[Sequence[int]] = ()

    @classmethod
    def fit(
        cls, rows: DataFrame, key: str, total_rows: int, rows_per_bucket: int
    ) -> SaltedBuckets:
        """Choose the bucket count and find hot keys. A poor fit affects balance, never correctness."""
        num_buckets = min(
            max(math.ceil(total_rows / rows_per_bucket), 1), BucketSpec.MAX_COUNT
        )
        if num_buckets == 1:
            return cls(key, num_buckets)
        hot_keys = compute_salt_counts(
            rows.select(F.xxhash64(key)), num_buckets, total_rows
        ).collect()
        return cls(key, num_buckets, sorted(map(tuple, hot_keys)))

    @property
    def buckets(self) -> BucketSpec:
        return BucketSpec(self.count, (self.key, SALT))

    def salted(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts, deterministically across task retries."""
        if not self.hot:
            return rows.withColumn(SALT, F.lit(0))
        row_salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), SALT)
        return self._with_salts(rows).withColumn(
            SALT, F.when(F.col(SALT) > 1, row_salt).otherwise(0)
        )

    def store_copies(self, lookup_df: DataFrame, purpose: str) -> DataFrame:
        """Replicate each row per salt and store it bucketed in scratch space. Keys must be unique."""
        spark = lookup_df.sparkSession
        path = new_scratch_path(lookup_df.sparkSession, purpose)
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(SALT, F.lit(1)) - 1))
        replicated_df = (
            self._with_salts(lookup_df).withColumn(SALT, all_salts)
            if self.hot
            else self.salted(lookup_df)
        )
        self.buckets.write(replicated_df.repartition(self.count, self.key, SALT), path)
        return self.buckets.read(spark, path, replicated_df.schema)

    def join(self, rows: DataFrame, replicated_df: DataFrame) -> DataFrame:
        """Inner join the two stored tables using a bucketed sort-merge join."""
        return rows.join(replicated_df.hint("merge"), [self.key, SALT]).drop(SALT)

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        hot_keys_df = create_local_df(
            rows.sparkSession, self.hot, f"_hot long, {SALT} int"
        )
        return rows.join(
            F.broadcast(hot_keys_df),
            F.xxhash64(self.key) == hot_keys_df["_hot"],
            "left",
        ).drop("_hot")
