"""Exact samples and row numbers must not depend on how the rows are partitioned."""

import pytest
from pyspark.sql import functions as F

from gravamen.errors import GateFailed
from gravamen.operators import sampling
from gravamen.operators.ranking import number_rows
from gravamen.operators.sampling import sample_at_most, sample_exact
from gravamen.plans.running_sample import RunningSample
from gravamen.storage.table import Table
from tests.brute_force import draw
from tests.support import collect_sorted


def get_expected_sample(ids, size, seed=42):
    return sorted(
        (row_id,) for row_id in sorted(ids, key=lambda x: draw(x, seed))[:size]
    )


@pytest.mark.parametrize(
    ("size", "partitions"), [(0, 1), (7, 5), (1_001, 3), (29_999, 7), (30_000, 2)]
)
def test_sample_selects_smallest_sampling_keys(spark, size, partitions):
    sample_df = sample_exact(
        spark.range(30_000, numPartitions=partitions), "id", size, seed=5
    )
    assert collect_sorted(sample_df, "id") == get_expected_sample(
        range(30_000), size, seed=5
    )


def test_cutoff_key_is_found_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_TOP_K", 1)
    monkeypatch.setattr(sampling, "_DIGITS_PER_PASS", 1)
    sample_df = sample_at_most(spark.range(5_000), "id", 1_234)
    assert collect_sorted(sample_df, "id") == get_expected_sample(range(5_000), 1_234)


def test_exact_sample_raises_on_insufficient_rows(spark):
    with pytest.raises(GateFailed, match="only 3 exist"):
        sample_exact(spark.range(3), "id", 4)


def test_overlapping_and_replayed_batches_match_full_sample(spark, tmp_path):
    sample = RunningSample(Table(spark, tmp_path), ["batch"], size=50, key="id")
    for start, end in [(300, 320), (0, 400), (200, 600), (0, 400)]:
        sample.add(spark.range(start, end).withColumn("batch", F.lit(start)))
    expected = [
        (i, 0 if i < 400 else 200) for (i,) in get_expected_sample(range(600), 50)
    ]
    assert collect_sorted(sample.read(), "id", "batch") == expected


def test_rows_are_numbered_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        session.range(5_000), [F.expr("id % 3 = 0"), F.desc("id")], "place"
    )
    expected_order = sorted(range(5_000), key=lambda x: (x % 3 == 0, -x))
    assert collect_sorted(numbered_df, "place", "id") == list(
        enumerate(expected_order, 1)
    )
