"""Tests for atomic table writes and scratch directory configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gravamen.errors import BadSettings, GateFailed, MissingInputError
from gravamen.storage.batch_log import BatchLog
from gravamen.storage.journal import Journal
from gravamen.storage.scratch import checkpoint, scratch_table, get_scratch_root
from gravamen.storage.table import Table
from gravamen.streaming.job import get_latest_updates
from tests.support import collect_sorted


def rows(spark, values):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(k, v)").coalesce(1)


def test_rejected_or_failed_write_preserves_previous_version(spark, tmp_path):
    def fail_validation(written_df):
        raise GateFailed(f"saw {collect_sorted(written_df)}")

    table = Table(spark, tmp_path)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(rows(spark, "(1, 'old')"))
    with pytest.raises(GateFailed, match="new"):
        table.replace(rows(spark, "(2, 'new')"), fail_validation)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1).selectExpr("id", "CAST(raise_error('stopped') AS STRING) v")
        )
    assert collect_sorted(table.read()) == [(1, "old")]
    assert table.unused_folders() and not set(table.unused_folders()) & set(
        table.current_folders()
    )


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(rows(spark, "(1, 'old')"))
    old_df = table.read()
    table.replace(old_df.selectExpr("k + 1 AS k", "'new' AS v"))
    assert (collect_sorted(old_df), collect_sorted(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )


def test_second_commit_fails_on_concurrent_write(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileExistsError):
        table.replace(
            rows(spark, "(1, 'a')"), lambda _: table.replace(rows(spark, "(2, 'fast')"))
        )
    assert collect_sorted(table.read()) == [(2, "fast")]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, tmp_path)
    for batch_id in ["a", "b/c d=*", "a"]:
        log.append(rows(spark, f"(1, '{batch_id}')"), batch_id)
    with pytest.raises(PySparkException):
        log.append(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS k"),
            "e",
        )
    expected = [(1, "a", "a"), (1, "b/c d=*", "b/c d=*")]
    assert (
        collect_sorted(log.read())
        == collect_sorted(spark.read.parquet(str(tmp_path)))
        == expected
    )
    assert collect_sorted(log.read_batch("b/c d=*")) == [
        expected[1][:2]
    ] and not log.has_batch("e")


def test_returns_latest_update_per_key_and_ignores_replays(spark, tmp_path):
    log, expected = BatchLog(spark, tmp_path), {}
    for batch_id, keys in enumerate([(1, 2), (2, 3), (3, 4), (1, 4)], 8):
        updates_df = rows(spark, ", ".join(f"({key}, {batch_id})" for key in keys))
        log.append(updates_df, str(batch_id))
        log.append(updates_df.selectExpr("k", "-1 AS v"), str(batch_id))
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_sorted(get_latest_updates(log, ["k"])) == sorted(
            expected.items()
        )


def test_journal_counts_and_returns_entries(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    assert collect_sorted(journal.read("n int")) == []
    for n in range(9):
        assert len(journal) == n
        journal.add({"n": n})
    assert journal.entries() == [{"n": n} for n in range(9)]
    assert collect_sorted(journal.read("n int")) == [(n,) for n in range(9)]


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    (file_path,) = scratch_table(rows(spark, "(1, 2)"), "trial").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_checkpoints_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    dfs = [
        checkpoint(spark_session.range(3))
        for spark_session in (session, session, spark)
    ]
    (checkpoint_dir,) = tmp_path.iterdir()
    assert len(list(checkpoint_dir.iterdir())) == 2 and [df.count() for df in dfs] == [
        3,
        3,
        3,
    ]


def unconfigured_session(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(BadSettings, match="spark.checkpoint.dir"):
        get_scratch_root(unconfigured_session(master))


def test_local_mode_defaults_to_temp_dir():
    assert Path(get_scratch_root(unconfigured_session("local[2]"))).is_dir()
