"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from gravamen.errors import BadSettings
from gravamen.storage.files import new_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for rows of 1 MB or more. By default the writer buffers at least 100 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

Materializer = Callable[..., DataFrame]

_shared_folder_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        # Spark writes checkpoints to a subfolder of the configured folder.
        current_root = (sc.getCheckpointDir() or "").rpartition("/")[0]
        root = (spark.conf.get(CHECKPOINT_SETTING, None) or current_root).rstrip("/")
        if not root:
            if not is_local_mode(spark):
                raise BadSettings(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="gravamen-")
        if not current_root.endswith(posixpath.normpath(urlparse(root).path)):
            sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Intended for aggregates and narrow rows that are reread in full."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Materialize ``df`` as Parquet, so later reads get column pruning and predicate pushdown."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, purpose), options)


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`scratch_table` whose tables are deleted on exit.

    The tables are written to a newly created folder, and only that folder is deleted.
    """
    with new_folder(spark, new_scratch_path(spark, purpose)) as folder:
        yield lambda df, **options: _write_and_read(
            df, f"{folder}/{uuid.uuid4().hex}", options
        )


def _write_and_read(df: DataFrame, path: str, options: dict) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
