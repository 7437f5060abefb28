"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of downstream DataFrames, and
gives Spark accurate size statistics for deciding whether to broadcast it.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slotledger.errors import LedgerError
from slotledger.sources.files import FileSystem

# A function that materializes a DataFrame and returns one that reads the stored result.
Keep = Callable[[DataFrame], DataFrame]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise LedgerError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="slotledger-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` without cleanup, for lazy results evaluated after the caller returns."""
    return _write_and_read_back(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Keep]:
    """Yield a `Keep` function that writes to a temporary folder, which is deleted on exit."""
    folder = scratch_path(spark, "work")
    try:
        yield lambda df: _write_and_read_back(df, f"{folder}/{uuid4().hex}")
    finally:
        FileSystem(spark, folder).remove(folder)
