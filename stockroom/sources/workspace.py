"""Shared folders for intermediate tables and catalog versions.

Iterative jobs cut their lineage by writing to the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is unset on a local
session does this module pick a private temporary folder, so tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="stockroom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, path: str) -> None:
    """Write a table unless an earlier attempt has finished it.

    What an unfinished attempt left lies in hidden temporary folders, which
    readers skip.
    """
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(conf).exists(marker):
        df.write.mode("append").parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back.

    They are worked out once, a later loss of executors does not repeat the
    work before them, and values that depend on how rows were dealt stay.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
