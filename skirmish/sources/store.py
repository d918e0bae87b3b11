"""Publishing tables so that readers never see a half-written one.

Each publish writes a new version folder ``<location>/<name>/v=<n>``; Spark's
file committer writes ``_SUCCESS`` last, and readers take the newest version
that has it. Old versions are left in place (retention is the deployment's
choice); nothing here deletes data.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, location: str, name: str) -> list[int]:
    """Complete versions of a published table, oldest first."""
    fs, root = _fs(spark, f"{location.rstrip('/')}/{name}")
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        leaf = status.getPath().getName()
        if leaf.startswith("v=") and leaf[2:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(leaf[2:]))
    return sorted(found)


def publish(df: DataFrame, location: str, name: str, version: int | None = None,
            replace: bool = False, partition: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name``, in a folder per value of ``partition`` if given; returns the version path.

    ``replace`` lets a replayed step rewrite the version it had started
    (streaming batches are numbered, and a batch can run again after a failure).
    """
    spark = df.sparkSession
    if version is None:
        version = max([int(time.time() * 1000), *[v + 1 for v in versions(spark, location, name)]])
    path = f"{location.rstrip('/')}/{name}/v={version}"
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path, partitionBy=partition)
    return path


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    """The newest complete version of a published table, or None."""
    found = versions(spark, location, name)
    if not found:
        return None
    return spark.read.parquet(f"{location.rstrip('/')}/{name}/v={found[-1]}")
