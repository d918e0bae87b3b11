"""Helpers shared by the streaming jobs: file-stream sources and run folders."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skirmish.session import checkpoint_dir


def table_stream(spark: SparkSession, location: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``location``, each file once.

    A table stored as a folder (``<name>.parquet/`` or ``<name>/``) is streamed
    as that folder; a table stored as a single ``<name>.parquet`` file is
    streamed from ``location`` with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for candidate in (f"{location.rstrip('/')}/{name}.parquet", f"{location.rstrip('/')}/{name}"):
        path = jvm.org.apache.hadoop.fs.Path(candidate)
        fs = path.getFileSystem(conf)
        if fs.exists(path) and fs.getFileStatus(path).isDirectory():
            return reader.option("recursiveFileLookup", "true").parquet(candidate)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def earlier_batches(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame | None:
    """What batches before ``batch_id`` (or all batches) wrote to ``<folder>/batch=<id>``; None before the first.

    A replayed batch thus never reads what it wrote itself before it was stopped.
    """
    try:
        written = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return (written if batch_id is None else written.where(written.batch < batch_id)).drop("batch")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's checkpoint and outputs, inside the shared checkpoint dir."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
