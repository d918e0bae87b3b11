"""Reading the corpus tables and finding room for a run's own files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's files inside the checkpoint folder that all machines share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def ids_to_join(ids: DataFrame, most_bytes: int = 16 << 20) -> DataFrame:
    """A list of ids to join texts with, saved, and marked for broadcast if its files have at most ``most_bytes``.

    A longer list leaves the choice to Spark, which then moves the texts instead.
    """
    folder = run_folder(ids.sparkSession, "ids")
    ids.write.parquet(folder)
    path = ids.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    size = path.getFileSystem(ids.sparkSession._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    saved = ids.sparkSession.read.schema(ids.schema).parquet(folder)
    return F.broadcast(saved) if size <= most_bytes else saved
