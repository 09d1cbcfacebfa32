"""The folder for tables and checkpoints that all executors can read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whether a query's shuffle files are deleted when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ready(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or one of this machine's own in local mode if none is set."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and (own := context._jsc.sc().getCheckpointDir()).isDefined():
        return own.get()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="llm-")
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(folder)
    return folder


def written(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a table under a new name in the shared folder and read it again.

    What follows then no longer depends on the executors that made it, and the shuffle files that led to it go at
    once, so that a job of several steps needs disk only for its largest one.
    """
    spark = df.sparkSession
    path = f"{ready(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
