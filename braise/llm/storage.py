"""Tables and folders that a job keeps in the shared checkpoint folder while it runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from braise.runtime import checkpoint_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """An unused path below the folder that the driver and every executor share.

    ``spark.checkpoint.dir`` names that folder.  Only a session in local mode,
    where all tasks run on one machine, may leave it unset.
    """
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system Spark reads it from."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


class StoredTable:
    """Rows written once to a new shared folder, so that later jobs read them instead of computing them again.

    The written files outlive lost executors and end the lineage.  ``drop``
    removes them as soon as nothing reads them any more.
    """

    def __init__(self, df: DataFrame, kind: str):
        self._spark = df.sparkSession
        self._path = new_folder(self._spark, kind)
        df.write.option("compression", "zstd").parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        at = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        at.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(at, True)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` read back from a new shared folder, for results that a caller reads after the job has ended."""
    return StoredTable(df, kind).rows
