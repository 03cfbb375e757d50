"""Session-level helpers: reliable materialisation and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    return value or None


def shared_base(spark: SparkSession) -> str:
    """The folder that the driver and every executor share.

    Only a session in local mode, where all tasks run on one machine, may leave ``spark.checkpoint.dir`` unset.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        base = tempfile.gettempdir()
    return base.rstrip("/")


def shared_folder(spark: SparkSession, kind: str) -> str:
    """An unused path in the shared folder."""
    return f"{shared_base(spark)}/{kind}-{uuid.uuid4().hex}"


def written(df: DataFrame, kind: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written once to the shared folder and read back, which ends its lineage.

    Lost executors cost nothing that is written, and the plans of later steps start from a plain scan.
    """
    folder = shared_folder(df.sparkSession, kind)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at the configured checkpoint folder, if one is set."""
    folder = checkpoint_dir(spark)
    if folder:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame, cut_lineage: bool = False) -> DataFrame:
    """Compute ``df`` once for reuse by several later steps.

    The rows are persisted to memory and disk; blocks lost with an executor
    are recomputed from the lineage.  With ``cut_lineage`` and a shared
    checkpoint folder configured, the persisted rows are also written there
    with a reliable checkpoint, which ends the lineage: later jobs plan
    against a short plan and survive lost executors without recomputing the
    inputs.  Iterative fits, which run one job per iteration, need this most.
    The persisted copy stays, so a later job of the same session that builds
    the same plan finds it cached instead of computing it again.
    """
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    if cut_lineage and ensure_checkpoint_dir(df.sparkSession):
        return out.checkpoint(eager=True)
    return out


def _status(spark: SparkSession, pattern: str) -> list:
    """The files and folders that match ``pattern`` in the file system that Spark reads it from."""
    at = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(at.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(at) or [])


def is_file(spark: SparkSession, path: str) -> bool:
    return any(s.isFile() for s in _status(spark, path))


def _contents(spark: SparkSession, source: str) -> str:
    """Names, sizes and times of all files and folders below ``source``, at any depth."""
    found, level = [], f"{source.rstrip('/')}/*"
    while below := _status(spark, level):
        found += below
        level += "/*"
    return repr(sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in found))


def source_digest(spark: SparkSession, source: str) -> str:
    """A name for ``source`` that changes when one of its files does."""
    return hashlib.sha1((source + _contents(spark, source)).encode()).hexdigest()[:16]


def session_table(spark: SparkSession, kind: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The ``kind`` table built from ``source``, built on first use and kept for the session.

    The result is registered as a temporary view named from ``kind`` and a
    hash of ``source`` and its files, so later jobs of the same session read
    it instead of running its eager steps again; the view ends with the
    session.  When a file of ``source`` is added or changed, the next job
    builds the table anew.
    """
    name = f"{kind}_{source_digest(spark, source)}"
    if spark.catalog.tableExists(name):
        return spark.table(name)
    df = build()
    df.createOrReplaceTempView(name)
    return df
