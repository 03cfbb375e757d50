"""Sinks that survive a stop part-way through a write.

Each write goes to a new version folder under the table path and is then
committed by a small marker written in a second step.  Readers take the
newest committed version, so a run stopped before its commit leaves the
table as it was, and a rerun writes and commits a complete new version with
the same rows.  No file or folder is ever deleted or overwritten, and a
marker is a one-line text table, so everything goes through the ordinary
DataFrame reader and writer on any file system Spark supports.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


def _new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def _writer(df: DataFrame, fmt: str, partition_by: Sequence[str] | None, options: dict):
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in options.items():
        w = w.option(k, v)
    return w


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None,
                tag: str | None = None, **options) -> str:
    """Write ``df`` as a new committed version of the table at ``path``; return its folder.

    ``tag`` is stored with the commit, so that a writer can tell whether a
    given unit of work (such as a stream micro-batch) was already committed.
    """
    version = _new_version()
    folder = f"{path.rstrip('/')}/{version}"
    _writer(df, fmt, partition_by, options).save(folder)
    spark = df.sparkSession
    marker = version if tag is None else f"{version} {tag}"
    spark.createDataFrame([(marker,)], "version string").coalesce(1).write.mode("errorifexists").text(
        f"{path.rstrip('/')}/{COMMITS}/{version}")
    return folder


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Write a stage result as Parquet."""
    return write_table(df, path, "parquet", partition_by)


def sink_csv(df: DataFrame, path: str, sep: str = ";") -> str:
    """Write delimited UTF-8 text with a header line."""
    return write_table(df, path, "csv", None, header="true", sep=sep, encoding="UTF-8")


def committed_markers(spark: SparkSession, path: str) -> list[tuple[str, str | None]]:
    """(version, tag) of every committed version of a table, oldest first."""
    try:
        rows = spark.read.text(f"{path.rstrip('/')}/{COMMITS}/*").collect()
    except AnalysisException:
        return []
    out = set()
    for r in rows:
        version, _, tag = r["value"].partition(" ")
        out.add((version, tag or None))
    return sorted(out)


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed versions of a table, oldest first."""
    return [v for v, _ in committed_markers(spark, path)]


def committed_tags(spark: SparkSession, path: str) -> set[str]:
    return {t for _, t in committed_markers(spark, path) if t}


def latest_version(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read the newest committed version of a table written by :func:`write_table`."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)
