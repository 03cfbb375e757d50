"""Scans of the raw inputs stored as Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from braise.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, optionally with a declared schema and a column subset.

    Column selection and later filters reach the scan, so only the needed
    columns and row groups are read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.parquet(*paths)
    return df.select(*columns) if columns else df


def scan_parquet_filtered(spark: SparkSession, path: str, predicate: Column,
                          columns: Sequence[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet rows matching ``predicate``; the filter is pushed to the scan."""
    return scan_parquet(spark, path, columns, schema).where(predicate)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table by name with its declared schema."""
    return scan_parquet(spark, table_path(root, name), schema=RAW_SCHEMAS[name])
