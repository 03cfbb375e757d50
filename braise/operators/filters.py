"""Row filters and projections used by the table builds.

Every filter is a plain predicate, so Catalyst pushes it below unions and
joins and into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_date_range(df: DataFrame, col: str, start: int, end: int) -> DataFrame:
    """Keep rows with ``start <= col <= end``, both ends included."""
    return df.where(F.col(col).between(start, end))


def filter_season(df: DataFrame, month_col: str = "MOIS", first: int = 5, last: int = 10) -> DataFrame:
    """Keep the months ``first..last``, both included."""
    return df.where(F.col(month_col).between(first, last))


def filter_label(df: DataFrame, label: str, value) -> DataFrame:
    """Keep one class."""
    return df.where(F.col(label) == F.lit(value))


def excluded_codes(col: str | Column, codes: Iterable[str]) -> Column:
    """True when the code is in ``codes``; a missing code is never excluded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*list(codes)), F.lit(False))


def exclude_codes(df: DataFrame, col: str, codes: Iterable[str]) -> DataFrame:
    """Drop rows whose code is in ``codes``; rows with a missing code stay."""
    return df.where(~excluded_codes(col, codes))


def any_missing(cols: Sequence[str]) -> Column:
    """True when any listed column is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any listed column."""
    return df.dropna(subset=list(cols))


def select_available(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Project the wanted columns that exist, in the wanted order."""
    have = set(df.columns)
    return df.select(*[c for c in wanted if c in have])


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Fixed projection, all-but projection and renaming in one step."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType, T.BooleanType)


def select_features(df: DataFrame, exclude: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split the model inputs into numeric and categorical column names.

    Every column except those in ``exclude`` is an input.  Numbers and
    booleans are numeric; text and everything else is categorical.
    """
    skip = set(exclude)
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        (numeric if isinstance(f.dataType, NUMERIC_TYPES) else categorical).append(f.name)
    return numeric, categorical
