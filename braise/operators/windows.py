"""Trailing window features over panel time series.

Each series is one key (a grid cell) ordered by time.  Frames count rows,
not days, so a gap in the dates widens them, and early frames are partial.
All features of one table share a single partitioning and ordering, so
Spark plans one exchange, one sort and one window pass for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(1 - n, Window.currentRow)


def series_row_number(keys: Sequence[str], order: str) -> Column:
    """Position of each row in its series, starting at 1."""
    return F.row_number().over(series_window(keys, order))


def rolling_sum(col: str, keys: Sequence[str], order: str, n: int) -> Column:
    """Trailing sum over ``n`` rows with NULL counted as 0."""
    return F.sum(F.coalesce(F.col(col), F.lit(0.0))).over(trailing(series_window(keys, order), n))


def rolling_mean(col: str, keys: Sequence[str], order: str, n: int) -> Column:
    """Trailing mean over ``n`` rows of the non-NULL values; NULL when there are none."""
    return F.avg(F.col(col)).over(trailing(series_window(keys, order), n))


def rolling_max(col: str, keys: Sequence[str], order: str, n: int) -> Column:
    """Trailing maximum over ``n`` rows."""
    return F.max(F.col(col)).over(trailing(series_window(keys, order), n))


def lag_difference(col: str, keys: Sequence[str], order: str, n: int = 7) -> Column:
    """Value minus the value ``n`` rows earlier; NULL for the first ``n`` rows."""
    return F.col(col) - F.lag(F.col(col), n).over(series_window(keys, order))


def rolling_dry_days(col: str, keys: Sequence[str], order: str, n: int = 30) -> Column:
    """Rows among the last ``n`` whose value is zero or missing (a count, not a streak)."""
    return F.count_if(F.coalesce(F.col(col), F.lit(0.0)) == 0).over(trailing(series_window(keys, order), n))


def add_window_features(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add several window columns in one projection."""
    return df.withColumns(features)
