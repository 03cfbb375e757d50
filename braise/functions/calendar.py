"""Calendar columns derived from integer and text dates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braise.functions.text import strip_ws


def date_parts_int(df: DataFrame, col: str = "DATE", year: str = "ANNEE", month: str = "MOIS",
                   day: str = "JOUR") -> DataFrame:
    """Split a ``yyyymmdd`` integer into year, month and day integer columns."""
    d = F.col(col)
    return df.withColumns({
        year: F.floor(d / 10000).cast("int"),
        month: F.floor((d % 10000) / 100).cast("int"),
        day: (d % 100).cast("int"),
    })


def season_angle(month: str | Column = "MOIS", day: str | Column = "JOUR") -> Column:
    """Angle 2*pi*(month + day/100)/12 of the season encoding.

    The day enters as a hundredth of a month, so 15 July is 7.15; the angle
    steps at each month end.  This matches the published feature definition.
    """
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day) if isinstance(day, str) else day
    return F.lit(2 * math.pi) * (m + d / F.lit(100.0)) / F.lit(12.0)


def season_encoding(df: DataFrame, month: str = "MOIS", day: str = "JOUR",
                    sin_col: str = "SIN_SAISON", cos_col: str = "COS_SAISON") -> DataFrame:
    """Add the sine and cosine of :func:`season_angle`."""
    a = season_angle(month, day)
    return df.withColumns({sin_col: F.sin(a), cos_col: F.cos(a)})


def parse_local_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss", name: str = "timestamp") -> Column:
    """Parse text as a timestamp without zone; text that does not parse fails the job.

    NULL stays NULL.  The check does not depend on the session's ANSI setting.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = strip_ws(col)
    parsed = F.to_timestamp_ntz(s, F.lit(fmt))
    return F.when(col.isNull(), F.lit(None).cast("timestamp_ntz")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot parse {name}: "), col)).cast("timestamp_ntz"))
