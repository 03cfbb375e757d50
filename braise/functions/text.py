"""Column expressions that clean exported text fields.

Survey and incident exports carry numbers and codes as text with stray
white space, placeholder tokens and mixed spellings.  These helpers turn
them into typed columns with native Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (spaces, tabs, line breaks).
EDGE_WHITESPACE = r"^\s+|\s+$"
# Optional sign, digits, then optionally a point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space, tabs included; NULL stays NULL.

    Spark's ``trim`` only removes spaces, so a pattern is used instead.
    """
    return F.regexp_replace(_col(c).cast("string"), EDGE_WHITESPACE, "")


def is_plain_decimal(c: str | Column) -> Column:
    """True when the stripped text is a plain decimal number."""
    return strip_ws(c).rlike(PLAIN_DECIMAL)


def parse_plain_decimal(c: str | Column) -> Column:
    """Stripped plain decimal text as a double; anything else becomes NULL.

    ``try_cast`` alone would accept ``NaN``, ``Infinity`` or ``1d``, so the
    text is checked against a pattern first.
    """
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.cast("double"))


def parse_required_int(c: str | Column, name: str) -> Column:
    """Stripped integer text as an int; any other value fails the job."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} is not an integer: "), F.coalesce(_col(c), F.lit("NULL"))))
    )


def digits_number(c: str | Column) -> Column:
    """All digits of a code joined into an integer (``"5 3"`` is 53, ``"12X3"`` is 123).

    NULL when the code is NULL or holds no digit.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("int"))


def nan_to_null(c: str | Column) -> Column:
    """Float NaN becomes NULL so that it behaves as a missing value."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))
