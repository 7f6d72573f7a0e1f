"""Null-keeping column helpers.

``greatest``/``least`` skip nulls, which would turn a missing value into a
bound; these helpers keep a null input null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_or_col(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


def clip(x, lo=None, hi=None) -> Column:
    """Above ``hi`` gives ``hi``, else below ``lo`` gives ``lo``, else ``x``.

    A null bound skips its test and a null ``x`` stays null.
    """
    x = col(x)
    out = None
    if hi is not None:
        hi_c = lit_or_col(hi)
        out = F.when(x > hi_c, hi_c)
    if lo is not None:
        lo_c = lit_or_col(lo)
        out = F.when(x < lo_c, lo_c) if out is None else out.when(x < lo_c, lo_c)
    return x if out is None else out.otherwise(x)


def nonneg(x) -> Column:
    """max(0, x) that keeps a null x null."""
    x = col(x)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def nan_to_null(x) -> Column:
    x = col(x)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def ratio_or_zero(num, den) -> Column:
    """num/den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def trimmed_upper(x) -> Column:
    return F.upper(F.trim(col(x)))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))
