"""Daily series per site: one row per day, gap filling and linear interpolation.

Ordered work runs through :mod:`agrospark.operators.ordered`, sliced by
calendar month, so a site with a very long or very dense history is processed
by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrospark.functions.expr import col
from agrospark.operators.ordered import carry_both_ways, fill_both_ways, position


def month_chunk(date="date") -> Column:
    """Months since year 0: a slice key that grows with the date."""
    d = col(date)
    return F.year(d) * 12 + F.month(d)


def reduce_days(df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ("site_id",),
                date: str = "date", firsts: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, date): each measure the mean of its non-null values."""
    aggs = [F.avg(m).alias(m) for m in measures] + [F.first(c, ignorenulls=True).alias(c) for c in firsts]
    return df.groupBy(*keys, date).agg(*aggs)


def calendar_spine(df: DataFrame, keys: Sequence[str] = ("site_id",), date: str = "date") -> DataFrame:
    """Every day from each key's first to last date, inclusive."""
    spans = df.groupBy(*keys).agg(F.min(date).alias("__first"), F.max(date).alias("__last"))
    return spans.select(*keys, F.explode(F.sequence("__first", "__last")).alias(date))


def fill_gaps(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("site_id",),
              order: Sequence[str] = ("date",), chunk: Column | None = None) -> DataFrame:
    """Forward fill each column in order within a key, then backward fill leading nulls.

    A column null throughout a key stays null.
    """
    return fill_both_ways(df, keys, order, cols, chunk if chunk is not None else month_chunk(order[0]))


def interpolate_linear(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("site_id",),
                       order: Sequence[str] = ("date",), chunk: Column | None = None) -> DataFrame:
    """Linear interpolation by row position within a key; nearest value at the ends.

    Rows are numbered 1..n in ``order`` (absent days get no position). A null
    at position p between known values (p1, v1) and (p2, v2) becomes
    v1 + (v2 - v1)(p - p1)/(p2 - p1).
    """
    keys = list(keys)
    cols = list(cols)
    chunk = chunk if chunk is not None else month_chunk(order[0])
    numbered = position(df, keys, order, chunk, name="__pos")
    marked = numbered.withColumns({
        f"__s_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col("__pos").alias("p"), F.col(c).alias("v")))
        for c in cols})
    marks = [f"__s_{c}" for c in cols]
    # The previous and next known (position, value) of every measure, in one shared pass.
    # By position, as a day may occur more than once.
    both = carry_both_ways(marked, keys, ["__pos"], marks, chunk)
    fills = {}
    for c in cols:
        p, n = F.col(f"__s_{c}__prev"), F.col(f"__s_{c}__next")
        between = p["v"] + (n["v"] - p["v"]) * (F.col("__pos") - p["p"]) / (n["p"] - p["p"])
        fills[c] = F.coalesce(
            F.col(c),
            F.when(p.isNotNull() & n.isNotNull(), between),
            p["v"], n["v"])
    out = both.withColumns(fills)
    return out.drop("__pos", *marks, *[f"{m}__prev" for m in marks], *[f"{m}__next" for m in marks])
