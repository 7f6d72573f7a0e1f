"""Per-key ordered operations that stay parallel when one key is very large.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so
a site or device holding a third of the rows would serialize the job. These
helpers work in two levels instead:

1. rows are cut into slices ``(keys, chunk)`` where ``chunk`` is a coarse,
   order-compatible bucket (a month of days, an hour of readings, a hash
   bucket), and the running computation happens inside each slice;
2. each slice is summarised to one row, the summaries (far fewer rows) are
   combined in order per key, and the result is joined back by
   ``(keys, chunk)``, a join that reuses the slice partitioning.

``chunk`` must never decrease when the order increases within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrospark.functions.expr import col
from agrospark.session import materialize

CHUNK = "__chunk"


def _orders(order: Sequence, descending: bool) -> list[Column]:
    cols = [col(o) for o in order]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str],
               chunk: Column, backward: bool = False, suffix: str = "") -> DataFrame:
    """For each column in ``cols``, the last non-null value at or before the row.

    With ``backward=True`` it is the first non-null value at or after the row.
    The result is written to ``c + suffix`` (replacing ``c`` when the suffix is
    empty). ``order`` must make rows unique within a key for a defined result.
    """
    keys = list(keys)
    cols = list(cols)
    base = df.withColumn(CHUNK, chunk)
    in_slice = (Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order, backward))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumns({f"__loc_{c}": F.last(c, ignorenulls=True).over(in_slice)
                              for c in cols})

    order_struct = F.struct(*[col(o) for o in order])
    pick = F.min_by if backward else F.max_by
    summary = base.groupBy(*keys, CHUNK).agg(
        *[pick(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"__end_{c}")
          for c in cols])
    chunk_order = F.col(CHUNK).desc() if backward else F.col(CHUNK).asc()
    before = (Window.partitionBy(*keys).orderBy(chunk_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*keys, CHUNK, *[
        F.last(f"__end_{c}", ignorenulls=True).over(before).alias(f"__in_{c}") for c in cols])

    joined = local.join(carried, on=[*keys, CHUNK], how="left")
    out = joined.withColumns({f"{c}{suffix}": F.coalesce(F.col(f"__loc_{c}"), F.col(f"__in_{c}"))
                              for c in cols})
    drop = [CHUNK] + [f"__loc_{c}" for c in cols] + [f"__in_{c}" for c in cols]
    return out.drop(*drop)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence, column: str, chunk: Column,
                   name: str) -> DataFrame:
    """The value of ``column`` on the previous row of the key in ``order`` (null on the first row).

    Inside a slice it is ``lag``; the first row of a slice takes the last value
    of the nearest earlier slice, found on the small slice summary.
    """
    keys = list(keys)
    base = df.withColumn(CHUNK, chunk)
    in_slice = Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order, False))
    local = base.withColumn("__lag", F.lag(column).over(in_slice))
    order_struct = F.struct(*[col(o) for o in order])
    summary = base.groupBy(*keys, CHUNK).agg(F.max_by(F.col(column), order_struct).alias("__end"))
    before = (Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*keys, CHUNK, F.last("__end", ignorenulls=True).over(before).alias("__in"))
    out = local.join(carried, on=[*keys, CHUNK], how="left")
    first_in_slice = F.row_number().over(in_slice) == 1
    return out.withColumn(name, F.when(first_in_slice, F.col("__in")).otherwise(F.col("__lag"))) \
        .drop(CHUNK, "__lag", "__in")


def carry_both_ways(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str],
                    chunk: Column, prev_suffix: str = "__prev", next_suffix: str = "__next") -> DataFrame:
    """For each column, the last non-null value at or before the row and the first at or after it.

    Both directions share one pass: two running windows over the same
    ``(keys, chunk)`` slices (one shuffle), one slice summary holding each
    slice's first and last non-null value, and one join back. The input feeds
    the windows and the summary, so it is written once instead of recomputed.
    """
    keys = list(keys)
    cols = list(cols)
    base = materialize(df).withColumn(CHUNK, chunk)
    ahead = (Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order, False))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    behind = (Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order, True))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumns({f"__f_{c}": F.last(c, ignorenulls=True).over(ahead) for c in cols}) \
        .withColumns({f"__b_{c}": F.last(c, ignorenulls=True).over(behind) for c in cols})
    order_struct = F.struct(*[col(o) for o in order])
    ends = []
    for c in cols:
        known = F.when(F.col(c).isNotNull(), order_struct)
        ends += [F.max_by(F.col(c), known).alias(f"__last_{c}"), F.min_by(F.col(c), known).alias(f"__first_{c}")]
    summary = base.groupBy(*keys, CHUNK).agg(*ends)
    before = Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, CHUNK, *[
        F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__pin_{c}") for c in cols], *[
        F.last(f"__first_{c}", ignorenulls=True).over(after).alias(f"__nin_{c}") for c in cols])
    joined = local.join(carried, on=[*keys, CHUNK], how="left")
    out = joined.withColumns({f"{c}{prev_suffix}": F.coalesce(F.col(f"__f_{c}"), F.col(f"__pin_{c}"))
                              for c in cols})
    out = out.withColumns({f"{c}{next_suffix}": F.coalesce(F.col(f"__b_{c}"), F.col(f"__nin_{c}"))
                           for c in cols})
    drop = [CHUNK] + [f"__{p}_{c}" for c in cols for p in ("f", "b", "pin", "nin")]
    return out.drop(*drop)


def fill_both_ways(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str],
                   chunk: Column) -> DataFrame:
    """Forward fill, then backward fill what is still null (leading nulls), in one pass."""
    both = carry_both_ways(df, keys, order, cols, chunk)
    return both.withColumns({c: F.coalesce(F.col(f"{c}__prev"), F.col(f"{c}__next")) for c in cols}) \
        .drop(*[f"{c}__prev" for c in cols], *[f"{c}__next" for c in cols])


def position(df: DataFrame, keys: Sequence[str], order: Sequence, chunk: Column,
             name: str = "position") -> DataFrame:
    """Number rows 1..n per key in ``order``: slice offset plus the number inside the slice."""
    keys = list(keys)
    base = df.withColumn(CHUNK, chunk)
    in_slice = Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order, False))
    local = base.withColumn("__rn", F.row_number().over(in_slice))
    counts = base.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("__cnt"))
    before = (Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, CHUNK,
                            F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"))
    out = local.join(offsets, on=[*keys, CHUNK], how="left")
    return out.withColumn(name, (F.col("__off") + F.col("__rn")).cast("long")) \
        .drop(CHUNK, "__rn", "__off")


def hash_rank(df: DataFrame, keys: Sequence[str], u: str, tiebreak: Sequence,
              rows_per_bucket: int = 1 << 20, name: str = "rank",
              count_name: str = "group_rows") -> DataFrame:
    """Rank rows 1..n within each key by a uniform draw ``u`` in (0, 1).

    Each key is cut into ``ceil(n / rows_per_bucket)`` buckets of ``u``, so a
    key of any size is ranked by many tasks; the key's row count ``n`` is
    added as ``count_name``. Where ``df`` already has that column, the counts are
    taken from it and no pass over the keys is needed.
    """
    keys = list(keys)
    counts = None if count_name in df.columns else df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    if counts is None:
        sized = df
    elif keys:
        sized = df.join(counts, on=keys, how="inner")
    else:
        sized = attach_one_row(df, counts)
    buckets = F.ceil(F.col(count_name) / F.lit(float(rows_per_bucket)))
    chunk = F.floor(F.col(u) * buckets).cast("long")
    return position(sized, keys, [u, *tiebreak], chunk, name=name)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a whole-table statistic) to every row.

    The frame has exactly one row, so broadcasting it is always safe.
    """
    left = df.withColumn("__one", F.lit(1))
    right = one_row.withColumn("__one", F.lit(1))
    return left.join(F.broadcast(right), on="__one", how="left").drop("__one")


def attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group statistics back to the rows of their group.

    Whole-table statistics (no ``by``) are one row and are broadcast; per-group
    statistics use a plain join, which adaptive execution turns into a
    broadcast when the measured statistics table is small and splits when a
    group is skewed.
    """
    by = list(by)
    if not by:
        return attach_one_row(df, stats)
    return df.join(stats, on=by, how="left")
