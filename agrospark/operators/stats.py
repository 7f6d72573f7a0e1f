"""Group statistics that scale: exact medians without collecting a large group.

Spark's exact ``median`` keeps every distinct value of a group in one buffer, which is fast but breaks on a very large
group. ``exact_medians`` uses it for groups of up to 100,000 values. In a larger group it selects the middle
values by counting:

1. ``percentile_approx`` gives a narrow band around the middle;
2. one aggregation counts the values below the band, above it and in 1,024 equal ranges inside it, with the smallest and largest
   value of each, which tells the range that holds the middle rank. This is repeated inside that range until it holds
   few values; two middle values in different ranges are known at once;
3. those few values are sorted to pick the middle.

No task sorts or holds a large group. The result equals the exact median (mean of the two middle values for an
even count) over non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrospark.session import materialize

COLUMN = "column_name"
VALUE = "__value"
# Values of a group that may be held or sorted in one place.
_MOST = 100_000
# Equal ranges that values around the median are counted in.
_RANGES = 1024


def unpivot_values(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                   keep_nulls: bool = False) -> DataFrame:
    """Long form ``(by..., column_name, __value)`` with values as doubles."""
    by = list(by)
    pairs = [F.struct(F.lit(c).alias(COLUMN), F.col(c).cast("double").alias(VALUE)) for c in cols]
    long = df.select(*by, F.explode(F.array(*pairs)).alias("__p")).select(*by, "__p.*")
    if not keep_nulls:
        long = long.filter(F.col(VALUE).isNotNull() & ~F.isnan(F.col(VALUE)))
    return long


def _pivot_back(long: DataFrame, by: Sequence[str], cols: Sequence[str], stat: str) -> DataFrame:
    by = list(by)
    aggs = [F.max(F.when(F.col(COLUMN) == F.lit(c), F.col(stat))).alias(c) for c in cols]
    if by:
        return long.groupBy(*by).agg(*aggs)
    return long.agg(*aggs)


def exact_median_long(long: DataFrame, groups: Sequence[str], accuracy: int = 10000,
                      few_groups: bool = False) -> DataFrame:
    """Exact median of ``__value`` per ``groups`` for a long table of non-null values.

    ``few_groups`` states that the number of groups is bounded by the query
    (for instance one per column of a whole-table statistic), so the per-group
    ranges are broadcast instead of shuffling the values by group.
    """
    g = list(groups) or ["__all"]
    if not groups:
        long = long.withColumn("__all", F.lit(0))
    large = materialize(long.groupBy(*g).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > _MOST))
    if large.isEmpty():
        found = long.groupBy(*g).agg(F.median(VALUE).alias("median"))
    else:
        # More than _MOST values each, so these groups are few compared with the values.
        few = F.broadcast(large) if few_groups else large
        found = long.join(few, on=g, how="left_anti").groupBy(*g).agg(F.median(VALUE).alias("median")).unionByName(
            _selected_medians(long.join(few.select(*g), on=g, how="left_semi"), g, accuracy, few_groups))
    return found if groups else found.drop("__all")


def _range_of(v: Column) -> Column:
    """Number of the range that a value falls into, rising with the value; at least two ranges hold a group's values."""
    lo, hi = F.col("__lo"), F.col("__hi")
    share = F.try_divide(v / 4 - lo / 4, hi / 4 - lo / 4)
    endless = F.abs(lo).isin(float("inf")) | F.abs(hi).isin(float("inf"))
    inside = F.when(~endless, F.floor(share * _RANGES)).when(F.abs(v) == float("inf"), F.when(v < 0, 0).otherwise(3)) \
        .otherwise(F.when(v < 0, 1).otherwise(2))
    return F.when(v < lo, -1).when(v > hi, _RANGES + 1).otherwise(F.coalesce(inside, F.lit(0))).cast("int")


def _selected_medians(values: DataFrame, g: list[str], accuracy: int, few_groups: bool) -> DataFrame:
    """Medians of large groups, by counting values in ever narrower ranges."""
    def with_ranges(ranges: DataFrame) -> DataFrame:
        return values.join(F.broadcast(ranges) if few_groups else ranges, on=g, how="inner")

    half, v = min(8.0 / accuracy, 0.5), F.col(VALUE)
    band = F.percentile_approx(v, F.array(F.lit(0.5 - half), F.lit(0.5 + half)), accuracy)
    ranges = materialize(values.groupBy(*g).agg(F.count(F.lit(1)).alias("__n"), band.alias("__q")).select(
        *g, "__n", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi")))
    middle, after = F.floor((F.col("__n") + 1) / 2), F.floor(F.col("__n") / 2) + 1
    order = Window.partitionBy(*g).orderBy("__range")
    known = []
    while not ranges.isEmpty():
        counted = with_ranges(ranges).groupBy(*g, "__n", _range_of(v).alias("__range")).agg(
            F.count(F.lit(1)).alias("__c"), F.min(v).alias("__lo"), F.max(v).alias("__hi"))
        upto = F.sum("__c").over(order.rowsBetween(Window.unboundedPreceding, 0))
        found = materialize(counted.withColumns({"__upto": upto, "__next": F.lead("__lo").over(order)})
                            .filter((F.col("__upto") >= middle) & (F.col("__upto") - F.col("__c") < middle)))
        # The range ends between the two middle values, or all its values are equal.
        split = F.col("__upto") < after
        decided = split | (F.col("__lo") == F.col("__hi"))
        known.append(found.filter(decided).select(*g, ((F.col("__hi") + F.when(split, F.col("__next")).otherwise(F.col("__hi"))) / 2)
                                                  .alias("median")))
        few = found.filter(~decided & (F.col("__c") <= _MOST))
        inside = with_ranges(few).filter(v.between(F.col("__lo"), F.col("__hi"))).groupBy(*g).agg(
            F.array_sort(F.collect_list(v)).alias("__v"), F.first("__n").alias("__n"),
            F.first(F.col("__upto") - F.col("__c")).alias("__before"))
        at = [F.get("__v", (rank - F.col("__before") - 1).cast("int")) for rank in (middle, after)]
        known.append(inside.select(*g, ((at[0] + at[1]) / 2).alias("median")))
        ranges = found.filter(~decided & (F.col("__c") > _MOST)).select(*g, "__n", "__lo", "__hi")
    return reduce(DataFrame.unionByName, known)


def exact_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                  accuracy: int = 10000) -> DataFrame:
    """Exact median of each column of ``cols`` per ``by`` group (whole table if empty).

    Returns one row per group having a non-null value, with one column per
    input column (null where the group has no value); callers join it back
    with a left join. With no ``by``, exactly one row.
    """
    by = list(by)
    long = unpivot_values(df, by, cols)
    med = exact_median_long(long, [*by, COLUMN], accuracy, few_groups=not by)
    return _pivot_back(med, by, cols, "median")


def approx_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                   accuracy: int = 10000) -> DataFrame:
    """Approximate median per column and group; rank error at most n/accuracy."""
    by = list(by)
    aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)
