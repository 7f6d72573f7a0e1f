"""Seeded, partition-independent random choices with exact counts.

Each row gets a uniform draw keyed by its content and the seed; rows are then
ranked by that draw within their group with
:func:`agrospark.operators.ordered.hash_rank`, which splits a large group over
many tasks. Quotas are compared with the rank, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.functions import keyed_random
from agrospark.operators.ordered import attach_one_row, hash_rank

_ORDERABLE = ("string", "int", "bigint", "double", "float", "date", "timestamp", "boolean",
              "smallint", "tinyint", "timestamp_ntz")


def orderable_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in _ORDERABLE or dtype.startswith("decimal")]


def assign_categories(df: DataFrame, by: Sequence[str] = ("site_id",), percents: Sequence[int] = (30, 50),
                      seed: int = 42, name: str = "categorie") -> DataFrame:
    """Classes 1, 2, ... with exact quotas per group: floor(p_i n / 100) rows for each
    listed percentage and the remainder for the last class."""
    cols = orderable_columns(df)
    drawn = df.withColumn("__u", keyed_random.uniform(seed, "categorie", *cols))
    ranked = hash_rank(drawn, by, "__u", cols, name="__rank", count_name="__n")
    rank = F.col("__rank")
    out = None
    bound = F.lit(0).cast("long")
    for i, pct in enumerate(percents):
        bound = bound + F.expr(f"__n * {int(pct)} div 100")
        cond = rank <= bound
        out = F.when(cond, F.lit(i + 1)) if out is None else out.when(cond, F.lit(i + 1))
    out = out.otherwise(F.lit(len(percents) + 1)) if out is not None else F.lit(1)
    return ranked.withColumn(name, out.cast("int")).drop("__u", "__rank", "__n")


def split_quotas(df: DataFrame, label: str = "pump_status", test_size: float = 0.2) -> DataFrame:
    """One row with the exact sizes of a stratified split of the rows labelled 0 or 1.

    n0, n1 and n count the rows, test is ceil(test_size n), and test0 and test1 are the classes' shares of it:
    floor(test n_c / n), plus a leftover seat for the larger fractional part (class 0 on a tie). ``flat`` tells
    that a class has fewer than 2 rows; the split then ignores classes, and only ``test`` is fixed.
    """
    frac = Fraction(test_size).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    counts = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    sized = counts.withColumn("n", F.col("n0") + F.col("n1")).withColumn("test", F.expr(f"(n * {num} + {den - 1}) div {den}"))
    # Products of two row counts outgrow BIGINT from some billion rows.
    seats = sized.withColumns({f"p{c}": F.expr(f"CAST(test AS DECIMAL(19, 0)) * CAST(n{c} AS DECIMAL(19, 0))") for c in (0, 1)})
    seats = seats.withColumns({name: F.expr(f"if(n = 0, 0, {value})") for name, value in (
        ("f0", "p0 div n"), ("f1", "p1 div n"), ("r0", "p0 % n"), ("r1", "p1 % n"))})
    return seats.select(
        "n0", "n1", "n", "test", ((F.col("n0") < 2) | (F.col("n1") < 2)).alias("flat"),
        F.expr("f0 + if(test - f0 - f1 >= 1 and r0 >= r1, 1, 0)").alias("test0"),
        F.expr("f1 + if(test - f0 - f1 >= 1 and r1 > r0, 1, 0)").alias("test1"))


def stratified_split(df: DataFrame, label: str = "pump_status", test_size: float = 0.2,
                     seed: int = 42, name: str = "split") -> DataFrame:
    """Exact, seeded train/test split of the rows labelled 0 or 1, stratified on the label.

    The parts have the sizes of :func:`split_quotas`. ``name`` is 'train' or 'test'.
    """
    labelled = df.filter(F.col(label).isin(0, 1))
    cols = orderable_columns(labelled)
    drawn = labelled.withColumn("__u", keyed_random.uniform(seed, "split", *cols))

    quotas = split_quotas(labelled, label, test_size)
    quotas = quotas.select(*(F.col(c).alias(f"__{c}") for c in quotas.columns))
    with_q = attach_one_row(drawn, quotas)
    group = F.when(F.col("__flat"), F.lit(-1)).otherwise(F.col(label))
    quota = (F.when(F.col("__flat"), F.col("__test"))
             .when(F.col(label) == 0, F.col("__test0")).otherwise(F.col("__test1")))
    size = (F.when(F.col("__flat"), F.col("__n"))
            .when(F.col(label) == 0, F.col("__n0")).otherwise(F.col("__n1")))
    keyed = with_q.withColumns({"__g": group, "__quota": quota, "__gn": size})
    ranked = hash_rank(keyed, ["__g"], "__u", cols, name="__rank", count_name="__gn")
    out = ranked.withColumn(name, F.when(F.col("__rank") <= F.col("__quota"), F.lit("test"))
                            .otherwise(F.lit("train")))
    return out.drop("__u", "__g", "__quota", "__rank", "__gn", *quotas.columns)


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for a seed on any partitioning.

    A distributed top-k on the keyed draw: each task keeps its n best rows.
    """
    cols = orderable_columns(df)
    drawn = df.withColumn("__u", keyed_random.uniform(seed, "sample", *cols))
    return drawn.orderBy("__u", *cols).limit(n).drop("__u")
