"""Helpers shared by the corpus operators: inputs, joins on hot keys, connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.session import materialize

# A key counts as hot when it holds at least one in HOT_SHARE of all rows, so there
# are never more than HOT_SHARE hot keys and their values can be broadcast.
HOT_SHARE = 10_000
# Rows of a few numbers that may be broadcast after counting them.
BROADCAST_ROWS = 200_000


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as doc_id BIGINT and text; null text becomes empty."""
    return docs.select(docs[id_col].cast("bigint").alias("doc_id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def numbered_columns(df: DataFrame) -> DataFrame:
    """The same rows with columns named c0, c1 and so on, which no column that an operator adds can clash with."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def attach_by_key(rows: DataFrame, values: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one row of ``values`` per ``key``, where keys may be hot.

    ``weight`` counts the rows a key has and ``total`` all rows. Keys with at least
    total / HOT_SHARE rows are joined by broadcast (at most HOT_SHARE of them exist);
    the others by a shuffle in which no key is large. ``values`` should be a stored table.
    """
    hot = F.col(weight) * HOT_SHARE >= F.lit(total)
    names = [*rows.columns, *(c for c in values.columns if c != key)]
    few = F.broadcast(values.where(hot))
    by_broadcast = rows.join(few, key)
    by_shuffle = rows.join(few.select(key), key, "left_anti").join(values.where(~hot), key)
    return by_broadcast.select(names).unionByName(by_shuffle.select(names))


def if_few(small: DataFrame) -> DataFrame:
    """Ask for a broadcast of a narrow stored table if its counted rows are few."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def join_measured(rows: DataFrame, small: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a narrow stored table: broadcast when its counted rows are few, else by shuffle."""
    return rows.join(if_few(small), key, how)


def fixed_bytes(column: pa.Array, width: int) -> np.ndarray:
    """A binary column whose values all have ``width`` bytes, as a (rows, width) byte matrix."""
    if not len(column):
        return np.zeros((0, width), np.uint8)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].reshape(-1, width)


def _pair_state(pairs: DataFrame) -> tuple:
    seen = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 7))")).first()
    return tuple(seen)


def _with_lowest(pairs: DataFrame, total: int) -> DataFrame:
    """Each pair with the lowest partner ``low`` of its first member."""
    low = materialize(pairs.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("partners")))
    return attach_by_key(pairs, low, "a", "partners", total)


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the lowest node they can reach: one row (node, component) per node.

    ``links`` has two BIGINT columns. Alternates large-star and small-star steps, which hang
    nodes below ever lower neighbours until every component is one star; the number of
    steps grows with the logarithm of the longest path. Each step is stored, so
    a lost executor repeats one step only.
    """
    a, b = links.columns
    first, second = F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    pairs = materialize(links.where(F.col(a) != F.col(b)).select(first, second).distinct())
    state = _pair_state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_lowest(both, 2 * state[0]).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = materialize(large.distinct())
        small = _with_lowest(large, large.count())
        below = small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = materialize(below.unionByName(small.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, _pair_state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
