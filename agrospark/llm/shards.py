"""Assign rows to shards with a hierarchical weighted hash tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrospark.llm.common import join_measured, numbered_columns
from agrospark.session import materialize

# Ranges in which the rows of a shard are numbered side by side.
SLOT_RANGES = 4096


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; its region, rack and number name its draws, so they never change."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards, filling racks and regions one after another."""
    return [Shard(i // (per_rack * racks), i // per_rack, i) for i in range(shards)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that a key descends to.

    At each level the children of the node reached so far draw exponential times from the key and their place in
    the tree, faster with a higher summed weight, and the earliest one wins. Draws of other nodes have no part in it,
    so weight that moves between two shards of a rack moves rows inside that rack alone, and a new region takes
    rows from the others without moving any among them.
    """
    def descend(shards: list[Shard], path: tuple[int, ...]) -> Column:
        if len(path) == 3:
            return F.lit(path[-1])
        level = ("region", "rack", "number")[len(path)]
        names = sorted({getattr(s, level) for s in shards})
        below = {n: [s for s in shards if getattr(s, level) == n] for n in names}
        reached = [descend(below[n], (*path, n)) for n in names]
        if len(names) == 1:
            return reached[0]
        draws = []
        for n, shard in zip(names, reached):
            unit = (F.shiftrightunsigned(F.xxhash64(key, *map(F.lit, (*path, n))), 11) + 1) / F.lit(2.0**53)
            time = -F.log(unit) / F.lit(float(sum(s.weight for s in below[n])))
            draws.append(F.struct(time.alias("time"), F.lit(n).alias("node"), shard.alias("shard")))
        return F.least(*draws)["shard"]

    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a weight")
    return descend(live, ())


def place_rows(rows: DataFrame, tree: list[Shard], id_col: str = "doc_id") -> DataFrame:
    """Add shard and slot: the row's shard, and its place there from 0 without gaps.

    The id and the tree alone decide the shard, so equal and null ids share one. Places follow hashed id
    ranges; each range is numbered on its own and starts behind the rows of the ranges before it, so no task
    numbers a whole shard. An empty table stays empty. ``rows`` must not have columns named shard or slot.
    """
    plain = numbered_columns(rows)
    key = F.col(plain.columns[rows.columns.index(id_col)])
    place = {"shard": shard_of(key, tree), "range": F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_RANGES)).cast("int")}
    counts = plain.select(*(c.alias(n) for n, c in place.items())).groupBy("shard", "range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(counts.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("shard", "range").orderBy(key)
    return (join_measured(plain.withColumns(place).withColumn("at", F.row_number().over(within)), offsets, ["shard", "range"])
            .select(*(F.col(c).alias(name) for c, name in zip(plain.columns, rows.columns)), "shard",
                    (F.col("before") + F.col("at") - 1).cast("bigint").alias("slot")))
