"""Boosted-tree dumps (nested JSON, one document per tree) to a node table.

Each level of nesting is parsed with ``from_json`` (children kept as raw JSON
text) and exploded, so a tree of any depth becomes one row per node without
Python parsing. Split names resolve to a feature index by name first, then by
the ``f<index>`` form; a name that resolves to nothing rejects the whole tree.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrospark.operators.scoring import Node
from agrospark.session import materialize
from agrospark.sources.payloads import is_json

NODE_SCHEMA = T.StructType([
    T.StructField("nodeid", T.IntegerType()),
    T.StructField("leaf", T.DoubleType()),
    T.StructField("split", T.StringType()),
    T.StructField("split_condition", T.DoubleType()),
    T.StructField("yes", T.IntegerType()),
    T.StructField("no", T.IntegerType()),
    T.StructField("missing", T.IntegerType()),
    T.StructField("children", T.ArrayType(T.StringType())),
])

# Levels after which the remaining documents are stored, to keep plans short.
_LEVELS_PER_TABLE = 16


def parse_nodes(trees: DataFrame, keys=("model", "version", "tree_id"), dump: str = "dump",
                levels: int | None = None) -> DataFrame:
    """One row per node: keys, node_id, is_leaf, split, threshold, leaf_value, left, right, missing.

    Also returns rows for unparseable documents with ``bad_json`` true.
    ``levels`` is the expected nesting depth (for example the models' maximum
    depth plus one); deeper levels are still followed, found by one check
    after the expected levels instead of one check per level.
    """
    keys = list(keys)
    level = trees.select(*keys, F.col(dump).alias("__doc"))
    parts = []
    for k in count():
        if k and k % _LEVELS_PER_TABLE == 0:
            level = materialize(level)
        parsed = level.select(*keys, "__doc", F.from_json("__doc", NODE_SCHEMA).alias("n"))
        parts.append(parsed.select(
            *keys,
            F.col("n.nodeid").alias("node_id"),
            F.col("n.leaf").isNotNull().alias("is_leaf"),
            F.col("n.split").alias("split"),
            F.col("n.split_condition").alias("threshold"),
            F.col("n.leaf").alias("leaf_value"),
            F.col("n.yes").alias("left"),
            F.col("n.no").alias("right"),
            F.col("n.missing").alias("missing"),
            (~is_json("__doc") | F.col("n.nodeid").isNull()).alias("bad_json")))
        level = parsed.select(*keys, F.explode("n.children").alias("__doc"))
        if levels is not None and k + 1 < levels:
            continue
        if level.isEmpty():
            break
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flatten_tree_dumps(trees: DataFrame, cards: DataFrame,
                       levels: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Node table of every tree and the trees rejected with a reason.

    ``cards`` supplies the ordered feature list of each (model, version); it
    has one row per model version and is broadcast.
    """
    keys = ["model", "version", "tree_id"]
    distinct_trees = trees.dropDuplicates(keys + ["dump"])
    nodes = parse_nodes(distinct_trees, keys, levels=levels)
    feats = cards.select("model", "version", "features").dropDuplicates(["model", "version"])
    with_f = nodes.join(F.broadcast(feats), on=["model", "version"], how="left")
    by_name = F.array_position(F.col("features"), F.col("split")).cast("int") - 1
    idx_text = F.regexp_extract(F.col("split"), r"^f([0-9]+)$", 1)
    by_index = F.when(idx_text != "", idx_text.try_cast("int"))
    resolved = F.when(by_name >= 0, by_name).when(
        (by_index >= 0) & (by_index < F.size("features")), by_index)
    with_f = with_f.withColumn("feature", F.when(~F.col("is_leaf"), resolved))
    reason = (F.when(F.col("bad_json"), F.lit("unparseable node"))
              .when(F.col("features").isNull(), F.lit("no model card"))
              .when(~F.col("is_leaf") & F.col("feature").isNull(), F.concat(F.lit("unknown split "), F.col("split")))
              .when(~F.col("is_leaf") & F.col("threshold").isNull(), F.lit("split without threshold")))
    flagged = with_f.withColumn("__reason", reason)
    rejected = flagged.filter(F.col("__reason").isNotNull()).groupBy(*keys).agg(
        F.min("__reason").alias("reason"))
    good = flagged.join(rejected.select(*keys), on=keys, how="left_anti")
    node_table = good.select(
        "model", "version", "tree_id", "node_id", "is_leaf",
        F.col("feature").cast("int").alias("feature"),
        F.when(~F.col("is_leaf"), F.col("threshold")).alias("threshold"),
        F.when(F.col("is_leaf"), F.col("leaf_value")).alias("leaf_value"),
        F.when(~F.col("is_leaf"), F.col("left")).alias("left"),
        F.when(~F.col("is_leaf"), F.col("right")).alias("right"),
        F.when(~F.col("is_leaf"), F.col("missing")).alias("missing"))
    return node_table, rejected


def tree_dump(tree: Mapping[int, Node], features: Sequence[str]) -> str:
    """One tree as the nested JSON document that :func:`flatten_tree_dumps` reads."""
    def document(node_id: int, depth: int) -> dict:
        n = tree[node_id]
        if n.is_leaf:
            return {"nodeid": node_id, "leaf": n.leaf_value}
        return {"nodeid": node_id, "depth": depth, "split": features[n.feature], "split_condition": n.threshold,
                "yes": n.left, "no": n.right, "missing": n.missing,
                "children": [document(n.left, depth + 1), document(n.right, depth + 1)]}

    return json.dumps(document(0, 0))
