"""Near-duplicate groups by an LSH forest over MinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.llm.common import attach_by_key, connected_components, fixed_bytes, id_and_text, if_few, join_measured
from agrospark.session import materialize

HASHES = 64        # MinHash values per text
ORDERS = 16        # sorted orders; order i starts at value 4 * i of the signature
MIN_DEPTH = 4      # leading values that neighbours share at least
DEPTH = 16         # values that texts are sorted by; dense regions are told apart by the later ones
WINDOW = 256       # sorted neighbours a text is compared with; where texts are dense these share longer prefixes
BLOCK_ROWS = 1024  # texts whose full sets are compared in one task at a time
BLOCK_SHINGLES = 8_000_000
VISITORS = 8192    # texts that one task compares with a block
SAMPLE = 20_000    # texts from which the frequent shingles are estimated
COMMON = 500_000   # frequent shingles that every task knows
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_RANDOM = np.random.default_rng(1)
_FACTORS = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z count as a-z; words end at ASCII white space. Fewer than ``words`` words
    make one shingle of all of them; no word makes none.
    """
    parts = text.encode().translate(_LOWER).split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    span = min(words, len(parts))
    count = len(parts) - span + 1
    out = np.full(count, span, np.uint64)
    for i in range(span):
        out = (out ^ hashed[i:i + count]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, values, sketches = [], [], [], []
            for text in batch["text"]:
                found = shingle_hashes(text.as_py(), words)
                sizes.append(len(found))
                if not len(found):
                    keys.append(None)
                    values.append(None)
                    sketches.append(None)
                    continue
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                lowest = np.full(HASHES, 2**64 - 1, np.uint64)
                for at in range(0, len(found), 4096):
                    part = found[None, at:at + 4096] * _FACTORS
                    np.minimum(lowest, (part ^ (part >> np.uint64(32))).min(axis=1), out=lowest)
                lowest >>= np.uint64(8)
                values.append(lowest.astype(">u2").tobytes())
                sketches.append(lowest.astype(np.uint8).tobytes())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (keys, values, sketches))],
                ["doc_id", "n_shingles", "set_key", "signature", "sketch"])
    return run


def _neighbour_links(least_equal: int):
    """Link texts of one sorted order that share MIN_DEPTH leading values and enough of the signature.

    Emits (a, b) pairs that connect the same texts as all such neighbour pairs would, at most
    one per row and merge.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region = None
        near = np.zeros((0, HASHES), np.uint8)
        roots = np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            order = batch["place"].to_numpy()
            prefix = fixed_bytes(batch["label"], 2 * DEPTH)[:, :2 * MIN_DEPTH].copy().view(np.uint64).ravel()
            sketch = fixed_bytes(batch["sketch"], HASHES)
            ids = batch["doc_id"].to_numpy()
            new = np.append(True, (prefix[1:] != prefix[:-1]) | (order[1:] != order[:-1]))
            new[0] = region != (order[0], prefix[0])
            alone = new & np.append(new[1:], False)  # the last row may go on in the next batch
            out: list[tuple[int, int]] = []
            for i in np.flatnonzero(~alone):
                if new[i]:
                    near, roots = sketch[i:i + 1], ids[i:i + 1].copy()
                    continue
                own = ids[i]
                linked = np.unique(roots[(near == sketch[i]).sum(axis=1) >= least_equal])
                if len(linked):
                    out += [(own, linked[0]), *((r, linked[0]) for r in linked[1:])]
                    own = linked[0]
                    roots[np.isin(roots, linked[1:])] = own
                near = np.concatenate([near[-WINDOW + 1:], sketch[i:i + 1]])
                roots = np.append(roots[-WINDOW + 1:], own)
            region = (order[-1], prefix[-1])
            pairs = np.array(out, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def _linked_in_block(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(id, lowest linked id) after comparing the full sets of a block of texts."""
    sizes = np.array([len(s) for s in sets])
    starts = np.append(0, np.cumsum(sizes)[:-1])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    names = np.array(ids)
    group = names.copy()
    mark = np.zeros(len(distinct), np.int32)
    for i in range(len(ids)):
        if (group == group[i]).all():
            break
        own = flat[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[flat], starts)
        mark[own] = 0
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        met = np.unique(group[linked])
        group[np.isin(group, met)] = met[0]
    return [(int(a), int(b)) for a, b in zip(names, group) if a != b]


def _confirmed_links(words: int, percent: int):
    """Compare full sets of neighbouring rows of a partition sorted by (cluster, label)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, sets, fresh = None, [], [], 0

        def flush(keep_half: bool) -> pa.RecordBatch:
            nonlocal ids, sets, fresh
            pairs = np.array(_linked_in_block(ids, sets, percent) if fresh and len(ids) > 1 else [], np.int64)
            half = len(ids) // 2 if keep_half else len(ids)
            ids, sets, fresh = ids[half:], sets[half:], 0
            pairs = pairs.reshape(-1, 2)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            for doc_id, cluster, large, text in zip(*(batch[c] for c in ("doc_id", "cluster", "large", "text"))):
                if cluster.as_py() != at:
                    if ids:
                        yield flush(False)
                    at = cluster.as_py()
                elif large.as_py() and (len(ids) >= BLOCK_ROWS or sum(map(len, sets)) >= BLOCK_SHINGLES):
                    yield flush(True)
                ids.append(doc_id.as_py())
                sets.append(shingle_hashes(text.as_py(), words))
                fresh += 1
        if ids:
            yield flush(False)
    return run


def _order_label(order: str, depth: int = DEPTH) -> str:
    """SQL for the ``depth`` signature values that a sorted order starts with."""
    return f"substring(concat(signature, signature), {order} * {2 * MIN_DEPTH} + 1, {2 * depth})"


def _rarest_first(words: int, common: np.ndarray, counts: np.ndarray):
    """Each text's shingles, ordered by the counts of the sorted hashes ``common`` (0 if not in it), then by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for text in batch["text"]:
                found = shingle_hashes(text.as_py(), words)
                if len(common):
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    found = found[np.lexsort((found, np.where(common[at] == found, counts[at], 0)))]
                sets.append(found.view(np.int64))
            yield pa.record_batch([batch["doc_id"], batch["component"], pa.array(sets, pa.list_(pa.int64()))],
                                  ["doc_id", "component", "shingles"])
    return run


def _links_to_blocks(percent: int):
    """Compare visiting texts with the members of a block, in a partition sorted by (block, part, visits).

    Emits (a, b) pairs that connect the same texts as all pairs at the limit would, at most one per text and merge.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        names = ("block", "part", "visits", "doc_id", "shingles")
        for batch in batches:
            out: list[tuple[int, int]] = []
            for block, part, visits, doc_id, shingles in zip(*(batch[c] for c in names)):
                place, own, found = (block.as_py(), part.as_py()), doc_id.as_py(), shingles.values.to_numpy()
                if place != at:
                    at, ids, sets, flat = place, [], [], None
                if not visits.as_py():
                    ids.append(own)
                    sets.append(found)
                    continue
                if flat is None:
                    sizes = np.array([len(s) for s in sets])
                    starts = np.append(0, np.cumsum(sizes)[:-1])
                    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
                    group, mark = np.array(ids), np.zeros(len(known), np.int32)
                spots = np.minimum(np.searchsorted(known, found), len(known) - 1)
                spots = spots[known[spots] == found]
                mark[spots] = 1
                shared = np.add.reduceat(mark[flat], starts)
                mark[spots] = 0
                met = np.unique(group[100 * shared >= percent * (sizes + len(found) - shared)])
                out += [(own, int(m)) for m in met if m != own]
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
            pairs = np.array(out, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def _links_across(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) that link all texts at the limit whose ``component`` differs.

    ``texts`` has doc_id, text, component and a ``block`` of up to about BLOCK_ROWS texts that are likely alike. With shingles in one order for
    all texts, a pair at the limit has its first common shingle near the start of both sets. Through such
    shingles each text finds the blocks that may hold a partner, visits each of them once and is compared with the
    full sets there. Rare shingles come first, so what many texts share is seldom looked up. The order is estimated from a sample; any
    order finds all pairs.
    """
    kind = "doc_id bigint, component bigint, shingles array<bigint>"
    none = np.zeros(0, np.uint64)
    sampled = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(texts.count() // SAMPLE + 1)) == 0)
    seen = (sampled.mapInArrow(_rarest_first(words, none, none), kind).select(F.explode("shingles").alias("shingle"))
            .groupBy("shingle").count().where("count > 1").orderBy(F.desc("count")).limit(COMMON).toArrow())
    common = seen["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    sets = materialize(texts.mapInArrow(_rarest_first(words, common[order], seen["count"].to_numpy()[order]), kind)
                       .join(texts.select("doc_id", "block"), "doc_id"))
    # The smaller set of a pair needs to be looked up by a shorter start than the larger one.
    starts = materialize(sets.withColumn("n", F.size("shingles").cast("bigint")).select(
        "doc_id", "component", "block", "n", F.posexplode(F.expr(
            f"slice(shingles, 1, cast(n - (n * {percent} + 99) div 100 + 1 as int))")).alias("at", "shingle"))
        .withColumn("short", F.expr(f"at <= n - (2 * {percent} * n + {99 + percent}) div {100 + percent}"))
        # At a pair's first common shingle, each text has room for the common shingles that the other's size asks for.
        .withColumn("room", F.expr(f"100 * n - {100 + percent} * at")))
    held = starts.groupBy("shingle", "block").agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("room").alias("most_room"),
        F.min("component").alias("first"), F.max("component").alias("last"))
    smaller = starts.where("short").select("shingle", "doc_id", "component", "n", "room")
    visits = materialize(smaller.join(held, "shingle").where(
        f"(first != component or last != component) and n <= most_n and most_room >= {percent} * n and room >= {percent} * least_n")
        .select("doc_id", "block").distinct())
    # A block with many visitors is copied, so that each copy has about VISITORS of them.
    parts = materialize(visits.groupBy("block").agg(F.expr(f"count(*) div {VISITORS} + 1").alias("parts")))
    members = sets.join(parts, "block").select(
        "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("visits"), "doc_id", "shingles")
    visitors = visits.join(parts, "block").join(sets.select("doc_id", "shingles"), "doc_id").select(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"), F.lit(True).alias("visits"), "doc_id", "shingles")
    return (members.unionByName(visitors).repartition("block", "part").sortWithinPartitions("block", "part", "visits")
            .mapInArrow(_links_to_blocks(percent), "a bigint, b bigint"))


def _not_fully_compared(named: DataFrame, clusters: DataFrame) -> DataFrame:
    """Texts (doc_id, component, block) of dense regions and large clusters that hold more than one component.

    ``named`` has doc_id, signature and component of each text, ``clusters`` the doc_id and cluster of texts in large clusters.
    A text's block is a part of the largest such region or cluster that it lies in.
    """
    several = F.min("component") != F.max("component")
    regions = named.select("doc_id", "component", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("place")).select(
        "doc_id", "component", "place", F.expr(_order_label("place", MIN_DEPTH)).alias("label"))
    dense = materialize(regions.groupBy("place", "label").agg(F.count("*").alias("members"), several.alias("several"))
                        .where((F.col("members") > WINDOW) & F.col("several")).select("place", "label", "members"))
    members = join_measured(named.select("doc_id", "component"), clusters, "doc_id")
    split = materialize(members.groupBy("cluster").agg(F.count("*").alias("members"), several.alias("several"))
                        .where("several").select("cluster", "members"))
    part = F.expr(f"pmod(xxhash64(doc_id), home.members div {BLOCK_ROWS} + 1)")
    return materialize(
        join_measured(regions, dense, ["place", "label"]).select("doc_id", "component", "members", F.xxhash64("place", "label").alias("name"))
        .unionByName(join_measured(members, split, "cluster").select("doc_id", "component", "members", F.xxhash64("cluster").alias("name")))
        .groupBy("doc_id", "component").agg(F.max(F.struct("members", "name")).alias("home"))
        .select("doc_id", "component", F.xxhash64("home.name", part).alias("block")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                percent: int = 80) -> DataFrame:
    """Group texts whose word-shingle sets have at least ``percent`` % of their union in common.

    Texts with equal sets are represented by one of them. An LSH forest sorts the
    representatives' signatures in ORDERS orders; sorted neighbours with a common prefix and
    similar signatures become clusters. The full sets of a cluster are then compared with each
    other, and only confirmed links form components. A cluster beyond one block is compared in overlapping
    blocks, so no task holds a whole large group. Where more texts are alike than were compared with each other, all
    remaining pairs are looked up by their rarest shingles. A pair just at the limit is missed with a
    probability below 0.001, if its signatures differ in all 16 orders.

    Returns one row per input row: doc_id, n_shingles, component_id (lowest doc_id reachable by links), kept
    (doc_id = component_id). Texts without words, null text included, are linked with nothing. Rows
    repeated with one id share a component; rows without an id are kept, with a null component, and link nothing.
    An empty table gives an empty result. Other columns are not read.
    """
    texts = id_and_text(docs, id_col, text_col)
    signed = materialize(texts.mapInArrow(
        _signatures(words), "doc_id bigint, n_shingles bigint, set_key binary, signature binary, sketch binary"))
    sets = materialize(signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("signature", "sketch", "n_shingles"))))
    forest = (sets.select(F.col("first_id").alias("doc_id"), "signature", "sketch",
                          F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("place"))
              .select("place", F.expr(_order_label("place")).alias("label"), "doc_id", "sketch")
              .repartitionByRange("place", "label", "doc_id").sortWithinPartitions("place", "label", "doc_id"))
    # Signatures of texts at the limit agree in fewer values than this once in 10,000 times.
    least_equal = int(HASHES * percent / 100 - 4 * (HASHES * percent / 100 * (1 - percent / 100)) ** 0.5)
    candidates = forest.mapInArrow(_neighbour_links(least_equal), "a bigint, b bigint")
    clusters = materialize(connected_components(candidates).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster")))
    weighed = materialize(join_measured(sets.select(F.col("first_id").alias("doc_id"), "n_shingles", "signature"),
                                        clusters, "doc_id"))
    sizes = materialize(weighed.groupBy("cluster").agg(F.count("*").alias("members"),
                                                       F.sum("n_shingles").alias("shingles")))
    large = (F.col("members") > BLOCK_ROWS) | (F.col("shingles") > BLOCK_SHINGLES)
    placed = materialize(attach_by_key(weighed, sizes, "cluster", "members", weighed.count()).select(
        "doc_id", "cluster", large.alias("large"),
        F.when(large, F.expr(_order_label("0"))).otherwise(F.lit(b"")).alias("label"),
        F.when(large, F.col("doc_id")).otherwise(F.lit(0)).alias("tie")))
    with_id = texts.where("doc_id is not null")
    links = (join_measured(with_id, placed, "doc_id").repartitionByRange("cluster", "label", "tie")
             .sortWithinPartitions("cluster", "label", "tie").select("doc_id", "cluster", "large", "text")
             .mapInArrow(_confirmed_links(words, percent), "a bigint, b bigint"))
    components = materialize(connected_components(links).withColumnRenamed("node", "first_id"))
    named = materialize(sets.join(components, "first_id", "left").select(
        F.col("first_id").alias("doc_id"), "signature", F.coalesce("component", "first_id").alias("component")))
    remaining = _not_fully_compared(named, placed.where("large").select("doc_id", "cluster"))
    if not remaining.isEmpty():
        across = _links_across(materialize(join_measured(with_id, remaining, "doc_id")), words, percent)
        components = connected_components(components.select(F.col("first_id").alias("a"), F.col("component").alias("b"))
                                          .unionByName(across)).withColumnRenamed("node", "first_id")
    resolved = materialize(sets.select("set_key", "first_id", "copies").join(components, "first_id", "left").select(
        "set_key", "copies", F.coalesce("component", "first_id").alias("component_id")))
    with_words = F.col("set_key").isNotNull() & F.col("doc_id").isNotNull()
    grouped = attach_by_key(signed.where(with_words).select("doc_id", "n_shingles", "set_key"), resolved, "set_key",
                            "copies", signed.count()).select("doc_id", "n_shingles", "component_id")
    single = signed.where(~with_words).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(single).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """Rows of ``docs`` with the lowest id of each near-duplicate group, and rows without an id."""
    found = near_copies(docs, id_col, text_col, words, percent)
    dropped = materialize(found.where(~F.col("kept")).select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(if_few(dropped), docs[id_col] == dropped["_id"], "left_anti")
