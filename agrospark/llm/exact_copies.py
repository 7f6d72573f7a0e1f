"""Exact duplicate removal by a tree merge of sorted digest runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.llm.common import attach_by_key, id_and_text, if_few, numbered_columns
from agrospark.session import materialize

RUN_SCHEMA = "run int, digest binary, best bigint, n bigint"
_ARROW_RUN = pa.schema([("run", pa.int32()), ("digest", pa.binary()), ("best", pa.int64()), ("n", pa.int64())])
_NO_ID = np.iinfo(np.int64).max


def merge_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold equal neighbours of a partition sorted by (run, digest) into one entry each.

    Digests are compared in full; the lowest ``best`` and the summed count stay. Only one
    batch and the entry still open at its end are held.
    """
    still_open = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch.cast(_ARROW_RUN)])
        if still_open is not None:
            table = pa.concat_tables([still_open, table])
        table = table.combine_chunks()
        size = table.num_rows
        starts = np.zeros(1, np.int64)
        if size > 1:
            changed = [pc.not_equal(table[c].chunk(0).slice(1), table[c].chunk(0).slice(0, size - 1))
                       for c in ("run", "digest")]
            starts = np.append(starts, np.flatnonzero(pc.or_(*changed).to_numpy(zero_copy_only=False)) + 1)
        merged = pa.table([table["run"].take(starts), table["digest"].take(starts),
                           np.minimum.reduceat(table["best"].to_numpy(), starts),
                           np.add.reduceat(table["n"].to_numpy(), starts)], schema=_ARROW_RUN)
        still_open = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if still_open is not None:
        yield from still_open.to_batches()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest", fan_in: int = 8) -> DataFrame:
    """Find equal texts and the one document of each group that stays.

    Every input partition writes one run of digests in sorted order. In each round, groups of
    ``fan_in`` neighbouring runs are exchanged and merged, one task per run group and digest
    range, until one run per range is left; every merge keeps one entry per digest, so a
    group of copies sends at most one entry per run however large it is.

    Returns one row per input row: doc_id, keep_id (lowest or highest id of the group, by
    ``keep``), group_size (rows of the group), kept, text_sha256. Null text counts as
    empty text. Rows repeated with the same id all get kept = true when that id stays; a null id
    never stays unless the whole group has none (then keep_id is null and all stay). An empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    # ~id reverses the order of ids without overflow, so the merge always keeps the lowest value.
    turned = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    digests = materialize(
        id_and_text(docs, id_col, text_col)
        .select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
                F.spark_partition_id().alias("run"))
        .sortWithinPartitions("digest"))
    last_run, total = digests.agg(F.max("run"), F.count("*")).first()
    level = (digests.select("run", "digest", F.coalesce(turned, F.lit(int(_NO_ID))).alias("best"),
                            F.lit(1).cast("bigint").alias("n"))
             .sortWithinPartitions("run", "digest").mapInArrow(merge_sorted_runs, RUN_SCHEMA))
    runs = (last_run or 0) + 1
    while True:
        runs = -(-runs // fan_in)
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                 .repartition("run", F.substring("digest", 1, 2))
                 .sortWithinPartitions("run", "digest").mapInArrow(merge_sorted_runs, RUN_SCHEMA))
        if runs == 1:
            break
    best = F.when(F.col("best") != int(_NO_ID), F.col("best") if keep == "smallest" else F.bitwise_not("best"))
    groups = materialize(level.select("digest", best.alias("keep_id"), F.col("n").alias("group_size")))
    found = attach_by_key(digests.select("doc_id", "digest"), groups, "digest", "group_size", total)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Rows of ``docs`` with one row for each distinct text, also where whole rows are repeated."""
    found = materialize(exact_copies(docs, id_col, text_col, keep).select("doc_id", "kept", "text_sha256"))
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    repeated = found.where("kept").groupBy("text_sha256").count().where("count > 1").select(
        F.col("text_sha256").alias("digest"))
    dropped, repeated = materialize(dropped), materialize(repeated)
    plain = numbered_columns(docs)
    own_id, text = (plain.columns[docs.columns.index(c)] for c in (id_col, text_col))
    rows = plain.withColumn("own_digest", F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))
    same_text = F.col("own_digest") == F.col("digest")
    rows = rows.join(if_few(dropped), F.col(own_id).eqNullSafe(F.col("id")) & same_text, "left_anti")
    if not repeated.isEmpty():
        rows = rows.join(if_few(repeated), same_text, "left_anti").unionByName(
            rows.join(if_few(repeated), same_text, "left_semi").dropDuplicates(["own_digest"]))
    return rows.select(plain.columns).toDF(*docs.columns)
