"""Fusing daily sources by priority and combining attribute tables.

Sources are matched with full outer equi-joins on ``(site_id, date)``, which
Spark runs as shuffled sort-merge joins spread over sites and days. Source
priority lives in ``coalesce`` over the shared columns, so the join order the
optimizer picks cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("site_id", "date")


def fuse_sources(sources: Sequence[DataFrame], columns: Sequence[str],
                 on: Sequence[str] = KEYS) -> DataFrame:
    """Full outer match of the sources on ``on``; each output column takes the first
    non-null value among the sources having it, in the given priority order.

    Repeated keys multiply rows as in any join.
    """
    on = list(on)
    renamed = []
    for i, src in enumerate(sources):
        renamed.append(src.select(*on, *[F.col(c).alias(f"__s{i}_{c}") for c in src.columns if c not in on]))
    fused = renamed[0]
    for nxt in renamed[1:]:
        fused = fused.join(nxt, on=on, how="full")
    out = []
    for c in columns:
        if c in on:
            out.append(F.col(c))
            continue
        present = [F.col(f"__s{i}_{c}") for i, src in enumerate(sources) if c in src.columns]
        if not present:
            raise ValueError(f"no source has column {c}")
        out.append((F.coalesce(*present) if len(present) > 1 else present[0]).alias(c))
    return fused.select(*out)


def combine_attributes(tables: Sequence[DataFrame], on: Sequence[str] = KEYS) -> DataFrame:
    """Full outer match of attribute tables; a repeated column name is taken from the
    first table that has it, even where that value is null or its row is absent."""
    on = list(on)
    seen = set(on)
    trimmed = []
    for t in tables:
        keep = [c for c in t.columns if c not in seen]
        seen.update(keep)
        trimmed.append(t.select(*on, *keep))
    out = trimmed[0]
    for t in trimmed[1:]:
        out = out.join(t, on=on, how="full")
    return out
