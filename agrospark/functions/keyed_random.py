"""Reproducible random draws keyed by row content.

``rand(seed)`` depends on how rows are partitioned. Here a draw is a hash of
the seed, a purpose label and the row's key columns, so the same row gets the
same draw on any cluster layout, and a different seed or purpose gives an
independent draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrospark.functions.expr import col

_TWO_53 = float(2 ** 53)


def row_hash(seed: int, purpose: str, *keys) -> Column:
    """A 64-bit hash of (seed, purpose, keys); nulls hash as a fixed marker."""
    parts = [F.lit(int(seed)), F.lit(purpose)] + [col(k) for k in keys]
    return F.xxhash64(*parts)


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A draw in (0, 1) from the top 53 bits of the keyed hash."""
    h = row_hash(seed, purpose, *keys)
    top = F.shiftrightunsigned(h, 11)
    return (top.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, purpose: str, *keys, mean: float = 0.0, sd: float = 1.0) -> Column:
    """A normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(float(mean)) + F.lit(float(sd)) * z
