"""Reproducible random draws keyed by row content.

`rand(seed)` depends on how rows are split into partitions, so a rerun on a
different cluster shape would pick different users.  These draws hash the
seed, a purpose label and the row's key instead: the same key always gets
the same number, whatever the partitioning, and different purposes give
independent streams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_KEY = "\u0000"
_TWO_POW_53 = float(2**53)


def _seed_column(seed: int | Column) -> Column:
    return seed if isinstance(seed, Column) else F.lit(int(seed))


def key_hash(seed: int | Column, purpose: str, *keys: Column) -> Column:
    """64-bit hash of (seed, purpose, keys); null key parts get a sentinel."""
    parts = [_seed_column(seed).cast("bigint"), F.lit(purpose)]
    parts += [F.coalesce(k.cast("string"), F.lit(_NULL_KEY)) for k in keys]
    return F.xxhash64(*parts)


def uniform(seed: int | Column, purpose: str, *keys: Column) -> Column:
    """Uniform draw in the open interval (0, 1) from the top 53 hash bits."""
    top = F.shiftrightunsigned(key_hash(seed, purpose, *keys), 11).cast("double")
    return (top + F.lit(0.5)) / F.lit(_TWO_POW_53)


def standard_normal(seed: int | Column, purpose: str, *keys: Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, purpose + ":radius", *keys)
    u2 = uniform(seed, purpose + ":angle", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
