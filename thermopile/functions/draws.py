"""Reproducible random draws computed from hashes.

``F.rand(seed)`` depends on how rows are split into partitions. Here every
draw is a pure function of (seed, stream, row identity), so the same
parameters give the same rows on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, stream: int, *ids: Column) -> Column:
    """A uniform draw in the open interval (0, 1) from 53 hashed bits."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(stream), *ids), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def standard_normal(seed: int, stream: int, *ids: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = uniform(seed, stream, *ids)
    u2 = uniform(seed, stream + 1, *ids)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
