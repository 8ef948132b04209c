"""Seeded random draws that do not depend on how the data is partitioned.

``rand``/``randn`` seed per partition, so the same rows split differently get
different numbers.  Here each draw is derived from a hash of the seed and a row
key instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2**32)


def _uniform(seed: int, salt: str, key: Column) -> Column:
    """Uniform draw in (0, 1) from 8 hex digits of md5(seed:salt:key)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_TWO_POW_32)


def seeded_standard_normal(seed: int, key: Column) -> Column:
    """Standard normal draw per row key by the Box-Muller transform."""
    u1 = _uniform(seed, "u1", key)
    u2 = _uniform(seed, "u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def seeded_half_normal_jitter(seed: int, key: Column, sigma: float = 10.0) -> Column:
    """Whole part of |N(0, sigma)|, one independent draw per distinct row key."""
    return F.floor(F.abs(seeded_standard_normal(seed, key) * F.lit(sigma)))
