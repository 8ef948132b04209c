"""Numeric coercions for latency values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Java-only forms that a cast would accept
# ('12d', '12f', '0x1p3', 'NaN', 'Infinity') are refused.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_latency_text(text: Column | str) -> Column:
    """Latency text to a finite double; null for anything else.

    Surrounding blanks are ignored and negative values are kept.  Words
    ('NA', 'slow'), NaN, infinities, suffixed and hexadecimal forms give null,
    and so does a number too large to be finite.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def usable_latency(latency: Column | str) -> Column:
    """Latency with NaN turned into null, so aggregates skip it like a missing value."""
    v = _col(latency)
    return F.when(~F.isnan(v), v)
