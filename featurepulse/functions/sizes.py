"""Human-readable byte counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units used when scaling a byte count by 1024, smallest first.
BYTE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def readable_bytes(n: Column | str) -> Column:
    """Byte count divided by 1024 while it is at least 1024 and a larger unit
    remains, printed with one decimal, a space and the unit ('1.5 KB', '0.0 B').

    Dividing by powers of two is exact in binary floating point, and a value
    that lies exactly half-way between two one-decimal numbers rounds to the
    even one, as Python's ``format(x, '.1f')`` does.
    """
    x = (F.col(n) if isinstance(n, str) else n).cast("double")
    scaled = None
    for i in range(len(BYTE_UNITS) - 1, -1, -1):
        step = F.format_string(
            "%.1f %s", F.bround(x / F.lit(float(1024**i)), 1), F.lit(BYTE_UNITS[i])
        )
        if scaled is None:
            scaled = step
        else:
            scaled = F.when(x >= F.lit(float(1024 ** (i + 1))), scaled).otherwise(step)
    return scaled
