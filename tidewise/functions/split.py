"""Seeded hash of a row key, the basis of reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_fraction(key: Column | str, seed: int = 42) -> Column:
    """A number in [0, 1) fixed by the key and the seed alone.

    The first 8 hex digits of the lower-case MD5 of ``'<seed>:<key>'`` read as an
    unsigned integer, over 2**32.  It depends on no partitioning or row order.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
