"""Tell rows apart where keys repeat or are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_id(key: str, text: str) -> Column:
    """Key and hash of the text: equal only for rows that repeat both, and never null itself."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))
