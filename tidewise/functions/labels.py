"""The classifier's label column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_label(col: Column | str, name: str = "label") -> Column:
    """The raw target as a double; text that is not a number fails the job.

    Null stays null.  The failure does not depend on the session's ANSI setting:
    a value that does not convert raises an error that quotes it.
    """
    c = F.col(col) if isinstance(col, str) else col
    source = col if isinstance(col, str) else name
    converted = c.try_cast("double")
    return (
        F.when(c.isNotNull() & converted.isNull(),
               F.raise_error(F.concat(F.lit(f"label column {source!r}: not a number: "),
                                      c.cast("string"))))
        .otherwise(converted)
        .alias(name)
    )
