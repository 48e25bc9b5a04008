"""Scalar text functions: token extraction and the text form of numbers and vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import TITLE_PATTERN


def extract_token(col: Column | str, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` in ``col``: '' when nothing matches, null for null input."""
    return F.regexp_extract(F.col(col) if isinstance(col, str) else col, pattern, group)


def extract_title(name: Column | str) -> Column:
    """The honorific of a ``Surname, Title. Given`` name: the first ASCII letter run before a dot."""
    return extract_token(name, TITLE_PATTERN, 1)


def _digits(value: float, single: bool) -> tuple[bool, str, int]:
    """Sign, shortest significant digits and decimal exponent of a finite non-zero value.

    The value equals ``0.<digits> * 10**point``; the digits are the fewest that read
    back to the same double (or float, when ``single``).
    """
    text = np.format_float_scientific(
        np.float32(value) if single else np.float64(value), unique=True, trim="-"
    )
    mantissa, exponent = text.lower().split("e")
    negative = mantissa.startswith("-")
    digits = mantissa.lstrip("-").replace(".", "").rstrip("0") or "0"
    return negative, digits, int(exponent) + 1


def number_text(value: float | None, single: bool = False) -> str | None:
    """Shortest round-trip text of a double (or float) in the JVM's notation.

    Magnitudes in [1e-3, 1e7) are plain decimals with at least one fractional digit
    (``100.0``, ``0.25``); others use ``1.7E-4`` / ``1.0E7``.
    """
    if value is None:
        return None
    value = float(value)
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0.0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    negative, digits, point = _digits(value, single)
    size = len(digits)
    magnitude = abs(float(np.float32(value)) if single else value)
    if 1e-3 <= magnitude < 1e7:
        if point <= 0:
            body = "0." + "0" * (-point) + digits
        elif point >= size:
            body = digits + "0" * (point - size) + ".0"
        else:
            body = digits[:point] + "." + digits[point:]
    else:
        body = f"{digits[0]}.{digits[1:] or '0'}E{point - 1}"
    return ("-" if negative else "") + body


def _array_text(values, nulls, separator: str, single: bool) -> str | None:
    if values is None:
        return None
    if nulls is None:
        nulls = [False] * len(values)
    parts = ("null" if missing else number_text(v, single) for v, missing in zip(values, nulls))
    return "[" + separator.join(parts) + "]"


@F.pandas_udf(T.StringType())
def _dense_text(arrays: pd.Series) -> pd.Series:
    return arrays.map(lambda a: _array_text(a, None, ",", False))


@F.pandas_udf(T.StringType())
def _double_list_text(arrays: pd.Series, nulls: pd.Series) -> pd.Series:
    return pd.Series([_array_text(a, m, ", ", False) for a, m in zip(arrays, nulls)])


@F.pandas_udf(T.StringType())
def _float_list_text(arrays: pd.Series, nulls: pd.Series) -> pd.Series:
    return pd.Series([_array_text(a, m, ", ", True) for a, m in zip(arrays, nulls)])


def _null_mask(c: Column) -> Column:
    # Arrow hands null elements to pandas as NaN, so their positions travel separately.
    return F.transform(c, lambda x: x.isNull())


def array_to_text(col: Column | str) -> Column:
    """An array of doubles as dense text ``[a,b]``: no spaces, shortest round-trip digits."""
    c = F.col(col) if isinstance(col, str) else col
    return _dense_text(c)


def vector_to_text(col: Column | str) -> Column:
    """An ML vector as dense text ``[a,b]``, whether it is stored sparse or dense."""
    c = F.col(col) if isinstance(col, str) else col
    return _dense_text(vector_to_array(c))


def stringify_complex(df: DataFrame) -> DataFrame:
    """Turn array, struct, map and vector columns into text so the table fits CSV.

    Vectors become dense ``[a,b,c]``; arrays of floating values ``[a, b, null]`` with
    shortest digits; other arrays, structs (``{x, y}``) and maps (``{k -> v}``) use
    Spark's own text cast.  Scalar columns pass unchanged and column order is kept.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        dt = field.dataType
        if isinstance(dt, VectorUDT):
            c = _dense_text(vector_to_array(c))
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.FloatType):
            c = _float_list_text(c, _null_mask(c))
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.DoubleType):
            c = _double_list_text(c, _null_mask(c))
        elif isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
            c = c.cast("string")
        else:
            cols.append(c)
            continue
        cols.append(c.alias(field.name))
    return df.select(*cols)
