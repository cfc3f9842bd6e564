"""Missing-value tests that treat NaN as missing in floating point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(name: str, dtype: T.DataType) -> Column:
    """NULL, or NaN for float and double columns."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(name: str, dtype: T.DataType) -> Column:
    """The value when it is not missing, else NULL (so ``count`` counts present values)."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c
