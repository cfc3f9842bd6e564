"""A repeatable demonstration quantity.

The catalogue has no quantity, so a stand-in from ``low`` to ``high`` is derived from a hash of the
product key and a seed.  Unlike a random draw it does not depend on row order or partitioning, and
equal keys always get equal quantities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def synthetic_quantity(*keys: str | Column, seed: int = 42, low: int = 1, high: int = 5) -> Column:
    """An integer in ``[low, high]`` that is a pure function of the key columns and the seed."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    span = high - low + 1
    return (F.pmod(F.xxhash64(F.lit(f"quantity-seed-{seed}"), *cols), F.lit(span)) + low).cast("bigint")
