"""Approximate aggregates with stated error bounds, for columns too large for exact answers.

``percentile_approx`` keeps a mergeable quantile sketch whose rank error is at most ``1/accuracy``
of the row count; ``approx_count_distinct`` keeps a HyperLogLog++ sketch with the given relative
standard deviation.  Both merge per task before the shuffle, so memory is fixed per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_for(rank_error: float) -> int:
    """Sketch accuracy whose rank error bound (1 / accuracy) is ten times tighter than asked."""
    return max(100, int(10 / rank_error))


def approx_median(df: DataFrame, col: str, rank_error: float = 0.01, alias: str | None = None) -> DataFrame:
    """One row: a present value of ``col`` whose rank is within ``rank_error * n`` of the middle."""
    c = F.col(col).cast("double")
    present = df.where(c.isNotNull() & ~F.isnan(c))
    return present.agg(F.percentile_approx(c, 0.5, accuracy_for(rank_error)).alias(alias or f"approx_median_{col}"))


def approx_quantiles(df: DataFrame, col: str, levels: list[float], rank_error: float = 0.001) -> DataFrame:
    """One row per level: the level and a value whose rank is within ``rank_error * n`` of level * n."""
    c = F.col(col).cast("double")
    sketch = df.where(c.isNotNull()).agg(F.percentile_approx(c, levels, accuracy_for(rank_error)).alias("v"))
    lv = F.array(*[F.lit(float(q)) for q in levels])
    return (sketch.select(F.posexplode(lv).alias("i", "quantile"), "v")
            .select("quantile", F.element_at("v", F.col("i") + 1).alias("value")))


def approx_distinct_per_key(df: DataFrame, key: str, col: str, rsd: float = 0.01,
                            alias: str = "approx_distinct") -> DataFrame:
    """Per key, the approximate number of distinct non-NULL values of ``col``."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(key).agg(F.approx_count_distinct(col, rsd).alias(alias)))
