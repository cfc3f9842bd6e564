"""Order-dependent operators that never funnel a whole table through one task.

A window with no partition (``row_number() over (order by x)``) sends every row to a single task.
These operators instead split the ordered key space into quantile buckets (or range partitions),
do the ordered work inside each bucket in parallel, and stitch the buckets together with a small
table of per-bucket totals whose size is the bucket count, not the data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import checkpoint_root

# Rows one bucket of an ordered operator should hold at most, so one task can sort it.
ROWS_PER_BUCKET = 5_000_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bucketed(df: DataFrame, order_col: str, buckets: int) -> DataFrame:
    """``df`` with ``_bucket``: the quantile bucket of ``order_col`` (about equal row counts)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000)).first()[0] or []
    splits = [-float("inf"), *sorted({b for b in bounds if b is not None}), float("inf")]
    with_double = df.withColumn("_order_d", F.col(order_col).cast("double"))
    return (Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket", handleInvalid="keep")
            .transform(with_double).drop("_order_d"))


def _offsets(spark, totals: list[tuple[float, int]]) -> DataFrame:
    """Start offset of every bucket, from (bucket, total) pairs: one row per bucket, broadcast."""
    ordered = sorted(totals)
    starts = [0, *accumulate(t for _, t in ordered)][:-1]
    return F.broadcast(spark.createDataFrame([(float(b), int(st)) for (b, _), st in zip(ordered, starts)],
                                             "_bucket double, _offset bigint"))


def _bucket_count(df: DataFrame, rows: int, buckets: int | None) -> int:
    """At least the shuffle partition count, and enough buckets for about ``ROWS_PER_BUCKET`` rows
    each, so that no bucket outgrows one task as the data grows."""
    if buckets:
        return buckets
    return max(_partitions(df), -(-rows // ROWS_PER_BUCKET))


def global_index(df: DataFrame, order_col: str, index_col: str = "row_index",
                 buckets: int | None = None, then_by: Sequence[str] = ()) -> DataFrame:
    """Add a gap-free 0-based index in ascending ``order_col`` order (``order_col`` not NULL, ties by ``then_by``).

    Rows are numbered inside quantile buckets in parallel; each bucket's start offset comes from the
    per-bucket row counts, a table with one row per bucket.  The input is checkpointed first, since
    it is read several times (row count, bucket bounds, bucket counts, numbering); pass it narrowed
    to the columns needed.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    bucketed = _bucketed(df, order_col, _bucket_count(df, df.count(), buckets))
    totals = [(r["_bucket"], r["n"]) for r in bucketed.groupBy("_bucket").agg(F.count("*").alias("n")).collect()]
    if not totals:
        return df.withColumn(index_col, F.lit(None).cast("bigint"))
    w = Window.partitionBy("_bucket").orderBy(order_col, *then_by)
    return (bucketed.join(_offsets(df.sparkSession, totals), "_bucket")
            .withColumn(index_col, (F.row_number().over(w) - 1 + F.col("_offset")).cast("bigint"))
            .drop("_bucket", "_offset"))


def _rank_values(counts: DataFrame, value_col: str, ranks: list[int]) -> list[float]:
    """Values at 0-based ``ranks`` of the multiset given by (value, n) rows, searched bucket by bucket."""
    bucketed = _bucketed(counts, value_col, _bucket_count(counts, counts.count(), None))
    totals = [(r["_bucket"], r["w"]) for r in bucketed.groupBy("_bucket").agg(F.sum("n").alias("w")).collect()]
    w = (Window.partitionBy("_bucket").orderBy(value_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (bucketed.join(_offsets(counts.sparkSession, totals), "_bucket")
              .withColumn("_end", F.sum("n").over(w) + F.col("_offset")))
    placed = placed.withColumn("_start", F.col("_end") - F.col("n"))
    hit = F.lit(False)
    for k in ranks:
        hit = hit | ((F.col("_start") <= k) & (F.lit(k) < F.col("_end")))
    found = placed.where(hit).select(value_col, "_start", "_end").collect()
    return [float(next(r[value_col] for r in found if r["_start"] <= k < r["_end"])) for k in ranks]


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-missing values of ``col`` (NULL and NaN ignored).

    The middle value, or the mean of the two middle values for an even count; ``None`` when no value
is present.  Values are first counted per distinct value (a map-side combined aggregate), so the
    work after the scan grows with the number of distinct values, not rows; the middle ranks are then
    searched in quantile buckets of these counts, in parallel.
    """
    c = F.col(col)
    present = df.where(c.isNotNull() & ~F.isnan(c.cast("double")))
    checkpoint_root(df.sparkSession)
    counts = present.groupBy(c.cast("double").alias("v")).agg(F.count("*").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0]
    if total is None:
        return None
    values = _rank_values(counts, "v", sorted({(total - 1) // 2, total // 2}))
    return (values[0] + values[-1]) / 2.0


def exact_ranks(df: DataFrame, col: str, ranks: list[int]) -> list[float]:
    """The values of ``col`` (not NULL) at 0-based ``ranks`` in ascending order, as doubles."""
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(F.col(col).cast("double").alias("v")).agg(F.count("*").alias("n")).checkpoint()
    return _rank_values(counts, "v", ranks)


def consecutive_pair_counts(df: DataFrame, group_col: str, order_cols: list[str], value_col: str,
                            blocks: int | None = None) -> DataFrame:
    """Count (previous value, value) pairs of consecutive rows per group, in ``order_cols`` order.

    A window partitioned by the group would put one very large group in a single task.  Instead the
    rows are range-partitioned on (group, order), so a large group spreads over several blocks; each
    block pairs its own consecutive rows, and the pair straddling two blocks is recovered from the
    blocks' first and last rows (two rows per block).  The block assignment is checkpointed so both
    uses see the same one.
    """
    checkpoint_root(df.sparkSession)
    n = blocks or _bucket_count(df, df.count(), None)
    keys = ["grp", *order_cols]
    keyed = df.select(F.col(group_col).alias("grp"), *order_cols, F.col(value_col).cast("string").alias("val"))
    ranged = (keyed.repartitionByRange(n, *keys)
              .withColumn("_block", F.spark_partition_id())
              .checkpoint())
    w = Window.partitionBy("_block").orderBy(*keys)
    inner = (ranged.select("grp", F.col("val").alias("to_value"),
                           F.lag("grp").over(w).alias("_prev_grp"), F.lag("val").over(w).alias("from_value"))
             .where(F.col("_prev_grp") == F.col("grp"))
             .groupBy("from_value", "to_value").agg(F.count("*").alias("n")))
    row = F.struct(*[F.col(k) for k in keys], F.col("val"))
    edges = ranged.groupBy("_block").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    wb = Window.orderBy("_block")
    stitched = (edges.select(F.lag("_last").over(wb).alias("_prev"), "_first")
                .where(F.col("_prev.grp") == F.col("_first.grp"))
                .select(F.col("_prev.val").alias("from_value"), F.col("_first.val").alias("to_value"),
                        F.lit(1).cast("bigint").alias("n")))
    return (inner.unionByName(stitched).groupBy("from_value", "to_value")
            .agg(F.sum("n").cast("bigint").alias("transitions")))


def running_sum(df: DataFrame, group_col: str, order_cols: list[str], value_col: str, sum_col: str,
                blocks: int | None = None) -> DataFrame:
    """``df`` with ``sum_col``: the sum of ``value_col`` over the group's rows so far, in ``order_cols`` order.

    A window over the whole group would put one very large group in a single task.  The rows are
    range-partitioned on (group, order) instead and summed within each block; the first group of a
    block may continue from earlier blocks, and the total that it brings along is a table of at most
    one row per block.  ``order_cols`` must tell the rows of a group apart.
    """
    checkpoint_root(df.sparkSession)
    n = blocks or _bucket_count(df, df.count(), None)
    ranged = df.repartitionByRange(n, group_col, *order_cols).withColumn("_block", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_block", group_col).agg(F.sum(value_col).alias("_total"))
    earlier = Window.partitionBy(group_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (totals.withColumn("_carried", F.sum("_total").over(earlier)).where(F.col("_carried").isNotNull())
               .select("_block", F.col(group_col).alias("_group"), "_carried"))
    so_far = (Window.partitionBy("_block", group_col).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = ranged.withColumn("_within", F.sum(value_col).over(so_far))
    same = (within["_block"] == carried["_block"]) & within[group_col].eqNullSafe(carried["_group"])
    return within.join(F.broadcast(carried), same, "left").select(
        *[within[c] for c in df.columns], (F.coalesce("_within", F.lit(0)) + F.coalesce("_carried", F.lit(0))).alias(sum_col))
