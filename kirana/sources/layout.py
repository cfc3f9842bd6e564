"""Partitioned, clustered table layouts.

A table written partitioned by a low-cardinality column and sorted by a second one lets a filter
on the first skip whole folders and a filter on the second skip row groups by their min/max
statistics -- what secondary indexes do for a row store.

The write range-partitions on (partition column, cluster column) first.  A dominant status or state
is therefore split over many tasks by its cluster ranges instead of landing in one task, and each
task writes files for only a few partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows one writing task should hold at most; more rows get more range partitions.
ROWS_PER_TASK = 5_000_000


# Put before text in folder names, where empty text could not be told from NULL.
TEXT_MARK = "v"


def _text_columns(schema: T.StructType, names: list[str]) -> list[str]:
    return [c for c in names if isinstance(schema[c].dataType, T.StringType)]


def write_layout(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str],
                 mode: str = "errorifexists", num_partitions: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_by`` and sorted by ``cluster_by`` in each file.

    The number of range partitions grows with the row count unless ``num_partitions`` is given.
    Text in folder names starts with a fixed mark, which :func:`read_layout` takes off again.
    """
    marked = df.withColumns({c: F.concat(F.lit(TEXT_MARK), F.col(c)) for c in _text_columns(df.schema, partition_by)})
    keys = [F.col(c) for c in [*partition_by, *cluster_by]]
    n = num_partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                              -(-df.count() // ROWS_PER_TASK))
    laid = marked.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    laid.write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_layout(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> DataFrame:
    """Read a layout back with its declared schema and original column order.

    Filters on a partition column prune folders.  NULL and empty text come back as they were.
    """
    text = _text_columns(schema, partition_by)
    return spark.read.schema(schema).parquet(path).select(
        *(F.substr(F.col(f"`{c}`"), F.lit(len(TEXT_MARK) + 1)).alias(c) if c in text else F.col(f"`{c}`")
          for c in schema.names))
