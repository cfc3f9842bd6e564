"""Connected components of a large graph, found in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.session import new_run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the session's shared folder and read back, so that later steps start from files."""
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id that links lead to.

    Each round first ties all larger neighbours of an id to its smallest one, then does the same
    for its smaller neighbours; the number of rounds grows with the logarithm of a chain's length.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")

    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        ranked = least(larger)
        smaller = ranked.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(ranked.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
