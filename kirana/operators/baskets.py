"""Products found in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.components import stored
from kirana.operators.spreading import TASK_ROWS, tasks_for

# Products of one order that one task pairs with each other or with as many others.
BASKET_PART = 500


def bought_together(items: DataFrame, k: int = 5, part: int = BASKET_PART, task_rows: int = TASK_ROWS) -> DataFrame:
    """The ``k`` products most often in the same orders as each product; ties go to the smaller partner_id.

    The products of an order are held as one list, or as several lists of about ``part`` products if it has more;
    every two lists of an order are paired in a row of their own, so that a very large order is spread over tasks.
    The lists are stored, which tells the number of pairs before any is made: lines, pairs and candidates are each
    dealt out over tasks of about ``task_rows`` rows, so that the memory of a task does not grow with the table.
    """
    tasks = tasks_for(items, items.count(), task_rows)
    lines = (items.select("order_id", "product_id").where("order_id is not null and product_id is not null")
             .repartition(tasks, "order_id", "product_id").distinct())
    large = lines.groupBy("order_id").agg(F.ceil(F.count("*") / part).alias("parts")).where("parts > 1")
    # At most one order in ``part`` lines is large, so these fit every task.
    split = lines.join(F.broadcast(large), "order_id", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("product_id"), F.col("parts")), F.lit(0)))
    lists = stored(split.repartition(tasks, "order_id", "part")
                   .groupBy("order_id", "part", "parts").agg(F.collect_list("product_id").alias("products"))
                   .where("parts is not null or size(products) > 1"), "baskets")
    # Lists of one order are about equally long.
    n_pairs = lists.agg(F.sum(F.expr("bigint(size(products)) * size(products) * coalesce(parts, 1)"))).first()[0] or 0
    several = lists.where("parts is not null")
    others = several.select("order_id", F.col("part").alias("other_part"), F.col("products").alias("others"))
    across = (several.join(others, "order_id").where("part < other_part").select("products", "others")
              .repartition(F.xxhash64("products", "others")))
    within = lists.select("products", F.col("products").alias("others"), F.lit(True).alias("own"))
    pairs = (within.unionByName(across.withColumn("own", F.lit(False)))
             .select(F.explode("products").alias("a"), "others", "own")
             .select("a", F.explode("others").alias("b"), "own").where("not own or a < b"))
    tasks = tasks_for(items, n_pairs // 2, task_rows)
    counts = (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).repartition(tasks, "a", "b")
              .groupBy("a", "b").agg(F.count("*").alias("orders")))
    both = counts.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
                                           F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")))).alias("p"),
                         "orders").select("p.*", "orders").repartition(tasks, "product_id")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "partner_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "partner_id", "orders"))
