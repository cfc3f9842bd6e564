"""Batch changes to the order tables: validation, appends, stock updates, status merges.

Plain Parquet has no UPDATE, MERGE or transactions, so each change builds the new table as a
DataFrame from the old one and the change set; the caller writes it to a new location.  Every
lookup is a join against a distinct key set, so lookups never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.dates import utc_day
from kirana.operators.integrity import apply_defaults, failed_rules, flag_membership, keys_of_batch
from kirana.schemas import ORDER_ITEMS, ORDER_STATUSES, ORDERS

STATUS_DEFAULT = ORDERS.defaults["status"]


def with_default_status(df: DataFrame) -> DataFrame:
    """A NULL status means the sender gave none and becomes the declared default."""
    return apply_defaults(df, {"status": STATUS_DEFAULT}, omitted_as_null=("status",))


def validate_incoming_orders(incoming: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every incoming order row with ``valid`` and the sorted names of the rules it breaks.

    Rules: not_null, status_allowed, total_non_negative, unknown_customer, key_exists (order id
    already stored) and key_conflict (the same order id on differing incoming rows).
    """
    rows = with_default_status(incoming)
    conflicts = (rows.distinct().groupBy("order_id").agg(F.count("*").alias("_versions"))
                 .where(F.col("_versions") > 1).select("order_id"))
    rows = flag_membership(rows, "customer_id", keys_of_batch(rows, "customer_id", customers.select("customer_id")), "_known_customer")
    rows = flag_membership(rows, "order_id", keys_of_batch(rows, "order_id", orders.select("order_id")), "_stored")
    rows = flag_membership(rows, "order_id", conflicts, "_conflict")
    checks = {
        "not_null": ~(F.col("order_id").isNull() | F.col("customer_id").isNull()
                      | F.col("order_ts").isNull() | F.col("total_amount").isNull()),
        "status_allowed": F.col("status").isin(*ORDER_STATUSES),
        "total_non_negative": F.col("total_amount") >= 0,
        "unknown_customer": F.col("customer_id").isNull() | F.col("_known_customer"),
        "key_exists": ~F.col("_stored"),
        "key_conflict": ~F.col("_conflict"),
    }
    return (rows.withColumn("failed_rules", failed_rules(checks))
            .withColumn("valid", F.size("failed_rules") == 0)
            .drop("_known_customer", "_stored", "_conflict"))


def as_order_rows(incoming: DataFrame) -> DataFrame:
    """Incoming orders mapped by name onto the orders table: dated by the UTC day placed."""
    return with_default_status(incoming).select(
        "order_id", "customer_id", utc_day("order_ts").alias("order_date"), "status",
        F.col("total_amount").cast(ORDERS.schema["total_amount"].dataType))


def as_item_rows(incoming_items: DataFrame) -> DataFrame:
    """Incoming lines as rows of the order-lines table (by column name)."""
    return incoming_items.select(*ORDER_ITEMS.columns)


def valid_order_rows(validated: DataFrame) -> DataFrame:
    """The valid incoming rows, each distinct row once, as rows of the orders table."""
    return as_order_rows(validated.where("valid").drop("valid", "failed_rules").distinct())


def net_movements(moves: DataFrame) -> DataFrame:
    """Net stock change per product, each move id counted once."""
    return (moves.select("move_id", "product_id", "delta").dropDuplicates(["move_id"])
            .groupBy("product_id").agg(F.sum("delta").alias("_net")))


def adjust_stock(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Every product row with its stock changed by the product's net movement (0 without moves)."""
    joined = products.join(net_movements(moves), "product_id", "left")
    stock = (F.col("stock_qty") + F.coalesce(F.col("_net"), F.lit(0))).cast("int")
    return joined.select(*[stock.alias(c) if c == "stock_qty" else F.col(c) for c in products.columns])


def latest_status(log: DataFrame) -> DataFrame:
    """Per order, the status of the entry with the greatest changed_at, ties by greatest log_id.

    ``max(struct(changed_at, log_id, status))`` is one combined aggregate: each task keeps one
    candidate per order, so an order with very many entries is never gathered in one place.
    """
    return (log.where(F.col("status").isNotNull())
            .groupBy("order_id")
            .agg(F.max(F.struct("changed_at", "log_id", "status")).alias("_latest"),
                 F.count("*").alias("changes"))
            .select("order_id", F.col("_latest.status").alias("status"),
                    F.col("_latest.changed_at").alias("changed_at"), "changes"))


def upsert_order_status(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct order rows, each taking its latest logged status when it has one."""
    latest = latest_status(log).select("order_id", F.col("status").alias("_logged"))
    merged = orders.distinct().join(latest, "order_id", "left")
    return merged.select(*[F.coalesce("_logged", "status").alias("status") if c == "status" else F.col(c)
                           for c in ORDERS.columns])


def unknown_log_entries(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Log entries whose order is not in the orders table."""
    return log.join(orders.select("order_id").distinct(), "order_id", "left_anti")


def batch_violations(batch_orders: DataFrame, batch_items: DataFrame, customers: DataFrame,
                     orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every rule one batch of orders and lines breaks against the current tables.

    Returns distinct (entity, id, rule) rows; no rows means the batch may be applied.
    Stock per product is its smallest non-NULL stock_qty (0 if none) and must cover the batch's
    summed line quantity.
    """
    bo = with_default_status(batch_orders.distinct())
    bi = batch_items.distinct()
    bo = flag_membership(bo, "customer_id", keys_of_batch(bo, "customer_id", customers.select("customer_id")), "_known_customer")
    bo = flag_membership(bo, "order_id", keys_of_batch(bo, "order_id", orders.select("order_id")), "_exists")
    order_rules = {
        "unknown_customer": F.col("_known_customer"),
        "order_exists": ~F.col("_exists"),
        "bad_status": F.col("status").isin(*ORDER_STATUSES),
        "negative_total": F.col("total_amount") >= 0,
    }
    known_orders = bo.select("order_id").unionByName(keys_of_batch(bi, "order_id", orders.select("order_id")))
    bi = flag_membership(bi, "item_id", keys_of_batch(bi, "item_id", items.select("item_id")), "_item_exists")
    bi = flag_membership(bi, "order_id", known_orders, "_order_known")
    bi = flag_membership(bi, "product_id", keys_of_batch(bi, "product_id", products.select("product_id")), "_product_known")
    item_rules = {
        "item_exists": ~F.col("_item_exists"),
        "unknown_order": F.col("_order_known"),
        "unknown_product": F.col("_product_known"),
        "bad_quantity": F.col("quantity") > 0,
        "bad_price": F.col("unit_price") > 0,
        "bad_discount": F.col("discount_pct").between(0, 100),
    }
    stock = products.groupBy("product_id").agg(F.min("stock_qty").alias("_stock"))
    demand = bi.groupBy("product_id").agg(F.sum("quantity").alias("_demand"))
    short = (demand.join(stock, "product_id", "left")
             .where(F.coalesce(F.col("_stock"), F.lit(0)) - F.col("_demand") < 0)
             .select(F.lit("product").alias("entity"), F.col("product_id").alias("id"),
                     F.lit("short_stock").alias("rule")))
    order_v = (bo.select(F.lit("order").alias("entity"), F.col("order_id").alias("id"),
                         F.explode(failed_rules(order_rules)).alias("rule")))
    item_v = (bi.select(F.lit("item").alias("entity"), F.col("item_id").alias("id"),
                        F.explode(failed_rules(item_rules)).alias("rule")))
    return order_v.unionByName(item_v).unionByName(short).distinct()


def reduce_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Every product row with its stock reduced by the summed quantity of ``lines`` for it."""
    demand = lines.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    joined = products.join(demand, "product_id", "left")
    stock = (F.col("stock_qty") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int")
    return joined.select(*[stock.alias(c) if c == "stock_qty" else F.col(c) for c in products.columns])


def batch_additions(batch_orders: DataFrame, batch_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows a batch appends to the orders and order-lines tables (each distinct row once)."""
    return as_order_rows(batch_orders.distinct()), as_item_rows(batch_items.distinct())
