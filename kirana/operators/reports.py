"""Business reports over orders, lines, products, the sales sheet and the feeds.

Joins here follow one rule: aggregate to one row per join key *before* joining whenever the output
allows it.  A customer with 4% of all orders or a product with a tenth of all lines then reaches the
join as one pre-aggregated row, and the partial aggregation before each shuffle absorbs the skew.
Exports may repeat rows, so each report says whether identical rows count once (``distinct()``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.dates import utc_day
from kirana.functions.prices import parse_price
from kirana.operators.cleaning import dedup_keep_first
from kirana.operators.positions import consecutive_pair_counts
from kirana.operators.spreading import TASK_ROWS, tasks_for


def _line_net(q="quantity", p="unit_price", d="discount_pct"):
    """Exact discounted line value: quantity * price * (100 - discount) / 100, a NULL discount read as 0."""
    pct = (F.lit(100) - F.coalesce(F.col(d), F.lit(0))).cast("decimal(6,2)")
    return (F.col(q).cast("decimal(10,0)") * F.col(p) * pct * F.lit(Decimal("0.01")))


def _line_gross(q="quantity", p="unit_price"):
    return F.col(q).cast("decimal(10,0)") * F.col(p)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Each order once.  Rows of the orders export that share an order_id are copies of one order,
    so keeping one row per order_id removes exactly the repeated rows (one shuffle, combined
    map-side), and counting rows afterwards counts distinct orders."""
    return orders.dropDuplicates(["order_id"])


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, spend and first/last order date per customer, customers without orders included."""
    per_customer = (distinct_orders(orders).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("*").alias("orders"),
                         F.sum("total_amount").cast("decimal(22,2)").alias("spend"),
                         F.min("order_date").alias("first_order"),
                         F.max("order_date").alias("last_order")))
    ids = customers.select("customer_id").distinct()
    return (ids.join(per_customer, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "spend", "first_order", "last_order"))


def product_categories(products: DataFrame) -> DataFrame:
    """One category per product id: the smallest non-NULL text when the product's rows disagree."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines, units and discounted revenue per product category."""
    lines = (items.distinct()
             .where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()))
    per_product = (lines.groupBy("product_id")
                   .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"),
                        F.sum(_line_net()).alias("net")))
    joined = per_product.join(product_categories(products), "product_id", "left")
    return (joined.groupBy("category")
            .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("net").cast("decimal(38,6)").alias("net_revenue")))


def order_total_reconciliation(orders: DataFrame, items: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Orders whose stored total differs from the discounted sum of their lines.

    Both tables are dealt out by order once, over tasks of about ``task_rows`` rows; everything else
    happens within these tasks, whose memory therefore does not grow with the tables.
    """
    tasks = tasks_for(items, items.count() + orders.count(), task_rows)
    lines = (items.repartition(tasks, "order_id").distinct()
             .where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
             .groupBy("order_id")
             .agg(F.sum(_line_net()).alias("net"), F.sum(_line_gross()).alias("gross")))
    o = (orders.select("order_id", "total_amount").where(F.col("total_amount").isNotNull())
         .repartition(tasks, "order_id").distinct())
    joined = o.join(lines, "order_id", "left")
    net = F.coalesce(F.col("net"), F.lit(0)).cast("decimal(38,6)")
    gross = F.coalesce(F.col("gross"), F.lit(0)).cast("decimal(38,2)")
    return (joined.select("order_id", "total_amount", net.alias("lines_net"), gross.alias("lines_gross"))
            .where(F.col("total_amount") != F.col("lines_net"))
            .withColumn("difference", (F.col("total_amount") - F.col("lines_net")).cast("decimal(38,6)")))


def top_products_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known products with the highest undiscounted line revenue, ranked from 1.

    Revenue is aggregated per product before the top-k, so the sort sees one row per product and
    ``limit`` becomes a distributed top-k (each task keeps only its best ``k``).
    """
    known = products.select("product_id").distinct()
    lines = (items.distinct()
             .where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()))
    per_product = (lines.groupBy("product_id")
                   .agg(F.sum(_line_gross()).cast("decimal(38,2)").alias("revenue"))
                   .join(known, "product_id", "left_semi"))
    top = per_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "revenue")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Distinct orders and stored revenue per calendar month and status."""
    o = distinct_orders(orders).where(F.col("order_date").isNotNull())
    return (o.groupBy(F.trunc("order_date", "month").alias("month"), "status")
            .agg(F.count("*").alias("orders"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))


def stock_shortfall(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Products whose smallest recorded stock cannot cover the units on pending orders."""
    pending = orders.where(F.col("status") == "Pending").select("order_id").distinct()
    demand = (items.distinct().where(F.col("quantity") > 0)
              .join(pending, "order_id", "left_semi")
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("pending_units")))
    stock = (products.where(F.col("stock_qty").isNotNull())
             .groupBy("product_id").agg(F.min("stock_qty").alias("stock_qty")))
    return (stock.join(demand, "product_id", "inner")
            .where(F.col("pending_units") > F.col("stock_qty"))
            .select("product_id", "stock_qty", "pending_units",
                    (F.col("pending_units") - F.col("stock_qty")).cast("bigint").alias("shortfall")))


def sheet_sales_by_state(sheet: DataFrame) -> DataFrame:
    """Rows, quantity, sales and profit of the raw sheet per state and category."""
    return (sheet.groupBy("state", "category")
            .agg(F.count("*").alias("row_count"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))


def revenue_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, buying customers and revenue per customer state.

    Orders are first reduced to one row per customer; only then are they matched to that
    customer's distinct states, so a very active customer is one row in the join.
    """
    per_customer = (distinct_orders(orders.select("order_id", "customer_id", "total_amount"))
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")))
    states = customers.select("customer_id", "state").distinct()
    return (states.join(per_customer, "customer_id", "inner")
            .groupBy("state")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.count("customer_id").alias("customers"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue")))


def status_transitions(log: DataFrame) -> DataFrame:
    """How often orders move from one status to the next, from consecutive log entries."""
    entries = log.where(F.col("status").isNotNull())
    pairs = consecutive_pair_counts(entries, "order_id", ["changed_at", "log_id"], "status")
    return pairs.select(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status"),
                        "transitions")


def incoming_batch_report(incoming: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per batch: rows, distinct orders, redelivered copies and orders received late."""
    late = F.col("received_at") > F.col("order_ts") + F.expr(f"INTERVAL {lateness}")
    distinct_rows = incoming.groupBy(*incoming.columns).agg(F.count("*").alias("copies_n"))
    per_order = (distinct_rows.groupBy("batch_id", "order_id")
                 .agg(F.sum("copies_n").alias("rows"), F.count("*").alias("distinct_rows"),
                      F.max(late.cast("int")).alias("late")))
    return (per_order.groupBy("batch_id")
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.count("*").alias("orders"),
                 (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("copies"),
                 F.sum("late").cast("bigint").alias("late_orders")))


def sheet_monthly_sales(imported_sheet: DataFrame) -> DataFrame:
    """Rows, quantity, sales and profit of the typed sales sheet per calendar month of order date.

    Rows whose date text could not be read form the NULL month, so nothing is silently dropped.
    """
    return (imported_sheet.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count("*").alias("row_count"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))


def line_price_deviation(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product: its list price and how many distinct lines were priced below or above it.

    A product's list price is its smallest non-NULL unit_price when its rows disagree.  Lines with a
    NULL price are not counted.
    """
    list_price = (products.where(F.col("unit_price").isNotNull())
                  .groupBy("product_id").agg(F.min("unit_price").alias("list_price")))
    per_price = (items.distinct().where(F.col("unit_price").isNotNull())
                 .groupBy("product_id", "unit_price").agg(F.count("*").alias("lines")))

    def lines_if(condition):
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    return (per_price.join(list_price, "product_id", "inner").groupBy("product_id", "list_price")
            .agg(F.sum("lines").alias("lines"),
                 lines_if(F.col("unit_price") < F.col("list_price")).alias("lines_below_list"),
                 lines_if(F.col("unit_price") > F.col("list_price")).alias("lines_above_list")))


def stock_moves_by_reason(moves: DataFrame) -> DataFrame:
    """Distinct moves, units in and units out per movement reason and UTC calendar month moved."""
    d = F.col("delta")
    month = F.trunc(utc_day("moved_at"), "month")
    return (moves.dropDuplicates(["move_id"])
            .groupBy("reason", month.alias("month"))
            .agg(F.count("*").alias("moves"),
                 F.sum(F.when(d > 0, d).otherwise(0)).cast("bigint").alias("units_in"),
                 F.sum(F.when(d < 0, -d).otherwise(0)).cast("bigint").alias("units_out")))


def delivery_lead_time(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Per calendar month of placement: orders delivered, and mean and longest days from the order
    date to the UTC day of the order's first 'Delivered' log entry (status compared exactly).

    Both sides are one row per order before the join: orders deduplicated by id, the log reduced to
    each order's first delivery.
    """
    delivered = (log.where(F.col("status") == "Delivered")
                 .groupBy("order_id").agg(F.min("changed_at").alias("_delivered_at")))
    o = distinct_orders(orders).where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    days = F.datediff(utc_day("_delivered_at"), F.col("order_date"))
    return (o.join(delivered, "order_id", "inner")
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count("*").alias("delivered_orders"),
                 F.avg(days).alias("mean_days"), F.max(days).alias("max_days")))


def customer_repeat_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar year of joining: customers with at least one order, those with more than one
    distinct order, and the repeat share.

    Orders are reduced to one count per customer before meeting the (customer, join year) pairs;
    a customer whose rows disagree on the join date counts in each of its years.
    """
    per_customer = (distinct_orders(orders.select("order_id", "customer_id"))
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count("*").alias("_orders")))
    cohorts = customers.select("customer_id", F.year("join_date").alias("join_year")).distinct()
    return (cohorts.join(per_customer, "customer_id", "inner")
            .groupBy("join_year")
            .agg(F.count("*").alias("buyers"), F.count_if(F.col("_orders") > 1).alias("repeat_buyers"))
            .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers")))


def daily_status_levels(log: DataFrame) -> DataFrame:
    """How many orders stood in each status at the end of each day, from the first entry's day to the last's.

    Each order gives a change only on days on which its status changes: one order more in the new status and one less
    in the one before.  Changes are summed per status and day, then over time, and only these sums are spread
    over the calendar.
    """
    entries = log.where("status is not null").select("order_id", "status", "changed_at", "log_id", utc_day("changed_at").alias("day"))
    by_day = entries.groupBy("order_id", "day").agg(F.max_by("status", F.struct("changed_at", "log_id")).alias("status"))
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    changes = (by_day.withColumn("before", before).where("before is null or before != status")
               .select("day", F.explode(F.array(F.struct("status", F.lit(1).alias("n")),
                                                F.struct(F.col("before").alias("status"), F.lit(-1).alias("n")))).alias("change"))
               .groupBy("day", "change.status").agg(F.sum("change.n").alias("n")).where("status is not null"))
    in_time = Window.partitionBy("status").orderBy("day")
    last = entries.agg(F.date_add(F.max("day"), 1).alias("end"))
    levels = (changes.withColumn("orders", F.sum("n").over(in_time)).withColumn("next", F.lead("day").over(in_time))
              .crossJoin(F.broadcast(last)))  # one row
    until = F.date_sub(F.coalesce("next", "end"), 1)
    return levels.where("orders > 0").select(F.explode(F.sequence("day", until)).alias("day"), "status", "orders")


def seller_report(catalogue: DataFrame) -> DataFrame:
    """Products, ratings and mean discount from initial to final price of each seller, one row per product counted.

    A product is its first row in the file; rows without a seller are those of 'Unknown Seller'.
    """
    rows = dedup_keep_first(catalogue.select("line_no", "product_id", "seller_name", "rating", "ratings_count",
                                             "initial_price", "final_price"), ["product_id"])
    initial, final = parse_price("initial_price"), parse_price("final_price")
    discount = F.when((initial > 0) & (final > 0), 100 * (initial - final) / initial)
    return rows.groupBy(F.coalesce("seller_name", F.lit("Unknown Seller")).alias("seller_name")).agg(
        F.count("*").alias("products"), F.sum(F.coalesce("ratings_count", F.lit(0))).alias("ratings_count"),
        F.avg(F.when(~F.isnan("rating"), F.col("rating"))).alias("mean_rating"), F.avg(discount).alias("mean_discount_pct"))
