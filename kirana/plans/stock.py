"""Jobs over stock: daily balances, stock shared out among pending orders, and units of cancelled orders returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators import stock
from kirana.operators.components import stored
from kirana.session import new_run_dir
from kirana.sources.tables import load_table, load_tables, write_table
from kirana.sources.versions import new_version, publish


def daily_stock_balance(spark: SparkSession, source: str) -> DataFrame:
    """Closing and lowest stock per product and day with moves."""
    return stock.daily_stock_balance(load_table(spark, source, "shop_products"), load_table(spark, source, "stock_moves"))


DAILY_STOCK_BALANCE_SQL = """
WITH s AS (SELECT product_id, MIN(stock_qty) AS stock FROM shop_products GROUP BY product_id HAVING MIN(stock_qty) IS NOT NULL),
     m AS (SELECT product_id, move_id, moved_at, CAST(moved_at AT TIME ZONE 'UTC' AS DATE) AS day, delta,
                  stock + SUM(delta) OVER (PARTITION BY product_id ORDER BY moved_at, move_id) AS level
           FROM (SELECT DISTINCT move_id, product_id, moved_at, delta FROM stock_moves) JOIN s USING (product_id))
SELECT product_id, day, CAST(SUM(delta) AS BIGINT) AS net_delta,
       CAST(arg_max(level, (moved_at, move_id)) AS BIGINT) AS closing_stock, CAST(MIN(level) AS BIGINT) AS lowest_stock
FROM m GROUP BY product_id, day
"""


def allocate_stock(spark: SparkSession, source: str) -> DataFrame:
    """The units each pending order gets of each product, oldest order first."""
    tables = [load_table(spark, source, name) for name in ("shop_products", "shop_orders", "order_items")]
    return stock.allocate_stock(*tables)


ALLOCATE_STOCK_SQL = """
WITH s AS (SELECT product_id, MIN(stock_qty) AS stock FROM shop_products GROUP BY product_id),
     o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE status = 'Pending'),
     d AS (SELECT i.order_id, i.product_id, o.order_date, SUM(quantity) AS units
           FROM (SELECT DISTINCT * FROM order_items WHERE quantity > 0) i JOIN o ON i.order_id = o.order_id GROUP BY 1, 2, 3),
     a AS (SELECT d.*, greatest(COALESCE(stock, 0), 0) - COALESCE(SUM(units) OVER (
                      PARTITION BY d.product_id ORDER BY order_date NULLS LAST, order_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS available
           FROM d LEFT JOIN s ON d.product_id = s.product_id)
SELECT order_id, product_id, CAST(units AS BIGINT) AS units,
       CAST(greatest(0, least(units, available)) AS BIGINT) AS allocated,
       bool_and(available >= units) OVER (PARTITION BY order_id) AS complete
FROM a
"""


def cancel_orders(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The units that orders reported as cancelled return to stock, per product.

    Publishes the orders and products after the cancellation as one version: both or neither.
    """
    t = load_tables(spark, source, "shop_products", "shop_orders", "order_items", "order_status_log")
    cancelled = stored(stock.newly_cancelled(t["shop_orders"], t["order_status_log"]), "cancelled-orders")
    returned = stored(stock.returned_units(t["shop_products"], cancelled, t["order_items"]), "returned-units")
    version = new_version(out_dir or new_run_dir(spark, "cancel_orders"))
    for name, table in stock.cancelled_tables(t["shop_orders"], t["shop_products"], cancelled, returned).items():
        write_table(table, f"{version}/tables/{name}")
    publish(spark, version)
    return returned


CANCEL_ORDERS_SQL = """
WITH l AS (SELECT order_id, arg_max(status, (changed_at, log_id)) AS logged FROM order_status_log
           WHERE status IS NOT NULL GROUP BY order_id),
     c AS (SELECT DISTINCT o.order_id FROM shop_orders o JOIN l ON o.order_id = l.order_id
           WHERE logged = 'Cancelled' AND o.status IS DISTINCT FROM 'Cancelled'),
     s AS (SELECT product_id, MIN(stock_qty) AS stock FROM shop_products GROUP BY product_id)
SELECT i.product_id, COUNT(DISTINCT i.order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS units_returned,
       CAST(MIN(stock) + SUM(quantity) AS BIGINT) AS stock_after
FROM (SELECT DISTINCT * FROM order_items WHERE quantity > 0) i JOIN c ON i.order_id = c.order_id
JOIN s ON i.product_id = s.product_id GROUP BY i.product_id
"""
