"""Jobs that change tables: defaults, validation, appends, stock movements, status merges, layouts.

Writing jobs never write over their input.  Each run writes into a new folder (a new table
version); without an explicit output folder, that is a fresh run folder under the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kirana.functions.dates import stamp_date
from kirana.operators import changes as chg
from kirana.operators.integrity import apply_defaults as _apply_defaults
from kirana.schemas import CUSTOMERS, ORDERS, PRODUCTS
from kirana.session import new_run_dir
from kirana.sources.layout import read_layout, write_layout
from kirana.sources.tables import load_table, read_version, read_written, table_path, write_table
from kirana.sources.versions import new_version, publish

# Defaults declared by the order tables, by column.
DECLARED_DEFAULTS = {"status": "Pending", "is_premium": False, "stock_qty": 0, "discount_pct": 0}


def apply_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Incoming orders with a NULL (omitted) status set to 'Pending'; nothing else changes.

    Only defaults of columns the input carries apply; defaults of other tables' columns are not
    added to incoming orders.
    """
    incoming = load_table(spark, source, "incoming_orders")
    own = {c: v for c, v in DECLARED_DEFAULTS.items() if c in incoming.columns}
    return _apply_defaults(incoming, own, omitted_as_null=("status",))


APPLY_DEFAULTS_SQL = """
SELECT order_id, customer_id, order_ts AT TIME ZONE 'UTC' AS order_ts, COALESCE(status, 'Pending') AS status,
       total_amount, batch_id, received_at AT TIME ZONE 'UTC' AS received_at
FROM incoming_orders
"""


def _validated(spark: SparkSession, source: str) -> DataFrame:
    return chg.validate_incoming_orders(load_table(spark, source, "incoming_orders"),
                                        load_table(spark, source, "shop_orders"),
                                        load_table(spark, source, "shop_customers"))


def reject_invalid_rows(spark: SparkSession, source: str) -> DataFrame:
    """Every incoming order row with ``valid`` and the sorted names of the rules it breaks."""
    return _validated(spark, source).select("order_id", "batch_id", "valid", "failed_rules")


REJECT_INVALID_ROWS_SQL = """
WITH r AS (SELECT * REPLACE (COALESCE(status, 'Pending') AS status) FROM incoming_orders),
     conflict AS (SELECT order_id FROM (SELECT DISTINCT * FROM r) GROUP BY order_id HAVING COUNT(*) > 1),
     f AS (
  SELECT r.order_id, r.batch_id, list_sort(list_filter([
      CASE WHEN r.order_id IS NULL OR r.customer_id IS NULL OR r.order_ts IS NULL OR r.total_amount IS NULL THEN 'not_null' END,
      CASE WHEN r.status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') THEN 'status_allowed' END,
      CASE WHEN r.total_amount < 0 THEN 'total_non_negative' END,
      CASE WHEN r.customer_id IS NOT NULL AND r.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
      CASE WHEN r.order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'key_exists' END,
      CASE WHEN r.order_id IN (SELECT order_id FROM conflict) THEN 'key_conflict' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM r)
SELECT order_id, batch_id, len(failed_rules) = 0 AS valid, failed_rules FROM f
"""


def append_rows(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The orders table with the valid incoming orders appended.

    Only the appended rows are written, into a new folder; the new table version is the stored
    table together with that folder, so the stored table is neither copied nor touched.
    """
    appended = f"{out_dir or new_run_dir(spark, 'append_rows')}/shop_orders_appended"
    write_table(chg.valid_order_rows(_validated(spark, source)), appended)
    return read_version(spark, ORDERS.schema, table_path(source, "shop_orders"), appended)


def adjust_stock(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Products with stock changed by their net movement, written to a new location."""
    adjusted = chg.adjust_stock(load_table(spark, source, "shop_products"), load_table(spark, source, "stock_moves"))
    path = f"{out_dir or new_run_dir(spark, 'adjust_stock')}/shop_products"
    write_table(adjusted, path)
    return read_written(spark, path, PRODUCTS.schema)


ADJUST_STOCK_SQL = """
WITH m AS (SELECT product_id, SUM(delta) AS net FROM (SELECT DISTINCT move_id, product_id, delta FROM stock_moves) GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_price,
       CAST(p.stock_qty + COALESCE(m.net, 0) AS INTEGER) AS stock_qty
FROM shop_products p LEFT JOIN m ON p.product_id = m.product_id
"""


def upsert_order_status(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Distinct orders taking their latest logged status, written as a new table version.

    Log entries of unknown orders are written beside it as a report.
    """
    orders = load_table(spark, source, "shop_orders")
    log = load_table(spark, source, "order_status_log")
    base = out_dir or new_run_dir(spark, "upsert_order_status")
    write_table(chg.upsert_order_status(orders, log), f"{base}/shop_orders")
    write_table(chg.unknown_log_entries(orders, log), f"{base}/unknown_log_entries")
    return read_written(spark, f"{base}/shop_orders", ORDERS.schema)


UPSERT_ORDER_STATUS_SQL = """
WITH latest AS (SELECT order_id, arg_max(status, (changed_at, log_id)) AS status
                FROM order_status_log WHERE status IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, COALESCE(l.status, o.status) AS status, o.total_amount
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN latest l ON o.order_id = l.order_id
"""


def write_orders_layout(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The orders table written partitioned by status and sorted by order date, read back."""
    version = new_version(out_dir or new_run_dir(spark, "orders_layout"))
    write_layout(load_table(spark, source, "shop_orders"), f"{version}/shop_orders", ["status"], ["order_date"])
    publish(spark, version)
    return read_layout(spark, f"{version}/shop_orders", ORDERS.schema, ["status"])


def write_customers_layout(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The customers table written partitioned by state and sorted by city, read back."""
    version = new_version(out_dir or new_run_dir(spark, "customers_layout"))
    write_layout(load_table(spark, source, "shop_customers"), f"{version}/shop_customers", ["state"], ["city"])
    publish(spark, version)
    return read_layout(spark, f"{version}/shop_customers", CUSTOMERS.schema, ["state"])


WRITE_ORDERS_LAYOUT_SQL = "SELECT * FROM shop_orders"

WRITE_CUSTOMERS_LAYOUT_SQL = "SELECT * FROM shop_customers"

APPEND_ROWS_SQL = """
WITH r AS (SELECT * REPLACE (COALESCE(status, 'Pending') AS status) FROM incoming_orders),
     conflict AS (SELECT order_id FROM (SELECT DISTINCT * FROM r) GROUP BY order_id HAVING COUNT(*) > 1),
     valid AS (
  SELECT DISTINCT * FROM r
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL AND total_amount IS NOT NULL
    AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') AND total_amount >= 0
    AND customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
    AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    AND order_id NOT IN (SELECT order_id FROM conflict))
SELECT order_id, customer_id, order_date, status, total_amount FROM shop_orders
UNION ALL
SELECT order_id, customer_id, CAST(order_ts AT TIME ZONE 'UTC' AS DATE), status, total_amount FROM valid
"""


def stamp_order_date(spark: SparkSession, source: str, as_of: dt.date | None = None) -> DataFrame:
    """Incoming orders dated with the day on which they are entered (``as_of``, by default today in UTC)."""
    today = as_of or dt.datetime.now(dt.timezone.utc).date()
    orders = chg.with_default_status(load_table(spark, source, "incoming_orders").select(
        "order_id", "customer_id", "status", "total_amount").distinct())
    return stamp_date(orders, "order_date", today).select("order_id", "customer_id", "order_date", "status", "total_amount")


STAMP_ORDER_DATE_SQL = """
SELECT DISTINCT order_id, customer_id, CAST(now() AT TIME ZONE 'UTC' AS DATE) AS order_date,
       COALESCE(status, 'Pending') AS status, total_amount
FROM incoming_orders
"""
