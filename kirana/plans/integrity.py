"""Integrity checks over the order-database exports, one job per declared rule kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators import integrity as chk
from kirana.schemas import ORDER_TABLES
from kirana.sources.tables import load_table

TYPED_TABLES = ("shop_customers", "shop_products", "shop_orders")


def check_not_null(spark: SparkSession, source: str, table: str = "shop_customers") -> DataFrame:
    """One row per row and required column that is NULL."""
    spec = ORDER_TABLES[table]
    return chk.null_violations(load_table(spark, source, table), table, spec.required, spec.key)


CHECK_NOT_NULL_SQL = """
SELECT 'shop_customers' AS table_name, customer_id AS row_id, column_name FROM (
  SELECT customer_id, 'customer_id' AS column_name FROM shop_customers WHERE customer_id IS NULL
  UNION ALL SELECT customer_id, 'first_name' FROM shop_customers WHERE first_name IS NULL
  UNION ALL SELECT customer_id, 'last_name' FROM shop_customers WHERE last_name IS NULL
  UNION ALL SELECT customer_id, 'email' FROM shop_customers WHERE email IS NULL
  UNION ALL SELECT customer_id, 'city' FROM shop_customers WHERE city IS NULL
  UNION ALL SELECT customer_id, 'state' FROM shop_customers WHERE state IS NULL
  UNION ALL SELECT customer_id, 'join_date' FROM shop_customers WHERE join_date IS NULL)
"""


def check_primary_key(spark: SparkSession, source: str, table: str = "shop_orders") -> DataFrame:
    """Key values that are NULL or held by two or more rows."""
    spec = ORDER_TABLES[table]
    return chk.key_violations(load_table(spark, source, table), spec.key)


CHECK_PRIMARY_KEY_SQL = """
SELECT order_id AS key_value, COUNT(*) AS rows FROM shop_orders GROUP BY order_id
HAVING order_id IS NULL OR COUNT(*) > 1
"""


def check_unique_email(spark: SparkSession, source: str) -> DataFrame:
    """Emails (compared exactly) held by two or more distinct customers."""
    return chk.unique_violations(load_table(spark, source, "shop_customers"), "email", "customer_id")


CHECK_UNIQUE_EMAIL_SQL = """
SELECT email, COUNT(DISTINCT customer_id) AS customers FROM shop_customers WHERE email IS NOT NULL
GROUP BY email HAVING COUNT(DISTINCT customer_id) > 1
"""


def check_rules(spark: SparkSession, source: str, table: str = "order_items") -> DataFrame:
    """Rows breaking a declared value rule, with the sorted names of the rules broken."""
    spec = ORDER_TABLES[table]
    return chk.rule_violations(load_table(spark, source, table), spec.rules(), spec.key)


CHECK_RULES_SQL = """
SELECT item_id AS row_id, list_sort(list_filter([
    CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
    CASE WHEN unit_price <= 0 THEN 'price_positive' END,
    CASE WHEN discount_pct < 0 OR discount_pct > 100 THEN 'discount_range' END], lambda x: x IS NOT NULL)) AS failed_rules
FROM order_items
WHERE quantity <= 0 OR unit_price <= 0 OR discount_pct < 0 OR discount_pct > 100
"""


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Order and line rows whose non-NULL reference has no parent."""
    t = {n: load_table(spark, source, n) for n in ORDER_TABLES}
    parts = []
    for child, spec in ORDER_TABLES.items():
        for column, (parent, parent_col) in spec.references.items():
            parts.append(chk.orphans(t[child], column, t[parent].select(parent_col), child, spec.key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'shop_orders' AS child_table, order_id AS row_id, 'customer_id' AS column_name, customer_id AS missing_value
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items', item_id, 'order_id', order_id FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items', item_id, 'product_id', product_id FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
"""


def check_types(spark: SparkSession, source: str) -> DataFrame:
    """Text values longer than their declared length, in the customers, products and orders tables."""
    parts = []
    for name in TYPED_TABLES:
        spec = ORDER_TABLES[name]
        parts.append(chk.type_violations(load_table(spark, source, name), name, spec.lengths, spec.key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_TYPES_SQL = """
SELECT 'shop_customers' AS table_name, customer_id AS row_id, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM shop_customers WHERE length(first_name) > 50
UNION ALL SELECT 'shop_customers', customer_id, 'last_name', length(last_name) FROM shop_customers WHERE length(last_name) > 50
UNION ALL SELECT 'shop_customers', customer_id, 'email', length(email) FROM shop_customers WHERE length(email) > 100
UNION ALL SELECT 'shop_customers', customer_id, 'city', length(city) FROM shop_customers WHERE length(city) > 50
UNION ALL SELECT 'shop_customers', customer_id, 'state', length(state) FROM shop_customers WHERE length(state) > 50
UNION ALL SELECT 'shop_products', product_id, 'product_name', length(product_name) FROM shop_products WHERE length(product_name) > 100
UNION ALL SELECT 'shop_products', product_id, 'category', length(category) FROM shop_products WHERE length(category) > 50
UNION ALL SELECT 'shop_products', product_id, 'brand', length(brand) FROM shop_products WHERE length(brand) > 50
UNION ALL SELECT 'shop_orders', order_id, 'status', length(status) FROM shop_orders WHERE length(status) > 20
"""


def key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Each table's key column with its row, distinct-key and NULL-key counts."""
    return chk.key_audit({n: load_table(spark, source, n) for n in ORDER_TABLES})


KEY_AUDIT_SQL = """
SELECT 'shop_customers' AS table_name, 'customer_id' AS key_column, COUNT(*) AS rows, COUNT(DISTINCT customer_id) AS distinct_keys, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_keys FROM shop_customers
UNION ALL SELECT 'shop_products', 'product_id', COUNT(*), COUNT(DISTINCT product_id), COUNT(*) FILTER (WHERE product_id IS NULL) FROM shop_products
UNION ALL SELECT 'shop_orders', 'order_id', COUNT(*), COUNT(DISTINCT order_id), COUNT(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'order_items', 'item_id', COUNT(*), COUNT(DISTINCT item_id), COUNT(*) FILTER (WHERE item_id IS NULL) FROM order_items
"""
