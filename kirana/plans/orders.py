"""Order-database questions, each loading its tables from a folder of Parquet exports.

Each job takes ``(spark, source)`` where ``source`` is the folder holding ``<table>.parquet``.
The ``*_SQL`` constants state the same answers in plain SQL over views named after the tables;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators import analytics as ops
from kirana.operators import baskets, reports
from kirana.sources.tables import load_table


def _t(spark: SparkSession, source: str, name: str) -> DataFrame:
    return load_table(spark, source, name)


def all_customers(spark: SparkSession, source: str) -> DataFrame:
    """Every row and column of the customers table, as stored."""
    return _t(spark, source, "shop_customers")


ALL_CUSTOMERS_SQL = "SELECT * FROM shop_customers"


def customer_contacts(spark: SparkSession, source: str) -> DataFrame:
    """First name, last name and city of every customer row."""
    return ops.customer_contacts(_t(spark, source, "shop_customers"))


CUSTOMER_CONTACTS_SQL = "SELECT first_name, last_name, city FROM shop_customers"


def orders_by_status(spark: SparkSession, source: str, status: str = "Delivered") -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    return ops.orders_by_status(_t(spark, source, "shop_orders"), status)


ORDERS_BY_STATUS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"


def products_above_price(spark: SparkSession, source: str, category: str = "Electronics",
                         price: float = 2000) -> DataFrame:
    """Products of one category priced strictly above a threshold."""
    return ops.products_above_price(_t(spark, source, "shop_products"), category, price)


PRODUCTS_ABOVE_PRICE_SQL = "SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"


def customers_joined_in_state(spark: SparkSession, source: str, start: str = "2024-01-01",
                              end: str = "2024-12-31", state: str = "Maharashtra") -> DataFrame:
    """Customers of one state who joined within an inclusive date range."""
    return ops.customers_joined(_t(spark, source, "shop_customers"), start, end, state)


CUSTOMERS_JOINED_IN_STATE_SQL = """
SELECT * FROM shop_customers
WHERE join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND state = 'Maharashtra'
"""


def orders_in_period(spark: SparkSession, source: str, start: str = "2024-08-10", end: str = "2024-08-25",
                     exclude_status: str = "Cancelled") -> DataFrame:
    """Orders placed in an inclusive date range whose status is not the excluded one."""
    return ops.orders_in_period(_t(spark, source, "shop_orders"), start, end, exclude_status)


ORDERS_IN_PERIOD_SQL = """
SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
"""


def orders_on_date(spark: SparkSession, source: str, day: str = "2024-08-15") -> DataFrame:
    """Orders placed on one day."""
    return ops.orders_on_date(_t(spark, source, "shop_orders"), day)


ORDERS_ON_DATE_SQL = "SELECT * FROM shop_orders WHERE order_date = DATE '2024-08-15'"


def customers_joined_in_year(spark: SparkSession, source: str, year: int = 2024) -> DataFrame:
    """Customers who joined in one calendar year (a range filter the scan can push down)."""
    return ops.customers_joined_in_year(_t(spark, source, "shop_customers"), year)


CUSTOMERS_JOINED_IN_YEAR_SQL = """
SELECT * FROM shop_customers WHERE join_date >= DATE '2024-01-01' AND join_date <= DATE '2024-12-31'
"""


def orders_with_customer(spark: SparkSession, source: str) -> DataFrame:
    """Each order with its customer's first and last name (inner join)."""
    return ops.orders_with_customer(_t(spark, source, "shop_orders"), _t(spark, source, "shop_customers"))


ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def customers_with_orders(spark: SparkSession, source: str) -> DataFrame:
    """Every customer with each of their orders; customers without orders get NULL order columns."""
    return ops.customers_with_orders(_t(spark, source, "shop_customers"), _t(spark, source, "shop_orders"))


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.total_amount
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def order_line_details(spark: SparkSession, source: str) -> DataFrame:
    """Each order line with product name, quantity, the line's own price and discount."""
    return ops.order_line_details(_t(spark, source, "shop_orders"), _t(spark, source, "order_items"),
                                  _t(spark, source, "shop_products"))


ORDER_LINE_DETAILS_SQL = """
SELECT oi.order_id, p.product_name, oi.quantity, oi.unit_price, oi.discount_pct
FROM shop_orders o JOIN order_items oi ON o.order_id = oi.order_id
JOIN shop_products p ON oi.product_id = p.product_id
"""


def distinct_categories(spark: SparkSession, source: str) -> DataFrame:
    """The distinct product categories, compared exactly."""
    return ops.distinct_categories(_t(spark, source, "shop_products"))


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"


def order_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of rows of the orders table."""
    return ops.order_count(_t(spark, source, "shop_orders"))


ORDER_COUNT_SQL = "SELECT COUNT(*) AS total_orders FROM shop_orders"


def delivered_revenue(spark: SparkSession, source: str, status: str = "Delivered") -> DataFrame:
    """Sum of stored totals of orders with one status."""
    return ops.revenue(_t(spark, source, "shop_orders"), status)


DELIVERED_REVENUE_SQL = """
SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_delivered_revenue
FROM shop_orders WHERE status = 'Delivered'
"""


def category_avg_price(spark: SparkSession, source: str) -> DataFrame:
    """Average list price per category."""
    return ops.category_avg_price(_t(spark, source, "shop_products"))


CATEGORY_AVG_PRICE_SQL = """
SELECT category, CAST(AVG(CAST(unit_price AS DECIMAL(38,10))) AS DECIMAL(14,6)) AS average_unit_price
FROM shop_products GROUP BY category
"""


def categories_above_avg_price(spark: SparkSession, source: str, price: float = 2000) -> DataFrame:
    """Categories whose exact average list price is strictly above ``price``."""
    return ops.category_avg_price(_t(spark, source, "shop_products"), above=price)


CATEGORIES_ABOVE_AVG_PRICE_SQL = """
SELECT category, CAST(AVG(CAST(unit_price AS DECIMAL(38,10))) AS DECIMAL(14,6)) AS average_unit_price
FROM shop_products GROUP BY category HAVING SUM(unit_price) > 2000 * COUNT(unit_price)
"""


def status_summary(spark: SparkSession, source: str) -> DataFrame:
    """Order count and revenue per status, highest revenue first."""
    return ops.status_summary(_t(spark, source, "shop_orders"))


STATUS_SUMMARY_SQL = """
SELECT status, COUNT(order_id) AS order_count, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders GROUP BY status ORDER BY total_revenue DESC NULLS LAST, status ASC NULLS LAST
"""


def category_price_range(spark: SparkSession, source: str) -> DataFrame:
    """Highest and lowest list price per category."""
    return ops.category_price_range(_t(spark, source, "shop_products"))


CATEGORY_PRICE_RANGE_SQL = """
SELECT category, MAX(unit_price) AS most_expensive_product, MIN(unit_price) AS cheapest_product
FROM shop_products GROUP BY category
"""


def delivery_split(spark: SparkSession, source: str) -> DataFrame:
    """Delivered and not-delivered order counts in one row."""
    return ops.status_split(_t(spark, source, "shop_orders"))


DELIVERY_SPLIT_SQL = """
SELECT CAST(SUM(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS Delivered,
       CAST(SUM(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS Not_Delivered
FROM shop_orders
"""


def price_tiers(spark: SparkSession, source: str, low: float = 1000, high: float = 3000) -> DataFrame:
    """Budget, Mid-Range or Premium per product row by list price."""
    return ops.price_tiers(_t(spark, source, "shop_products"), low, high)


PRICE_TIERS_SQL = """
SELECT product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM shop_products
"""


def customers_per_join_year(spark: SparkSession, source: str) -> DataFrame:
    """Distinct customers per calendar year of joining."""
    return ops.customers_per_join_year(_t(spark, source, "shop_customers"))


CUSTOMERS_PER_JOIN_YEAR_SQL = """
SELECT CAST(year(join_date) AS INTEGER) AS join_year, COUNT(DISTINCT customer_id) AS customers
FROM shop_customers GROUP BY 1
"""


def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Orders, spend and first/last order date per customer, customers without orders included."""
    return reports.customer_order_summary(_t(spark, source, "shop_customers"), _t(spark, source, "shop_orders"))


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL),
     agg AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
                    CAST(SUM(total_amount) AS DECIMAL(22,2)) AS spend,
                    MIN(order_date) AS first_order, MAX(order_date) AS last_order
             FROM o GROUP BY customer_id),
     ids AS (SELECT DISTINCT customer_id FROM shop_customers)
SELECT ids.customer_id, COALESCE(agg.orders, 0) AS orders, agg.spend, agg.first_order, agg.last_order
FROM ids LEFT JOIN agg ON ids.customer_id = agg.customer_id
"""


def category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Distinct lines, units and discounted revenue per product category."""
    return reports.category_sales(_t(spark, source, "order_items"), _t(spark, source, "shop_products"))


CATEGORY_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items WHERE quantity IS NOT NULL AND unit_price IS NOT NULL),
     pc AS (SELECT product_id, MIN(category) AS category FROM shop_products GROUP BY product_id)
SELECT pc.category, COUNT(*) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(l.quantity AS DECIMAL(18,0)) * l.unit_price * (100 - COALESCE(l.discount_pct, 0)) * 0.01)
            AS DECIMAL(38,6)) AS net_revenue
FROM l LEFT JOIN pc ON l.product_id = pc.product_id GROUP BY pc.category
"""


def order_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose stored total differs from the discounted sum of their lines."""
    return reports.order_total_reconciliation(_t(spark, source, "shop_orders"), _t(spark, source, "order_items"))


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id,
                  SUM(CAST(quantity AS DECIMAL(18,0)) * unit_price * (100 - COALESCE(discount_pct, 0)) * 0.01) AS net,
                  SUM(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS gross
           FROM (SELECT DISTINCT * FROM order_items) WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
           GROUP BY order_id),
     o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders WHERE total_amount IS NOT NULL)
SELECT o.order_id, o.total_amount, CAST(COALESCE(l.net, 0) AS DECIMAL(38,6)) AS lines_net,
       CAST(COALESCE(l.gross, 0) AS DECIMAL(38,2)) AS lines_gross,
       CAST(o.total_amount - COALESCE(l.net, 0) AS DECIMAL(38,6)) AS difference
FROM o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.total_amount <> COALESCE(l.net, 0)
"""


def top_products_by_revenue(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest undiscounted line revenue."""
    return reports.top_products_by_revenue(_t(spark, source, "order_items"), _t(spark, source, "shop_products"), k)


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
           AND product_id IN (SELECT product_id FROM shop_products)),
     r AS (SELECT product_id, CAST(SUM(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS DECIMAL(38,2)) AS revenue
           FROM l GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue
FROM r ORDER BY revenue DESC, product_id LIMIT 10
"""


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders and revenue per calendar month and status."""
    return reports.monthly_revenue(_t(spark, source, "shop_orders"))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def stock_shortfall(spark: SparkSession, source: str) -> DataFrame:
    """Products whose stock cannot cover the units on pending orders."""
    return reports.stock_shortfall(_t(spark, source, "shop_products"), _t(spark, source, "shop_orders"),
                                   _t(spark, source, "order_items"))


STOCK_SHORTFALL_SQL = """
WITH d AS (SELECT product_id, SUM(quantity) AS pending_units
           FROM (SELECT DISTINCT * FROM order_items)
           WHERE quantity > 0 AND order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Pending')
           GROUP BY product_id),
     s AS (SELECT product_id, MIN(stock_qty) AS stock_qty FROM shop_products WHERE stock_qty IS NOT NULL
           GROUP BY product_id)
SELECT s.product_id, s.stock_qty, CAST(d.pending_units AS BIGINT) AS pending_units,
       CAST(d.pending_units - s.stock_qty AS BIGINT) AS shortfall
FROM s JOIN d ON s.product_id = d.product_id WHERE d.pending_units > s.stock_qty
"""


def revenue_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Orders, buying customers and revenue per customer state."""
    return reports.revenue_by_state(_t(spark, source, "shop_orders"), _t(spark, source, "shop_customers"))


REVENUE_BY_STATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL),
     cs AS (SELECT DISTINCT customer_id, state FROM shop_customers)
SELECT cs.state, COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT o.customer_id) AS customers,
       CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM o JOIN cs ON o.customer_id = cs.customer_id GROUP BY cs.state
"""


def line_price_deviation(spark: SparkSession, source: str) -> DataFrame:
    """Per known product: list price and distinct lines priced below or above it."""
    return reports.line_price_deviation(_t(spark, source, "order_items"), _t(spark, source, "shop_products"))


LINE_PRICE_DEVIATION_SQL = """
WITH lp AS (SELECT product_id, MIN(unit_price) AS list_price FROM shop_products WHERE unit_price IS NOT NULL GROUP BY product_id),
     l AS (SELECT DISTINCT * FROM order_items WHERE unit_price IS NOT NULL)
SELECT l.product_id, lp.list_price, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE l.unit_price < lp.list_price) AS lines_below_list,
       COUNT(*) FILTER (WHERE l.unit_price > lp.list_price) AS lines_above_list
FROM l JOIN lp ON l.product_id = lp.product_id GROUP BY l.product_id, lp.list_price
"""


def customer_repeat_rate(spark: SparkSession, source: str) -> DataFrame:
    """Per join-year cohort: buying customers, repeat buyers and the repeat share."""
    return reports.customer_repeat_rate(_t(spark, source, "shop_customers"), _t(spark, source, "shop_orders"))


CUSTOMER_REPEAT_RATE_SQL = """
WITH o AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM shop_orders WHERE customer_id IS NOT NULL
           GROUP BY customer_id),
     c AS (SELECT DISTINCT customer_id, CAST(year(join_date) AS INTEGER) AS join_year FROM shop_customers)
SELECT c.join_year, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE o.n > 1) AS repeat_buyers,
       COUNT(*) FILTER (WHERE o.n > 1) / COUNT(*) AS repeat_share
FROM c JOIN o ON c.customer_id = o.customer_id GROUP BY c.join_year
"""


def bought_together(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products most often found in the same orders."""
    return baskets.bought_together(load_table(spark, source, "order_items"), k)


BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items),
     p AS (SELECT a.product_id, b.product_id AS partner_id, COUNT(*) AS orders
           FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders DESC, partner_id) AS rank, partner_id, orders
FROM p QUALIFY rank <= 5
"""
