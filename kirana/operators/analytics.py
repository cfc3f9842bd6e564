"""Filters, joins and aggregates over the order database.

Every function takes and returns DataFrames and only builds a plan; Catalyst pushes the filters
and the column lists into the Parquet scans, and plans the partial and final aggregation phases.
Text is compared exactly: 'Delivered', 'delivered' and ' Delivered' are three different values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.dates import in_year
from kirana.functions.tiers import price_tier


def _date(d: str | _dt.date) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


# --- projections and filters -------------------------------------------------------------------

def customer_contacts(customers: DataFrame) -> DataFrame:
    """First name, last name and city of every customer row, as stored."""
    return customers.select("first_name", "last_name", "city")


def orders_by_status(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Orders whose status equals ``status`` exactly (a filter pushed into the scan)."""
    return orders.where(F.col("status") == status)


def products_above_price(products: DataFrame, category: str = "Electronics", price: float = 2000) -> DataFrame:
    """Products of one category priced strictly above ``price``; NULLs never match."""
    return products.where((F.col("category") == category) & (F.col("unit_price") > price))


def customers_joined(customers: DataFrame, start: str | _dt.date = "2024-01-01",
                     end: str | _dt.date = "2024-12-31", state: str | None = None) -> DataFrame:
    """Customers who joined within an inclusive date range, optionally of one state."""
    cond = F.col("join_date").between(F.lit(_date(start)), F.lit(_date(end)))
    if state is not None:
        cond = cond & (F.col("state") == state)
    return customers.where(cond)


def orders_in_period(orders: DataFrame, start: str | _dt.date = "2024-08-10",
                     end: str | _dt.date = "2024-08-25", exclude_status: str = "Cancelled") -> DataFrame:
    """Orders in an inclusive date range whose status differs from ``exclude_status``."""
    return orders.where(F.col("order_date").between(F.lit(_date(start)), F.lit(_date(end)))
                        & (F.col("status") != exclude_status))


def orders_on_date(orders: DataFrame, day: str | _dt.date = "2024-08-15") -> DataFrame:
    """Orders placed on one day."""
    return orders.where(F.col("order_date") == F.lit(_date(day)))


def customers_joined_in_year(customers: DataFrame, year: int = 2024) -> DataFrame:
    """Customers who joined in calendar ``year``, filtered as a date range."""
    return customers.where(in_year("join_date", year))


# --- joins -------------------------------------------------------------------------------------

def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's first and last name (inner join on customer id)."""
    o = orders.select("order_id", "customer_id", "order_date", "total_amount")
    c = customers.select("customer_id", "first_name", "last_name")
    return o.join(c, "customer_id", "inner").select("order_id", "order_date", "first_name", "last_name",
                                                    "total_amount")


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer row with each of its orders, or once with NULL order columns if it has none.

    Written as an inner join plus the customers without orders (an anti join against the distinct
    ordering customer ids) rather than a left outer join: adaptive execution can split a skewed
    partition on either side of an inner join, but only on the preserved side of an outer join, and
    the skewed side here is the orders of a very active customer.
    """
    c = customers.select("customer_id", "first_name", "last_name")
    o = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "order_date",
                                                               "total_amount")
    cols = ["customer_id", "first_name", "last_name", "order_id", "order_date", "total_amount"]
    matched = c.join(o, "customer_id", "inner").select(*cols)
    ordering = o.select("customer_id").distinct()
    unmatched = (c.join(ordering, "customer_id", "left_anti")
                 .select("customer_id", "first_name", "last_name",
                         *[F.lit(None).cast(orders.schema[n].dataType).alias(n)
                           for n in ("order_id", "order_date", "total_amount")]))
    return matched.unionByName(unmatched)


def order_line_details(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its product name and the line's own price (not the list price)."""
    o = orders.select("order_id")
    i = items.select("order_id", "product_id", "quantity", "unit_price", "discount_pct")
    p = products.select("product_id", "product_name")
    return (i.join(o, "order_id", "inner").join(p, "product_id", "inner")
            .select("order_id", "product_name", "quantity", "unit_price", "discount_pct"))


# --- aggregates ----------------------------------------------------------------------------------

def distinct_categories(products: DataFrame) -> DataFrame:
    """The distinct categories, compared exactly; NULL is one value."""
    return products.select("category").distinct()


def order_count(orders: DataFrame) -> DataFrame:
    """One row: the number of order rows (0 for an empty table)."""
    return orders.agg(F.count("*").alias("total_orders"))


def revenue(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Sum of stored totals for one status; NULL when nothing matches."""
    return (orders.where(F.col("status") == status)
            .agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_delivered_revenue")))


def category_avg_price(products: DataFrame, above: float | None = None) -> DataFrame:
    """Mean list price per category, optionally only categories whose exact mean exceeds ``above``.

    The threshold is tested on the exact sum and count, not on the rounded mean.
    """
    agg = products.groupBy("category").agg(
        F.avg("unit_price").cast("decimal(14,6)").alias("average_unit_price"),
        F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n"))
    if above is not None:
        agg = agg.where((F.col("_n") > 0) & (F.col("_sum") > F.lit(above) * F.col("_n")))
    return agg.select("category", "average_unit_price")


def status_summary(orders: DataFrame) -> DataFrame:
    """Order count and revenue per status, highest revenue first (NULL revenue and status last)."""
    return (orders.groupBy("status")
            .agg(F.count("order_id").alias("order_count"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("status")))


def category_price_range(products: DataFrame) -> DataFrame:
    """Highest and lowest list price per category (the names say product; the values are prices)."""
    return products.groupBy("category").agg(
        F.max("unit_price").alias("most_expensive_product"),
        F.min("unit_price").alias("cheapest_product"))


def status_split(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """One row: rows with ``status`` and rows with another non-NULL status (NULL on an empty table)."""
    s = F.col("status")
    return orders.agg(
        F.sum(F.when(s == status, 1).otherwise(0)).cast("bigint").alias("Delivered"),
        F.sum(F.when(s != status, 1).otherwise(0)).cast("bigint").alias("Not_Delivered"))


def price_tiers(products: DataFrame, low: float = 1000, high: float = 3000) -> DataFrame:
    """Product name, list price and its Budget / Mid-Range / Premium tier."""
    return products.select("product_name", "unit_price",
                           price_tier("unit_price", low, high).alias("price_tier"))


def customers_per_join_year(customers: DataFrame) -> DataFrame:
    """Distinct customers per calendar year of joining (NULL dates form the NULL year)."""
    return (customers.select(F.year("join_date").alias("join_year"), "customer_id").distinct()
            .groupBy("join_year").agg(F.count("customer_id").alias("customers")))
