"""The flat sales sheet as four related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.sources.sheet import import_sheet

_PRODUCT = ["product_name", "category", "sub_category"]


def order_summaries(sheet: DataFrame) -> DataFrame:
    """One row per order of the sheet: its date and customer from the first lines that have them, and its totals.

    ``order_key`` is the order's smallest row_id.
    """
    def first(column: str):
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("row_id"))).alias(column)

    return import_sheet(sheet).groupBy("order_id").agg(
        F.min("row_id").alias("order_key"), first("order_date"), first("customer_name"), F.count("*").alias("lines"),
        F.sum("quantity").alias("units"), F.sum("sales").alias("total_amount"), F.min_by("ship_mode", "row_id").alias("ship_mode"))


def sheet_tables(sheet: DataFrame, summaries: DataFrame) -> dict[str, DataFrame]:
    """Customers, products, orders and order lines of the sheet, keyed by integers.

    A key is the smallest row_id on which the customer, product or order occurs, and a line's key its own row_id.
    No two customers share a row, nor do two products or orders, so keys are unique, and another run gives the same ones.
    Customers are told apart by their name as written, products by name, category and sub-category.
    """
    about = F.min_by(F.struct("segment", "city", "state"), "row_id")
    customers = (sheet.where("customer_name is not null").groupBy("customer_name")
                 .agg(F.min("row_id").alias("customer_id"), about.alias("about"))
                 .select("customer_id", "customer_name", "about.*"))
    products = sheet.groupBy(*_PRODUCT).agg(F.min("row_id").alias("product_id")).select("product_id", *_PRODUCT)
    orders = summaries.join(customers.select("customer_name", "customer_id"), "customer_name", "left").select(
        F.col("order_key").alias("order_id"), F.col("order_id").alias("order_number"), "customer_id", "order_date", "ship_mode",
        F.col("total_amount").try_cast("decimal(12,2)").alias("total_amount"))
    lines = (sheet.join(summaries.select("order_id", "order_key"), "order_id").join(products, _PRODUCT)
             .select(F.col("row_id").alias("item_id"), F.col("order_key").alias("order_id"), "product_id",
                     F.col("quantity").try_cast("int").alias("quantity"), F.col("sales").try_cast("decimal(12,2)").alias("amount"),
                     (F.col("discount") * 100).try_cast("decimal(5,2)").alias("discount_pct"),
                     F.col("profit").try_cast("decimal(12,2)").alias("profit")))
    return {"customers": customers, "products": products, "orders": orders, "order_lines": lines}
