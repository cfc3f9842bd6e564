"""Declared schemas and rules of the order database and the catalogue.

A ``TableSpec`` carries what a relational engine would enforce on write -- key, required columns,
text lengths, value rules, defaults and references -- so the same rules can be checked as set-based
Spark jobs over whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four order statuses the orders table accepts.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    nullable: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]

    def rules(self) -> dict[str, Column]:
        """Named value rules; each must not be false (a NULL operand passes)."""
        return table_rules(self.name)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MONEY_10_2 = T.DecimalType(10, 2)
MONEY_12_2 = T.DecimalType(12, 2)
PERCENT_5_2 = T.DecimalType(5, 2)

CUSTOMERS = TableSpec(
    name="shop_customers",
    schema=_schema(("customer_id", T.LongType()), ("first_name", T.StringType()),
                   ("last_name", T.StringType()), ("email", T.StringType()),
                   ("city", T.StringType()), ("state", T.StringType()),
                   ("join_date", T.DateType()), ("is_premium", T.BooleanType())),
    key="customer_id",
    nullable=("is_premium",),
    lengths={"first_name": 50, "last_name": 50, "email": 100, "city": 50, "state": 50},
    defaults={"is_premium": False},
)

PRODUCTS = TableSpec(
    name="shop_products",
    schema=_schema(("product_id", T.LongType()), ("product_name", T.StringType()),
                   ("category", T.StringType()), ("brand", T.StringType()),
                   ("unit_price", MONEY_10_2), ("stock_qty", T.IntegerType())),
    key="product_id",
    lengths={"product_name": 100, "category": 50, "brand": 50},
    defaults={"stock_qty": 0},
)

ORDERS = TableSpec(
    name="shop_orders",
    schema=_schema(("order_id", T.LongType()), ("customer_id", T.LongType()),
                   ("order_date", T.DateType()), ("status", T.StringType()),
                   ("total_amount", MONEY_12_2)),
    key="order_id",
    lengths={"status": 20},
    defaults={"status": "Pending"},
    references={"customer_id": ("shop_customers", "customer_id")},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_schema(("item_id", T.LongType()), ("order_id", T.LongType()),
                   ("product_id", T.LongType()), ("quantity", T.IntegerType()),
                   ("unit_price", MONEY_10_2), ("discount_pct", PERCENT_5_2)),
    key="item_id",
    nullable=("discount_pct",),
    defaults={"discount_pct": 0},
    references={"order_id": ("shop_orders", "order_id"),
                "product_id": ("shop_products", "product_id")},
)

ORDER_TABLES = {s.name: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}


def table_rules(table: str) -> dict[str, Column]:
    """Value rules of a table, by rule name (built on call, since columns need a session)."""
    return _RULE_BUILDERS.get(table, dict)()


def _product_rules() -> dict[str, Column]:
    return {
        "price_positive": F.col("unit_price") > 0,
        "stock_non_negative": F.col("stock_qty") >= 0,
    }


def _order_rules() -> dict[str, Column]:
    return {
        "status_allowed": F.col("status").isin(*ORDER_STATUSES),
        "total_non_negative": F.col("total_amount") >= 0,
    }


def _item_rules() -> dict[str, Column]:
    return {
        "quantity_positive": F.col("quantity") > 0,
        "price_positive": F.col("unit_price") > 0,
        "discount_range": F.col("discount_pct").between(0, 100),
    }


_RULE_BUILDERS = {"shop_products": _product_rules, "shop_orders": _order_rules,
                  "order_items": _item_rules}

CATALOGUE = _schema(
    ("line_no", T.LongType()), ("product_id", T.LongType()), ("title", T.StringType()),
    ("category", T.StringType()), ("rating", T.DoubleType()), ("ratings_count", T.LongType()),
    ("seller_name", T.StringType()), ("product_description", T.StringType()),
    ("initial_price", T.StringType()), ("final_price", T.StringType()),
    ("availability", T.StringType()),
)

SALES_SHEET = _schema(
    ("row_id", T.LongType()), ("order_id", T.StringType()), ("order_date", T.StringType()),
    ("ship_mode", T.StringType()), ("customer_name", T.StringType()), ("segment", T.StringType()),
    ("city", T.StringType()), ("state", T.StringType()), ("category", T.StringType()),
    ("sub_category", T.StringType()), ("product_name", T.StringType()), ("sales", T.DoubleType()),
    ("quantity", T.LongType()), ("discount", T.DoubleType()), ("profit", T.DoubleType()),
)

STOCK_MOVES = _schema(
    ("move_id", T.LongType()), ("product_id", T.LongType()), ("delta", T.IntegerType()),
    ("reason", T.StringType()), ("moved_at", T.TimestampType()), ("batch_id", T.LongType()),
)

INCOMING_ORDERS = _schema(
    ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_ts", T.TimestampType()),
    ("status", T.StringType()), ("total_amount", MONEY_12_2), ("batch_id", T.LongType()),
    ("received_at", T.TimestampType()),
)

INCOMING_ITEMS = _schema(
    ("item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
    ("quantity", T.IntegerType()), ("unit_price", MONEY_10_2), ("discount_pct", PERCENT_5_2),
    ("batch_id", T.LongType()), ("received_at", T.TimestampType()),
)

ORDER_STATUS_LOG = _schema(
    ("log_id", T.LongType()), ("order_id", T.LongType()), ("status", T.StringType()),
    ("changed_at", T.TimestampType()), ("source", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    **{name: spec.schema for name, spec in ORDER_TABLES.items()},
    "catalogue_raw": CATALOGUE,
    "sales_sheet": SALES_SHEET,
    "stock_moves": STOCK_MOVES,
    "incoming_orders": INCOMING_ORDERS,
    "incoming_items": INCOMING_ITEMS,
    "order_status_log": ORDER_STATUS_LOG,
}
