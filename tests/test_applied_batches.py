"""Batches of orders applied one after the other, and stock levels kept up to date; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from kirana.operators.analytics import customers_joined
from kirana.plans import jobs, stock
from kirana.schemas import INCOMING_ITEMS, INCOMING_ORDERS, SCHEMAS
from kirana.sources.tables import load_table

AT = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def _write(spark, folder, name, schema, rows):
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_second_batch_sees_what_the_first_took(spark, out_dir):
    source = f"{out_dir}/shop"
    _write(spark, source, "shop_customers", SCHEMAS["shop_customers"], [{"customer_id": 1, "first_name": "a", "last_name": "b"}])
    _write(spark, source, "shop_products", SCHEMAS["shop_products"], [{"product_id": 7, "product_name": "p", "brand": "b", "stock_qty": 10}])
    _write(spark, source, "shop_orders", SCHEMAS["shop_orders"], [{"order_id": 1}])
    _write(spark, source, "order_items", SCHEMAS["order_items"], [{"item_id": 1, "order_id": 1, "product_id": 7}])
    orders = [{"order_id": 10 + b, "customer_id": 1, "order_ts": AT, "total_amount": Decimal(5), "batch_id": b, "received_at": AT} for b in (1, 2, 3)]
    lines = [{"item_id": 10 + b, "order_id": order, "product_id": 7, "quantity": units, "unit_price": Decimal(1), "batch_id": b, "received_at": AT}
             for b, order, units in ((1, 11, 6), (2, 12, 6), (3, 11, 4))]
    _write(spark, source, "incoming_orders", INCOMING_ORDERS, orders)
    _write(spark, source, "incoming_items", INCOMING_ITEMS, lines)
    refused = [{(r.entity, r.id, r.rule) for r in jobs.place_orders_job(spark, source, b, f"{out_dir}/applied").collect()} for b in (1, 2, 3, 3)]
    assert refused == [set(), {("product", 7, "short_stock")}, set(),
                       {("order", 13, "order_exists"), ("item", 13, "item_exists"), ("product", 7, "short_stock")}]
    now = jobs.current_order_tables(spark, source, f"{out_dir}/applied")
    assert now["shop_products"].first().stock_qty == 0 and sorted(r.order_id for r in now["shop_orders"].collect()) == [1, 11, 13]
    assert now["order_items"].count() == 3


def test_customers_joined_in_a_state_that_occurs(spark, sf001):
    customers = load_table(spark, sf001, "shop_customers")
    state = customers.where("state is not null and year(join_date) = 2024").first().state
    got = customers_joined(customers, "2024-01-01", "2024-12-31", state)
    assert got.count() == customers.where((F.col("state") == state) & (F.year("join_date") == 2024)).count() > 0
