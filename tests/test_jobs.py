"""End-to-end jobs: what they write, and that they write nothing when a batch is refused."""

from __future__ import annotations

import os

from kirana.plans import jobs
from kirana.plans.replay import replay_order_batches


def test_loading_writes_children_against_accepted_parents(spark, sf0001, tmp_path):
    out = str(tmp_path / "load")
    quarantine = jobs.load_order_tables(spark, sf0001, out)
    assert quarantine.count() > 0
    orders = spark.read.parquet(f"{out}/tables/shop_orders")
    customers = spark.read.parquet(f"{out}/tables/shop_customers")
    lines = spark.read.parquet(f"{out}/tables/order_items")
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    assert orders.groupBy("order_id").count().where("count > 1").count() == 0
