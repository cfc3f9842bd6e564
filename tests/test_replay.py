"""The replay job against a brute-force sequential replay of the same batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from kirana.plans.replay import replay_order_batches
from kirana.schemas import ORDER_STATUSES


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def sequential_replay(folder):
    """Apply batches one by one in plain Python, exactly as the rules read."""
    customers = {r["customer_id"] for r in _rows(folder, "shop_customers")}
    products = {}
    for r in _rows(folder, "shop_products"):
        s = r["stock_qty"]
        cur = products.get(r["product_id"])
        products[r["product_id"]] = s if cur is None else (cur if s is None else min(cur, s))
    stock = {p: (s if s is not None else 0) for p, s in products.items()}
    order_ids = {r["order_id"] for r in _rows(folder, "shop_orders")}
    item_ids = {r["item_id"] for r in _rows(folder, "order_items")}
    orders_in = {tuple(sorted(r.items())) for r in _rows(folder, "incoming_orders")}
    items_in = {tuple(sorted(r.items())) for r in _rows(folder, "incoming_items")}
    orders_in = [dict(r) for r in orders_in]
    items_in = [dict(r) for r in items_in]
    batches = sorted({r["batch_id"] for r in orders_in} | {r["batch_id"] for r in items_in})
    out = {}
    for b in batches:
        bo = [r for r in orders_in if r["batch_id"] == b]
        bi = [r for r in items_in if r["batch_id"] == b]
        v = set()
        own = {r["order_id"] for r in bo}
        for r in bo:
            status = r["status"] if r["status"] is not None else "Pending"
            if r["customer_id"] not in customers:
                v.add(("order", r["order_id"], "unknown_customer"))
            if r["order_id"] in order_ids:
                v.add(("order", r["order_id"], "order_exists"))
            if status not in ORDER_STATUSES:
                v.add(("order", r["order_id"], "bad_status"))
            if r["total_amount"] is not None and r["total_amount"] < 0:
                v.add(("order", r["order_id"], "negative_total"))
        demand = {}
        for r in bi:
            if r["item_id"] in item_ids:
                v.add(("item", r["item_id"], "item_exists"))
            if r["order_id"] not in own and r["order_id"] not in order_ids:
                v.add(("item", r["item_id"], "unknown_order"))
            if r["product_id"] not in products:
                v.add(("item", r["item_id"], "unknown_product"))
            if r["quantity"] is not None and r["quantity"] <= 0:
                v.add(("item", r["item_id"], "bad_quantity"))
            if r["unit_price"] is not None and r["unit_price"] <= 0:
                v.add(("item", r["item_id"], "bad_price"))
            d = r["discount_pct"]
            if d is not None and (d < 0 or d > 100):
                v.add(("item", r["item_id"], "bad_discount"))
            demand[r["product_id"]] = demand.get(r["product_id"], 0) + (r["quantity"] or 0)
        for p, q in demand.items():
            if stock.get(p, 0) - q < 0:
                v.add(("product", p, "short_stock"))
        if not v:
            order_ids |= own
            item_ids |= {r["item_id"] for r in bi}
            for p, q in demand.items():
                stock[p] = stock.get(p, 0) - q
            out[b] = (True, len(own), len({r["item_id"] for r in bi}), 0)
        else:
            out[b] = (False, 0, 0, len(v))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_sequential(spark, out_dir, scale):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), scale)
    got = {r.batch_id: (r.accepted, r.orders_added, r.lines_added, r.violations)
           for r in replay_order_batches(spark, folder, out_dir).collect()}
    want = sequential_replay(folder)
    assert got == want


def test_replay_resumes_without_redeciding(spark, out_dir, sf0001):
    from kirana.plans.replay import replay_order_batches_job
    assert replay_order_batches_job(spark, sf0001, out_dir, max_rounds=1) is None
    resumed = {r.batch_id: r.accepted for r in replay_order_batches_job(spark, sf0001, out_dir).collect()}
    log = spark.read.parquet(f"{out_dir}/decision_log")
    assert log.count() == log.select("batch_id").distinct().count() == len(resumed)
    assert resumed == {b: v[0] for b, v in sequential_replay(sf0001).items()}
