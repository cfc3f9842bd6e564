"""Jobs whose hard case is one very large group, against plain Python on small made-up rows with forced splits."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from kirana.operators import accounts, baskets, reports
from kirana.operators.positions import running_sum
from kirana.sources.sheet import parse_sheet_date


def test_running_sum_continues_over_blocks(spark):
    draw = random.Random(1)
    rows = [("hot" if draw.random() < 0.5 else draw.choice("abc"), i, draw.randint(-5, 5)) for i in range(600)]
    rows += [(None, i, 1) for i in range(600, 640)]
    got = running_sum(spark.createDataFrame(rows, "g string, i int, v int").repartition(5), "g", ["i"], "v", "s", blocks=9)
    sums, want = Counter(), set()
    for g, i, v in rows:
        sums[g] += v
        want.add((g, i, v, sums[g]))
    assert {tuple(r) for r in got.collect()} == want


def test_large_orders_are_paired_in_parts(spark):
    draw = random.Random(3)
    orders = {0: range(60), 1: range(30, 45), **{i: draw.sample(range(60), 4) for i in range(2, 80)}, 99: [7]}
    lines = [(o, p) for o, products in orders.items() for p in products]
    got = baskets.bought_together(spark.createDataFrame(lines + lines[:90], "order_id long, product_id long"), k=3, part=8)
    counts = Counter(pair for products in orders.values() for pair in itertools.permutations(products, 2))
    want = {(a, rank, b, n) for a in range(60) for rank, (n, b) in enumerate(sorted(
        ((n, b) for (x, b), n in counts.items() if x == a), key=lambda pair: (-pair[0], pair[1]))[:3], 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_pairs_are_ranked_in_as_many_tasks_as_their_number_needs(spark):
    lines = spark.createDataFrame([(o, 3 * o + i) for o in range(1000) for i in range(3)], "order_id long, product_id long")
    got = baskets.bought_together(lines, task_rows=100).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.product_id, r["rank"], r.partner_id, r.orders) for r in got} == {
        (3 * o + i, rank, 3 * o + j, 1) for o in range(1000) for i in range(3)
        for rank, j in enumerate(sorted({0, 1, 2} - {i}), 1)}
    assert len({r.task for r in got}) > 30


def test_totals_are_compared_in_as_many_tasks_as_the_rows_need(spark):
    orders = spark.createDataFrame([(i, Decimal(i % 3)) for i in range(2000)], "order_id long, total_amount decimal(12,2)")
    items = spark.createDataFrame([(i, i, 1, Decimal(1), 0) for i in range(2000)],
                                  "item_id long, order_id long, quantity int, unit_price decimal(10,2), discount_pct int")
    got = reports.order_total_reconciliation(orders, items, task_rows=100).withColumn("task", F.spark_partition_id()).collect()
    assert {r.order_id: r.difference for r in got} == {i: i % 3 - 1 for i in range(2000) if i % 3 != 1}
    assert len({r.task for r in got}) > 30


def test_accounts_linked_in_a_chain_and_by_one_email(spark):
    chain = [(i, f"Mail{j}@x") for i in range(300) for j in (i, i + 1)]
    shared = [(i, "ALL@x" if i % 2 else "all@x") for i in range(1000, 3000)]
    alone = [(5000, None), (5001, ""), (5002, ""), (5003, "é@x"), (5004, "e@x")]
    got = {r.customer_id: (r.person_id, r.accounts) for r in accounts.account_persons(
        spark.createDataFrame(chain + shared + alone, "customer_id long, email string")).collect()}
    assert got == {**{i: (0, 300) for i in range(300)}, **{i: (1000, 2000) for i in range(1000, 3000)},
                   **{i: (i, 1) for i, _ in alone}}


def test_orders_never_leave_the_daily_levels(spark, sf001):
    levels = reports.daily_status_levels(spark.read.parquet(f"{sf001}/order_status_log.parquet"))
    totals = [r["orders"] for r in levels.groupBy("day").agg(F.sum("orders").alias("orders")).orderBy("day").collect()]
    assert totals == sorted(totals) and len(totals) > 300


def test_a_date_ends_where_its_text_ends(spark):
    rows = spark.createDataFrame([("1/2/2024",), ("1/2/2024\n",), ("2024-01-02\n",), ("02-01-2024\r\n",)], "d string")
    assert [r[0] for r in rows.select(parse_sheet_date("d")).collect()] == [dt.date(2024, 1, 2), None, None, None]
