"""Boundaries, NULLs and empty inputs on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.functions.prices import parse_price
from kirana.functions.tiers import price_tier
from kirana.operators import analytics, changes, cleaning, positions, profiling
from kirana.schemas import CATALOGUE, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from kirana.sources.csv import blank_tokens_to_null, read_csv, write_csv

D = Decimal


def catalogue(spark, rows):
    full = [(pos, pid, f"t{pos}", "c", rating, cnt, seller, None, None, price, "in stock")
            for pos, pid, rating, cnt, seller, price in rows]
    return spark.createDataFrame(full, CATALOGUE)


@pytest.fixture
def dirty(spark):
    # position, product_id, rating, ratings_count, seller_name, final_price
    return catalogue(spark, [
        (1, 1, 4.5, 10, "North", '"₹1,250.00"'),
        (2, 2, None, None, None, "₹80"),
        (3, 1, 5.0, 3, "South", "₹999"),
        (4, 3, 2.0, 7, "East", None),
        (5, None, 4.0, 1, "West", "call us"),
        (6, None, 1.0, 2, "West", "₹5"),
        (7, 1, 4.8, 4, "South", "₹7"),
    ])


def test_dirty_catalogue_end_to_end(dirty):
    assert positions.exact_median(dirty, "rating") == 4.25
    filled = cleaning.fill_catalogue(dirty)
    assert cleaning.high_rated(filled, 4.0).count() == 5
    assert profiling.duplicate_count(dirty, ["product_id"]).first()["duplicates"] == 3
    cleaned = {r.line_no: r.price for r in cleaning.clean_catalogue(dirty).collect()}
    assert cleaned == {1: 1250.0, 2: 80.0, 4: 0.0, 5: 0.0}
    row2 = filled.where("line_no = 2").first()
    assert (row2.rating, row2.ratings_count, row2.seller_name) == (4.25, 0, "Unknown Seller")
    assert row2.product_description == "No description available"


def test_median_all_missing_and_nan(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan"))], "line_no long, rating double")
    assert positions.exact_median(df, "rating") is None
    assert cleaning.fill_median(df, "rating").where(F.col("rating").isNotNull()).count() == 0


def test_median_matches_numpy(spark):
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 1000, 1001):
        values = rng.integers(0, 300, n).astype(float)
        df = spark.createDataFrame([(float(v),) for v in values], "rating double").repartition(5)
        assert positions.exact_median(df, "rating") == float(np.median(values))


def test_prices_parse_as_specified(spark):
    cases = {'"₹1,250.00"': 1250.0, "₹80": 80.0, "-₹5": -5.0, "1e3": 1000.0, "$5": 0.0, "12d": 0.0,
             "call us": 0.0, "N/A": 0.0, "": 0.0, " ₹ 1,250  ": 1250.0, ".5": 0.5,
             "Rs. 499": 0.0, "0x1p3": 0.0, "₹1,2,50": 1250.0, "+7": 7.0, "5.": 0.0, None: 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "final_price string")
    got = {r.final_price: r.price for r in df.select("final_price", parse_price("final_price").alias("price")).collect()}
    assert got == cases


def test_price_tier_bounds(spark):
    df = spark.createDataFrame([(D("999.99"),), (D("1000.00"),), (D("3000.00"),), (D("3000.01"),), (None,)],
                               "unit_price decimal(10,2)")
    tiers = [r.t for r in df.select(price_tier("unit_price").alias("t")).collect()]
    assert tiers == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]


def products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS.schema)


def test_thresholds_are_strict(spark):
    p = products(spark, [(1, "a", "Electronics", "b", D("2000.00"), 1), (2, "b", "Electronics", "b", D("2000.01"), 1),
                         (3, "c", "Home", "b", D("2000.00"), 1), (4, "d", "Home", "b", D("2000.00"), 1)])
    assert [r.product_id for r in analytics.products_above_price(p, "Electronics", 2000).collect()] == [2]
    above = {r.category for r in analytics.category_avg_price(p, above=2000).collect()}
    assert above == {"Electronics"}


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS.schema)


def test_year_range_bounds_and_pushdown(spark):
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.date(2025, 1, 1), None]
    c = customers(spark, [(i, "f", "l", f"e{i}", "x", "y", d, None) for i, d in enumerate(days)])
    assert sorted(r.customer_id for r in analytics.customers_joined_in_year(c, 2024).collect()) == [1, 2]


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS.schema)


def test_left_join_keeps_customers_without_orders(spark):
    c = customers(spark, [(1, "a", "b", "e1", "x", "y", None, None), (2, "c", "d", "e2", "x", "y", None, None)])
    o = orders(spark, [(10, 1, dt.date(2024, 1, 1), "Pending", D("5.00")), (11, None, None, None, None)])
    rows = analytics.customers_with_orders(c, o).collect()
    assert sorted((r.customer_id, r.order_id) for r in rows) == [(1, 10), (2, None)]


def test_line_price_is_the_lines_own(spark):
    o = orders(spark, [(10, 1, None, "Pending", D("5.00"))])
    i = spark.createDataFrame([(100, 10, 1, 2, D("7.50"), None)], ORDER_ITEMS.schema)
    p = products(spark, [(1, "widget", "c", "b", D("9.99"), 3)])
    r = analytics.order_line_details(o, i, p).first()
    assert (r.product_name, r.unit_price, r.discount_pct) == ("widget", D("7.50"), None)


def test_empty_orders_give_zero_and_nulls(spark):
    o = orders(spark, [])
    assert analytics.order_count(o).first()["total_orders"] == 0
    assert analytics.revenue(o).first()["total_delivered_revenue"] is None
    split = analytics.status_split(o).first()
    assert (split.Delivered, split.Not_Delivered) == (None, None)


def test_status_split_and_exact_status(spark):
    o = orders(spark, [(1, 1, None, "Delivered", None), (2, 1, None, "delivered", None),
                       (3, 1, None, None, None), (4, 1, None, " Delivered", None)])
    s = analytics.status_split(o).first()
    assert (s.Delivered, s.Not_Delivered) == (1, 2)
    assert analytics.orders_by_status(o).count() == 1


def test_status_summary_order(spark):
    o = orders(spark, [(1, 1, None, "A", D("5")), (2, 1, None, "B", D("9")), (3, 1, None, "C", None),
                       (4, 1, None, None, D("5")), (5, 1, None, "D", D("5"))])
    got = [(r.status, r.total_revenue) for r in analytics.status_summary(o).collect()]
    assert got == [("B", D("9")), ("A", D("5")), ("D", D("5")), (None, D("5")), ("C", None)]


def test_stock_falls_by_summed_lines(spark):
    p = products(spark, [(1, "a", "c", "b", D("1"), 10), (2, "b", "c", "b", D("1"), None), (3, "x", "c", "b", D("1"), 4)])
    moves = spark.createDataFrame([(1, 1, -3, "sale", None, 1), (2, 1, -2, "sale", None, 1), (2, 1, -2, "sale", None, 1),
                                   (3, 2, 5, "restock", None, 1), (4, 9, 7, "adjust", None, 1)],
                                  "move_id long, product_id long, delta int, reason string, moved_at timestamp, batch_id long")
    got = {r.product_id: r.stock_qty for r in changes.adjust_stock(p, moves).collect()}
    assert got == {1: 5, 2: None, 3: 4}


def test_refused_batch_reports_every_violation(spark):
    c = customers(spark, [(1, "a", "b", "e", "x", "y", None, None)])
    p = products(spark, [(1, "a", "c", "b", D("1"), 1)])
    o = orders(spark, [(10, 1, None, "Pending", D("1"))])
    i = spark.createDataFrame([(100, 10, 1, 1, D("1"), None)], ORDER_ITEMS.schema)
    bo = spark.createDataFrame([(10, 2, None, "Processing", D("-1"), 1, None)],
                               "order_id long, customer_id long, order_ts timestamp, status string, "
                               "total_amount decimal(12,2), batch_id long, received_at timestamp")
    bi = spark.createDataFrame([(100, 11, 1, 2, D("0"), D("101"), 1, None), (101, 10, 7, 0, D("1"), None, 1, None)],
                               "item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), "
                               "discount_pct decimal(5,2), batch_id long, received_at timestamp")
    got = {(r.entity, r.id, r.rule) for r in changes.batch_violations(bo, bi, c, o, i, p).collect()}
    assert got == {("order", 10, "unknown_customer"), ("order", 10, "order_exists"), ("order", 10, "bad_status"),
                   ("order", 10, "negative_total"), ("item", 100, "item_exists"), ("item", 100, "unknown_order"),
                   ("item", 100, "bad_price"), ("item", 100, "bad_discount"), ("item", 101, "unknown_product"),
                   ("item", 101, "bad_quantity"), ("product", 1, "short_stock")}


def test_dedup_is_idempotent_and_partition_independent(dirty):
    once = sorted(r.line_no for r in cleaning.dedup_keep_first(dirty, ["product_id"]).collect())
    twice = sorted(r.line_no for r in cleaning.dedup_keep_first(cleaning.dedup_keep_first(dirty, ["product_id"]),
                                                                 ["product_id"]).collect())
    spread = sorted(r.line_no for r in cleaning.dedup_keep_first(dirty.repartition(7), ["product_id"]).collect())
    assert once == twice == spread == [1, 2, 4, 5]
    flags = {r.line_no: r.is_duplicate for r in cleaning.flag_duplicates(dirty, ["product_id"]).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True, 7: True}


def test_renumber_across_buckets(spark):
    rng = np.random.default_rng(3)
    positions_ = sorted(set(rng.integers(0, 10**9, 3000).tolist()))
    df = spark.createDataFrame([(int(p),) for p in positions_], "line_no long").repartition(9)
    got = [(r.row_index, r.line_no) for r in positions.global_index(df, "line_no", buckets=6).orderBy("row_index").collect()]
    assert got == list(enumerate(positions_))


def test_consecutive_pairs_with_a_hot_group(spark):
    rng = np.random.default_rng(5)
    statuses = ["A", "B", "C", "a"]
    rows = [(0 if rng.random() < 0.4 else int(rng.integers(1, 50)), int(rng.integers(0, 30)), i,
             statuses[int(rng.integers(0, 4))]) for i in range(2000)]
    df = spark.createDataFrame(rows, "grp long, t long, log_id long, status string")
    got = {(r.from_value, r.to_value): r.transitions
           for r in positions.consecutive_pair_counts(df, "grp", ["t", "log_id"], "status", blocks=7).collect()}
    want: dict = {}
    by_group: dict = {}
    for g, t, lid, s in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_group.setdefault(g, []).append(s)
    for seq in by_group.values():
        for a, b in zip(seq, seq[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_synthetic_quantity_laws(spark):
    from kirana.functions.quantity import synthetic_quantity
    df = spark.range(20000).select(F.col("id").alias("product_id"))
    q = df.select("product_id", synthetic_quantity("product_id").alias("q"))
    counts = {r.q: r["count"] for r in q.groupBy("q").count().collect()}
    assert set(counts) == {1, 2, 3, 4, 5} and all(3600 < n < 4400 for n in counts.values())
    again = q.repartition(3).collect()
    assert dict((r.product_id, r.q) for r in again) == dict((r.product_id, r.q) for r in q.collect())
    nulls = spark.createDataFrame([(None,), (None,)], "product_id long").select(synthetic_quantity("product_id").alias("q"))
    assert len({r.q for r in nulls.collect()}) == 1


def test_csv_round_trip_keeps_text(spark, out_dir):
    # Made-up catalogue text with the awkward characters a scraped file carries.
    texts = ['a, "quoted" b', "line one\nline two", "  padded  ", " nbsp ", "₹1,250.00", "देवनागरी", "",
             "N/A", "NaN", None]
    rows = [(i, i, t, "c", float(i) if i % 3 else float("nan"), i, t, t, t, t, "yes") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, CATALOGUE)
    write_csv(df.repartition(3), f"{out_dir}/csv")
    exact = {r.line_no: r.title for r in read_csv(spark, f"{out_dir}/csv", schema=CATALOGUE).collect()}
    assert exact == {i: t for i, t in enumerate(texts)}
    back = {r.line_no: (r.title, r.rating) for r in blank_tokens_to_null(read_csv(spark, f"{out_dir}/csv", CATALOGUE)).collect()}
    for i, t in enumerate(texts):
        expect = None if t in ("", "N/A", "NaN") else t
        assert back[i][0] == expect
        assert (np.isnan(back[i][1]) if i % 3 == 0 else back[i][1] == float(i))


def test_bucket_count_grows_with_rows(spark, monkeypatch):
    monkeypatch.setattr(positions, "ROWS_PER_BUCKET", 97)
    df = spark.range(0, 5000, 3).select(F.col("id").alias("line_no"))
    assert positions._bucket_count(df, 1667, None) == 18
    got = [r.line_no for r in positions.global_index(df, "line_no").orderBy("row_index").collect()]
    assert got == list(range(0, 5000, 3))
    rows = [(0, i, i, "AB"[i % 2]) for i in range(500)]
    pairs = positions.consecutive_pair_counts(spark.createDataFrame(rows, "g long, t long, l long, s string"),
                                              "g", ["t", "l"], "s")
    assert {(r.from_value, r.to_value): r.transitions for r in pairs.collect()} == {("A", "B"): 250, ("B", "A"): 249}


def test_text_keys_can_be_flagged(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "a"), (4, None), (5, "")], "line_no long, title string")
    flags = {r.line_no: r.is_duplicate for r in cleaning.flag_duplicates(df, ["title"]).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: True, 5: False}


def test_nul_beside_a_quote_survives_csv(spark, out_dir):
    from kirana.sources.csv import read_csv, write_csv
    texts = ['"\x00', '\x00"', '"\x00"', "\x00", '""\x00,']
    df = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    write_csv(df, f"{out_dir}/nul")
    assert [r.t for r in read_csv(spark, f"{out_dir}/nul", df.schema).orderBy("i").collect()] == texts
