"""Jobs whose answer is not fixed by plain SQL, checked against exact answers and their stated laws."""

from __future__ import annotations

import csv
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kirana.plans import catalogue, feeds
from tests.compare import assert_same, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    from tests.conftest import data_root
    return os.path.join(data_root(), name)


def _column(folder, table, col):
    return pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=[col]).column(0).to_pylist()


def _rank_window(values, v):
    """Ranks (0-based, ascending) that value ``v`` occupies in sorted ``values``."""
    s = np.sort(np.asarray(values, dtype=float))
    return np.searchsorted(s, v, side="left"), np.searchsorted(s, v, side="right") - 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_rank_error(spark, folder):
    src = _folder(folder)
    ratings = [r for r in _column(src, "catalogue_raw", "rating") if r is not None and not np.isnan(r)]
    got = catalogue.approx_median_rating(spark, src).first()["approx_median_rating"]
    lo, hi = _rank_window(ratings, got)
    n = len(ratings)
    assert lo <= hi and min(abs(lo - n / 2), abs(hi - n / 2), 0 if lo <= n / 2 <= hi else n) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, folder):
    src = _folder(folder)
    rows = {tuple(sorted(r.items())) for r in pq.read_table(os.path.join(src, "shop_orders.parquet")).to_pylist()}
    totals = [float(dict(r)["total_amount"]) for r in rows if dict(r)["total_amount"] is not None]
    n = len(totals)
    for r in feeds.approx_order_total_quantiles(spark, src).collect():
        lo, hi = _rank_window(totals, r.value)
        target = r.quantile * n
        assert lo <= hi and (lo <= target <= hi or min(abs(lo - target), abs(hi - target)) <= 0.001 * n + 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_buyers_error(spark, folder):
    src = _folder(folder)
    exact = {int(r[0][1]): int(r[1][1]) for r in duckdb_rows(src, """
        SELECT i.product_id, COUNT(DISTINCT o.customer_id) FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
        WHERE o.customer_id IS NOT NULL GROUP BY i.product_id""")}
    got = {r.product_id: r.buyers for r in feeds.approx_distinct_buyers(spark, src).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - float(v)) / float(v) for k, v in exact.items()]
    assert max(errors) <= 0.15 and np.mean([e <= 0.05 for e in errors]) >= 0.95


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantity_and_line_total_laws(spark, folder):
    src = _folder(folder)
    q = catalogue.synthetic_quantity(spark, src)
    rows = q.collect()
    assert all(1 <= r.quantity <= 5 for r in rows)
    per_product = q.groupBy("product_id").agg(F.countDistinct("quantity").alias("k"))
    assert per_product.where("k > 1").count() == 0
    again = {r.line_no: r.quantity for r in catalogue.synthetic_quantity(spark, src).repartition(5).collect()}
    assert again == {r.line_no: r.quantity for r in rows}
    totals = catalogue.catalogue_line_total(spark, src)
    assert totals.where(F.col("total_amount") != F.col("price") * F.col("quantity")).count() == 0
    assert_same(totals.select("line_no", "price").collect(),
                duckdb_rows(src, catalogue.PARSE_PRICES_SQL.replace("final_price, ", "", 1)), "line totals")


def test_inferred_csv_types(spark, sf001):
    df = catalogue.csv_read_inferred(spark, sf001)
    types = dict(df.dtypes)
    assert types["line_no"] == "bigint" and types["rating"] == "double" and types["title"] == "string"
    assert df.where(F.col("final_price").isin("N/A", "")).count() == 0
    assert df.count() == pq.read_metadata(os.path.join(sf001, "catalogue_raw.parquet")).num_rows
