"""Physical plans: filters and column lists reach the scan, layouts prune folders, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from kirana.plans import catalogue, feeds, integrity, orders
from kirana.schemas import ORDERS
from kirana.sources.layout import read_layout, write_layout
from kirana.sources.tables import load_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


READ_ONLY_JOBS = [getattr(m, n) for m in (orders, catalogue, integrity, feeds)
                  for n in dir(m) if not n.startswith("_") and callable(getattr(m, n))
                  and getattr(getattr(m, n), "__module__", "") == m.__name__
                  and n not in ("catalogue_csv_roundtrip", "csv_read_inferred", "median_rating")]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, f"{job.__name__} runs Python: {marker}"


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(orders.orders_in_period(spark, sf001))
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in text and "LessThanOrEqual(order_date,2024-08-25)" in text
    year = plan_text(orders.customers_joined_in_year(spark, sf001))
    assert "GreaterThanOrEqual(join_date,2024-01-01)" in year and "LessThan(join_date,2025-01-01)" in year


def test_columns_are_pruned(spark, sf001):
    text = plan_text(orders.customer_contacts(spark, sf001))
    assert "ReadSchema: struct<first_name:string,last_name:string,city:string>" in text


def test_layout_prunes_partitions(spark, sf001, out_dir):
    path = f"{out_dir}/orders"
    write_layout(load_table(spark, sf001, "shop_orders"), path, ["status"], ["order_date"])
    df = read_layout(spark, path, ORDERS.schema, ["status"]).where(F.col("status") == "Delivered")
    text = plan_text(df)
    filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert "status#" in filters and "Delivered" in filters
    assert df.count() == load_table(spark, sf001, "shop_orders").where(F.col("status") == "Delivered").count()


def test_layout_keeps_empty_text_apart_from_null(spark, out_dir):
    from kirana.schemas import CUSTOMERS
    # Made-up customer rows whose state is empty text, NULL or an ordinary value.
    rows = [(1, "a", "b", "e1", "x", "", None, None), (2, "a", "b", "e2", "x", None, None, None),
            (3, "a", "b", "e3", "y", "North", None, None), (4, "a", "b", "e4", "", "", None, None)]
    df = spark.createDataFrame(rows, CUSTOMERS.schema)
    write_layout(df, f"{out_dir}/c", ["state"], ["city"])
    back = read_layout(spark, f"{out_dir}/c", CUSTOMERS.schema, ["state"])
    assert sorted((r.customer_id, r.state, r.city) for r in back.collect()) == \
        [(1, "", "x"), (2, None, "x"), (3, "North", "y"), (4, "", "")]
    assert back.columns == CUSTOMERS.schema.names
    filters = plan_text(back.where("state = 'North'")).split("PartitionFilters: [")[1].split("]")[0]
    assert "state#" in filters and "North" in filters


def test_lines_are_aggregated_before_the_product_join(spark, sf001):
    from kirana.plans import orders
    for job in (orders.top_products_by_revenue, orders.line_price_deviation):
        tree = plan_text(job(spark, sf001)).split("(1) Scan")[0]
        assert "Aggregate" in tree[tree.index("Join"):]


def test_reconciliation_can_be_compared_with_itself(spark, sf0001):
    from kirana.plans import orders
    rows = orders.order_total_reconciliation(spark, sf0001)
    assert rows.exceptAll(orders.order_total_reconciliation(spark, sf0001)).count() == 0
