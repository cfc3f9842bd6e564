"""Reports over the order status log, the incoming feeds and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import reports
from kirana.operators.sketches import approx_distinct_per_key, approx_quantiles
from kirana.sources.tables import load_table

# Quantile levels reported for stored order totals.
ORDER_TOTAL_LEVELS = (0.25, 0.5, 0.75, 0.9, 0.99)


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """How often orders move between statuses, from consecutive entries of the status log."""
    return reports.status_transitions(load_table(spark, source, "order_status_log"))


STATUS_TRANSITIONS_SQL = """
WITH s AS (SELECT status AS to_status,
                  LAG(status) OVER (PARTITION BY order_id ORDER BY changed_at, log_id) AS from_status,
                  ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at, log_id) AS rn
           FROM order_status_log WHERE status IS NOT NULL)
SELECT from_status, to_status, COUNT(*) AS transitions FROM s WHERE rn > 1 GROUP BY 1, 2
"""


def incoming_batch_report(spark: SparkSession, source: str, lateness: str = "1 hour") -> DataFrame:
    """Per incoming batch: rows, distinct orders, redelivered copies, orders received late."""
    return reports.incoming_batch_report(load_table(spark, source, "incoming_orders"), lateness)


INCOMING_BATCH_REPORT_SQL = """
SELECT batch_id, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM incoming_orders d WHERE d.batch_id = i.batch_id)) AS copies,
       COUNT(DISTINCT CASE WHEN received_at > order_ts + INTERVAL 1 HOUR THEN order_id END) AS late_orders
FROM incoming_orders i GROUP BY batch_id
"""


def approx_order_total_quantiles(spark: SparkSession, source: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles of stored order totals, identical rows counted once."""
    orders = load_table(spark, source, "shop_orders").distinct()
    return approx_quantiles(orders, "total_amount", list(ORDER_TOTAL_LEVELS), rank_error)


def approx_distinct_buyers(spark: SparkSession, source: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct customers per product, from lines matched to their orders."""
    items = load_table(spark, source, "order_items").select("product_id", "order_id")
    buyers = (load_table(spark, source, "shop_orders").select("order_id", "customer_id")
              .where(F.col("customer_id").isNotNull()).distinct())
    joined = items.join(buyers, "order_id", "inner")
    return approx_distinct_per_key(joined, "product_id", "customer_id", rsd, alias="buyers")


def stock_moves_by_reason(spark: SparkSession, source: str) -> DataFrame:
    """Distinct stock moves and units in and out per reason and month."""
    return reports.stock_moves_by_reason(load_table(spark, source, "stock_moves"))


STOCK_MOVES_BY_REASON_SQL = """
SELECT reason, CAST(date_trunc('month', moved_at AT TIME ZONE 'UTC') AS DATE) AS month, COUNT(*) AS moves,
       CAST(SUM(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS units_in,
       CAST(SUM(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS units_out
FROM (SELECT DISTINCT * FROM stock_moves) GROUP BY 1, 2
"""


def delivery_lead_time(spark: SparkSession, source: str) -> DataFrame:
    """Orders delivered per month of placement, with mean and longest days until first delivery."""
    return reports.delivery_lead_time(load_table(spark, source, "shop_orders"),
                                      load_table(spark, source, "order_status_log"))


DELIVERY_LEAD_TIME_SQL = """
WITH d AS (SELECT order_id, MIN(changed_at) AS delivered_at FROM order_status_log WHERE status = 'Delivered'
           GROUP BY order_id),
     o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_date IS NOT NULL)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, COUNT(*) AS delivered_orders,
       AVG(date_diff('day', o.order_date, CAST(d.delivered_at AT TIME ZONE 'UTC' AS DATE))) AS mean_days,
       MAX(date_diff('day', o.order_date, CAST(d.delivered_at AT TIME ZONE 'UTC' AS DATE))) AS max_days
FROM o JOIN d ON o.order_id = d.order_id GROUP BY 1
"""


def daily_status_levels(spark: SparkSession, source: str) -> DataFrame:
    """Orders per status at the end of every day, from the status log."""
    return reports.daily_status_levels(load_table(spark, source, "order_status_log"))


DAILY_STATUS_LEVELS_SQL = """
WITH e AS (SELECT order_id, status, changed_at, log_id, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM order_status_log WHERE status IS NOT NULL),
     d AS (SELECT order_id, day, arg_max(status, (changed_at, log_id)) AS status FROM e GROUP BY order_id, day),
     h AS (SELECT order_id, status, day, LEAD(day) OVER (PARTITION BY order_id ORDER BY day) AS until FROM d),
     c AS (SELECT CAST(unnest(generate_series((SELECT MIN(day) FROM e), (SELECT MAX(day) FROM e), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT c.day, h.status, COUNT(*) AS orders FROM c JOIN h ON h.day <= c.day AND (h.until IS NULL OR c.day < h.until)
GROUP BY c.day, h.status
"""
