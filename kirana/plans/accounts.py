"""Jobs over customer accounts: merging accounts of one person, and scoring customers by what they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import accounts
from kirana.operators.components import stored
from kirana.session import new_run_dir
from kirana.sources.tables import load_table, write_table
from kirana.sources.versions import new_version, publish


def merge_customer_accounts(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The person behind each account, with its number of accounts and orders.

    Publishes the orders with every known customer replaced by the person.
    """
    orders = load_table(spark, source, "shop_orders")
    persons = stored(accounts.account_persons(load_table(spark, source, "shop_customers")), "account-persons")
    version = new_version(out_dir or new_run_dir(spark, "merge_customer_accounts"))
    write_table(accounts.orders_of_persons(orders, persons), f"{version}/tables/shop_orders")
    publish(spark, version)
    placed = (orders.select("order_id", "customer_id").distinct().join(persons, "customer_id")
              .groupBy("person_id").agg(F.count_distinct("order_id").alias("orders")))
    return persons.join(placed, "person_id", "left").select(
        "customer_id", "person_id", "accounts", F.coalesce("orders", F.lit(0)).alias("orders"))


MERGE_CUSTOMER_ACCOUNTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT customer_id, lower(email) AS email FROM shop_customers WHERE email <> ''),
     l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM e a JOIN e b ON a.email = b.email),
     r AS (SELECT DISTINCT customer_id, customer_id AS reached FROM shop_customers
           UNION SELECT r.customer_id, l.b FROM r JOIN l ON r.reached = l.a),
     p AS (SELECT customer_id, MIN(reached) AS person_id, COUNT(DISTINCT reached) AS accounts FROM r GROUP BY 1)
SELECT p.customer_id, p.person_id, p.accounts,
       (SELECT COUNT(DISTINCT order_id) FROM shop_orders o JOIN p q ON o.customer_id = q.customer_id
        WHERE q.person_id = p.person_id) AS orders
FROM p
"""


def customer_value_scores(spark: SparkSession, source: str) -> DataFrame:
    """Customers with delivered orders, scored from 1 to 5 by last order, number of orders and spend."""
    return accounts.customer_value_scores(load_table(spark, source, "shop_orders"))


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT customer_id, MAX(order_date) AS last_order, COUNT(*) AS orders,
                  CAST(SUM(total_amount) AS DECIMAL(22,2)) AS spend
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE status = 'Delivered' AND customer_id IS NOT NULL
             AND order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY customer_id)
SELECT *, CAST(1 + (5 * (RANK() OVER (ORDER BY last_order) - 1)) // COUNT(*) OVER () AS INT) AS recency_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY orders) - 1)) // COUNT(*) OVER () AS INT) AS frequency_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY spend) - 1)) // COUNT(*) OVER () AS INT) AS spend_score
FROM c
"""
