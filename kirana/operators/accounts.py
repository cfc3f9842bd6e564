"""Customer accounts: which of them belong to one person, and how customers compare by what they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.components import connected_components
from kirana.operators.positions import exact_ranks


def account_persons(customers: DataFrame) -> DataFrame:
    """(customer_id, person_id, accounts) of every account: accounts that share an email, directly or through
    others, are one person, named by its smallest customer_id.

    Letter case of emails is ignored; NULL and empty emails link nothing.  Every account is linked to the smallest
    one of its email, so an email with many accounts gives one link each.
    """
    emails = (customers.select("customer_id", F.lower("email").alias("email")).where("email != ''").distinct())
    firsts = emails.groupBy("email").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = emails.join(firsts, "email").select(F.col("customer_id").alias("a"), "b")
    components = connected_components(links).withColumnRenamed("id", "customer_id")
    persons = (customers.select("customer_id").distinct().join(components, "customer_id", "left")
               .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "accounts")


def orders_of_persons(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """``orders`` with every known customer_id replaced by its person; NULL and unknown customers stay."""
    return (orders.join(persons.select("customer_id", "person_id"), "customer_id", "left")
            .withColumn("customer_id", F.coalesce("person_id", "customer_id")).select(*orders.columns))


def _fifth(value: str, bounds: list) -> Column:
    """1, plus one for each bound that the value exceeds."""
    score = F.lit(1)
    for bound in bounds:
        score = score + F.when(F.col(value).cast("double") > bound, 1).otherwise(0)
    return score.cast("int")


def customer_value_scores(orders: DataFrame) -> DataFrame:
    """Last order, number of orders and spend of each customer with delivered orders, each scored from 1 to 5.

    A score is 1 + floor(5 * b / n) with b of the n customers strictly below.  At least r customers lie below a value
    exactly when it exceeds the r-th smallest one, so four exact ranks per measure give all scores.
    """
    bought = orders.distinct().where("status = 'Delivered' and customer_id is not null and order_date is not null "
                                     "and total_amount is not null")
    totals = bought.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("spend")).withColumn("recency", F.unix_date("last_order"))
    count = totals.count()
    ranks = [-(-part * count // 5) - 1 for part in range(1, 5)]
    scores = [_fifth(value, exact_ranks(totals, value, ranks) if count else []).alias(name) for value, name in (
        ("recency", "recency_score"), ("orders", "frequency_score"), ("spend", "spend_score"))]
    return totals.select("customer_id", "last_order", "orders", "spend", *scores)
