"""Names matched by their words against every pair compared; all names are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kirana.operators.matching import compare_market_prices, name_words, similar_word_sets


def _sets(spark, names):
    return spark.createDataFrame([(name,) for name in names], "name string").select(name_words(F.col("name")).alias("words"))


def test_similar_sets_match_brute_force(spark):
    draw = random.Random(7)
    vocabulary = [f"w{number}" for number in range(30)] + ["the"] * 40  # one word in most names
    left, right = ([" ".join(draw.choices(vocabulary, k=draw.randint(1, 8))) for _ in range(150)] for _ in range(2))
    got = sorted((tuple(r.words), tuple(r.other_words)) for r in similar_word_sets(_sets(spark, left), _sets(spark, right)).collect())
    a, b = ({tuple(sorted(set(name.split()))) for name in names} for names in (left, right))
    assert got == sorted((x, y) for x in a for y in b if set(x) & set(y) and 2 * len(set(x) & set(y)) >= len(set(x) | set(y)))
    assert len(got) > 100


def test_market_prices_of_odd_names(spark):
    products = spark.createDataFrame(
        [(1, "Acme", "Steel  MUG", "9.00"), (1, "Acme", "mug steel", None), (2, None, "Lamp", None), (3, None, None, "5.00"),
         (4, "", " ", "5.00")], "product_id long, brand string, product_name string, unit_price string"
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    catalogue = spark.createDataFrame(
        [(1, 10, "mug Steel acme", "₹80"), (2, 10, "mug steel acme", "₹1"),  # the second row of a product does not count
         (3, 11, "Steel Mug", "₹40"), (4, 12, "steel kettle", "₹7"), (5, None, "LAMP", "₹3"), (6, None, "lamp", "₹1"),
         (7, 13, "lamp", "call us"), (8, 14, None, "₹2"), (9, 15, " ", "₹2")],
        "line_no long, product_id long, title string, final_price string")
    got = {r.product_id: (r.list_price and float(r.list_price), r.listings, r.lowest_price, r.mean_price)
           for r in compare_market_prices(products, catalogue).collect()}
    assert got == {1: (9.0, 2, 40.0, 60.0), 2: (None, 1, 3.0, 3.0)}
    assert compare_market_prices(products.limit(0), catalogue).count() == 0
