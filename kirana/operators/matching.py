"""Prices of similar products in two tables that share no key, matched by the words of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.prices import parse_price
from kirana.operators.cleaning import dedup_keep_first


def name_words(text: Column) -> Column:
    """The distinct lower-case words between Unicode white space, sorted; NULL for NULL."""
    words = F.split(F.lower(text), r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda word: word != "")))


def _rarest_first(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """The distinct ``words`` of ``sets`` with the same words as ``ordered``, the rarest in ``counts`` first."""
    each = sets.select("words").distinct().select("words", F.explode("words").alias("word"))
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "word")))
    return each.join(counts, "word", "left").groupBy("words").agg(ranked["word"].alias("ordered"))


def similar_word_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """(words, other_words): every distinct ``words`` of ``left`` and of ``right`` that share at least half of all their words.

    Sets of ``n`` and ``m`` words must share at least a third of ``n + m``, so their rarest common word
    is among the first ``n - (n + m) / 3 + 1`` of the one and ``m - (n + m) / 3 + 1`` of the other, rarest
    first.  Sets are joined on these words and both sizes, which leaves frequent words out where
    rarer ones decide, and a pair is kept at its rarest common word alone, which makes it unique.
    A set takes part in up to about ``0.4 n * n`` rows, so this is meant for names, not for long texts.
    """
    counts = right.select("words").distinct().select(F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("sets"))

    def keyed(sets: DataFrame, size: str, other_size: str) -> DataFrame:
        ordered = _rarest_first(sets, counts).withColumn(size, F.size("words"))
        sized = ordered.withColumn(other_size, F.explode(F.expr(f"sequence(int(ceil({size} / 2)), 2 * {size})")))
        leading = F.expr(f"slice(ordered, 1, {size} - int(ceil(({size} + {other_size}) / 3)) + 1)")
        return sized.withColumn("word", F.explode(leading))

    others = keyed(right, "m", "n").withColumnsRenamed({"words": "other_words", "ordered": "other_ordered"})
    shared = F.array_intersect("ordered", "other_ordered")
    return (keyed(left, "n", "m").join(others, ["word", "n", "m"])
            .where((shared[0] == F.col("word")) & (3 * F.size(shared) >= F.col("n") + F.col("m")))
            .select("words", "other_words"))


def compare_market_prices(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per shop product with similar catalogue listings: its own lowest price, and their number, lowest and mean price.

    A listing is the first row of a catalogue product, if its price is above 0.  Listings with the
    same words are summed up before the match, as are a product's rows.
    """
    listings = dedup_keep_first(catalogue.select("line_no", "product_id", "title", "final_price"), ["product_id"])
    market = (listings.select(name_words(F.col("title")).alias("words"), parse_price("final_price").alias("price"))
              .where("price > 0 and size(words) > 0").groupBy("words")
              .agg(F.count("*").alias("listings"), F.min("price").alias("lowest"), F.sum("price").alias("total")))
    named = products.select("product_id", name_words(F.concat_ws(" ", "brand", "product_name")).alias("words"))
    named = named.where(F.size("words") > 0).distinct()
    matches = (named.join(similar_word_sets(named, market), "words").select("product_id", "other_words").distinct()
               .join(market.withColumnRenamed("words", "other_words"), "other_words")
               .groupBy("product_id").agg(F.sum("listings").alias("listings"), F.min("lowest").alias("lowest_price"),
                                          (F.sum("total") / F.sum("listings")).alias("mean_price")))
    own = products.groupBy(F.col("product_id").alias("own_id")).agg(F.min("unit_price").alias("list_price"))
    return matches.join(own, F.col("product_id").eqNullSafe(F.col("own_id"))).select(
        "product_id", "list_price", "listings", "lowest_price", "mean_price")
