"""Catalogue cleaning: imputation, de-duplication in file order, price parsing, derived columns.

File order is an explicit column (``line_no``); "first" always means the smallest position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.prices import parse_price
from kirana.functions.quantity import synthetic_quantity
from kirana.operators.positions import exact_median, global_index

# Fixed replacements for missing catalogue fields.
CONSTANT_FILLS = {
    "ratings_count": 0,
    "seller_name": "Unknown Seller",
    "product_description": "No description available",
}


def _missing_double(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def fill_constants(df: DataFrame, values: dict[str, object] | None = None) -> DataFrame:
    """Replace NULLs of the given columns by constants; empty text is a value and stays."""
    values = CONSTANT_FILLS if values is None else values
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def fill_with(df: DataFrame, col: str, value: float | None) -> DataFrame:
    """Replace missing (NULL or NaN) values of a double column by ``value``."""
    c = F.col(col)
    return df.withColumn(col, F.when(_missing_double(c), F.lit(value).cast("double")).otherwise(c))


def fill_median(df: DataFrame, col: str = "rating") -> DataFrame:
    """Replace missing values of ``col`` by the exact median of its present values (all rows count)."""
    return fill_with(df, col, exact_median(df, col))


def fill_catalogue(df: DataFrame, median: float | None = None) -> DataFrame:
    """All catalogue fills: median rating, then the constant fills."""
    m = exact_median(df, "rating") if median is None else median
    return fill_constants(fill_with(df, "rating", m))


def high_rated(df: DataFrame, threshold: float = 4.0, col: str = "rating") -> DataFrame:
    """Rows rated at least ``threshold`` (a NULL rating never matches)."""
    return df.where(F.col(col) >= threshold)


def first_positions(df: DataFrame, keys: list[str], order_by: str = "line_no") -> DataFrame:
    """Per key (NULLs as one key), the smallest position: a hash aggregate, combined map-side."""
    return df.groupBy(*keys).agg(F.min(order_by).alias("_first"))


def flag_duplicates(df: DataFrame, keys: list[str], order_by: str = "line_no") -> DataFrame:
    """Add ``is_duplicate``: true when an earlier row (smaller position) has the same key.

    The first position per key comes from a combined aggregate and is joined back; a key holding a
    large share of rows meets a single row on the other side, and adaptive execution splits its
    partition, instead of a window sorting the whole group in one task.
    """
    firsts = first_positions(df, keys, order_by).withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same_key = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return (df.join(firsts, same_key, "inner")
            .withColumn("is_duplicate", F.col(order_by) > F.col("_first"))
            .drop(*(f"_key_{k}" for k in keys), "_first"))


def dedup_keep_first(df: DataFrame, keys: list[str], order_by: str = "line_no") -> DataFrame:
    """Keep the row with the smallest position per key (NULLs as one key).

    One aggregate keeps ``min(struct(position, row))`` per key.  Partial aggregation keeps a single
    row per key in each task before the shuffle, so a repeated product costs one row per task, not
    one per copy, and the result does not depend on partitioning.
    """
    others = [c for c in df.columns if c != order_by]
    firsts = df.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(
        F.min(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_row"))
    return firsts.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])


def renumber(df: DataFrame, order_by: str = "line_no", index_col: str = "row_index") -> DataFrame:
    """Consecutive 0-based numbers in ``order_by`` order, computed bucket by bucket in parallel."""
    return global_index(df, order_by, index_col)


def with_price(df: DataFrame, source: str = "final_price", target: str = "price") -> DataFrame:
    """Add the numeric price parsed from the currency text in ``source``."""
    return df.withColumn(target, parse_price(source))


def with_quantity(df: DataFrame, keys: list[str] | None = None, seed: int = 42) -> DataFrame:
    """Add the repeatable demonstration quantity, a function of the key columns."""
    return df.withColumn("quantity", synthetic_quantity(*(keys or ["product_id"]), seed=seed))


def with_total(df: DataFrame) -> DataFrame:
    """Add ``total_amount = price * quantity`` in double precision."""
    return df.withColumn("total_amount", F.col("price") * F.col("quantity").cast("double"))


def clean_catalogue(df: DataFrame, median: float | None = None, order_by: str = "line_no") -> DataFrame:
    """Fill, de-duplicate by product in file order, parse prices, add quantity and total.

    The median is taken over every row before de-duplication, so repeated products weigh in.
    """
    filled = fill_catalogue(df, median)
    kept = dedup_keep_first(filled, ["product_id"], order_by)
    return with_total(with_quantity(with_price(kept)))
