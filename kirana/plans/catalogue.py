"""Catalogue questions: profiling, imputation, de-duplication, price parsing, previews and files.

Each job takes ``(spark, source)`` where ``source`` holds ``catalogue_raw.parquet``.  Jobs that write
files take an output folder; without one they write into a fresh run folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.prices import parse_price
from kirana.functions import quantity as qty
from kirana.operators import cleaning, matching, profiling, reports
from kirana.operators.positions import exact_median
from kirana.operators.sketches import approx_median
from kirana.schemas import CATALOGUE
from kirana.session import new_run_dir
from kirana.sources.versions import new_version, publish
from kirana.sources.csv import PANDAS_MISSING_TOKENS, blank_tokens_to_null, infer_types, read_csv, write_csv
from kirana.sources.tables import load_table

def _catalogue(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "catalogue_raw")


def median_rating(spark: SparkSession, source: str) -> DataFrame:
    """Exact median of the present ratings (NULL and NaN ignored), as one row."""
    m = exact_median(_catalogue(spark, source), "rating")
    return spark.createDataFrame([(m,)], "median_rating double")


MEDIAN_RATING_SQL = """
SELECT CAST(median(rating) AS DOUBLE) AS median_rating FROM catalogue_raw WHERE rating IS NOT NULL AND NOT isnan(rating)
"""


def _filled_ratings(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.fill_median(_catalogue(spark, source), "rating")


def high_rated_count(spark: SparkSession, source: str, threshold: float = 4.0) -> DataFrame:
    """Rows rated at least ``threshold`` after missing ratings take the median, duplicates included."""
    return _filled_ratings(spark, source).agg(F.count_if(F.col("rating") >= threshold).alias("high_rated"))


_MEDIAN_CTE = """m AS (SELECT median(rating) AS med FROM catalogue_raw WHERE rating IS NOT NULL AND NOT isnan(rating))"""

HIGH_RATED_COUNT_SQL = f"""
WITH {_MEDIAN_CTE}
SELECT COUNT(*) FILTER (WHERE CASE WHEN rating IS NULL OR isnan(rating) THEN m.med ELSE rating END >= 4.0)
       AS high_rated
FROM catalogue_raw, m
"""


def fill_median(spark: SparkSession, source: str) -> DataFrame:
    """line_no and rating, missing ratings replaced by the median of all present ratings."""
    return _filled_ratings(spark, source).select("line_no", "rating")


FILL_MEDIAN_SQL = f"""
WITH {_MEDIAN_CTE}
SELECT line_no, CASE WHEN rating IS NULL OR isnan(rating) THEN m.med ELSE rating END AS rating
FROM catalogue_raw, m
"""


def fill_constants(spark: SparkSession, source: str) -> DataFrame:
    """The catalogue with missing count, seller and description replaced by fixed values."""
    return cleaning.fill_constants(_catalogue(spark, source))


FILL_CONSTANTS_SQL = """
SELECT line_no, product_id, title, category, rating, COALESCE(ratings_count, 0) AS ratings_count,
       COALESCE(seller_name, 'Unknown Seller') AS seller_name,
       COALESCE(product_description, 'No description available') AS product_description,
       initial_price, final_price, availability
FROM catalogue_raw
"""


def high_rated_products(spark: SparkSession, source: str, threshold: float = 4.0) -> DataFrame:
    """Filled catalogue rows rated at least ``threshold``, duplicates included."""
    return cleaning.high_rated(cleaning.fill_catalogue(_catalogue(spark, source)), threshold)


HIGH_RATED_PRODUCTS_SQL = f"""
WITH {_MEDIAN_CTE},
f AS (SELECT line_no, product_id, title, category,
             CASE WHEN rating IS NULL OR isnan(rating) THEN m.med ELSE rating END AS rating,
             COALESCE(ratings_count, 0) AS ratings_count,
             COALESCE(seller_name, 'Unknown Seller') AS seller_name,
             COALESCE(product_description, 'No description available') AS product_description,
             initial_price, final_price, availability
      FROM catalogue_raw, m)
SELECT * FROM f WHERE rating >= 4.0
"""


def catalogue_core_columns(spark: SparkSession, source: str) -> DataFrame:
    """The six core columns (and line_no) after filling missing ratings."""
    return _filled_ratings(spark, source).select("line_no", "product_id", "title", "rating",
                                                 "initial_price", "final_price", "category")


CATALOGUE_CORE_COLUMNS_SQL = f"""
WITH {_MEDIAN_CTE}
SELECT line_no, product_id, title, CASE WHEN rating IS NULL OR isnan(rating) THEN m.med ELSE rating END AS rating,
       initial_price, final_price, category
FROM catalogue_raw, m
"""


def catalogue_head(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order."""
    return profiling.head(_catalogue(spark, source), "line_no", n)


CATALOGUE_HEAD_SQL = "SELECT * FROM catalogue_raw ORDER BY line_no LIMIT 5"


def catalogue_tail(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """The last ``n`` rows, shown in file order."""
    return profiling.tail(_catalogue(spark, source), "line_no", n)


CATALOGUE_TAIL_SQL = "SELECT * FROM (SELECT * FROM catalogue_raw ORDER BY line_no DESC LIMIT 5) ORDER BY line_no"


def parse_prices(spark: SparkSession, source: str) -> DataFrame:
    """line_no, final_price as stored and the parsed numeric price (0.0 when unreadable)."""
    return _catalogue(spark, source).select("line_no", "final_price", parse_price("final_price").alias("price"))


_PRICE_EXPR = r"""COALESCE(CASE WHEN regexp_matches(
    regexp_replace(regexp_replace(final_price, '[₹,"]', '', 'g'), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'),
    '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  THEN CAST(regexp_replace(regexp_replace(final_price, '[₹,"]', '', 'g'), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)
  ELSE 0.0 END, 0.0)"""

PARSE_PRICES_SQL = f"SELECT line_no, final_price, {_PRICE_EXPR} AS price FROM catalogue_raw"


def zero_price_count(spark: SparkSession, source: str) -> DataFrame:
    """Rows whose parsed price is zero."""
    return _catalogue(spark, source).agg(F.count_if(parse_price("final_price") == 0).alias("zero_prices"))


ZERO_PRICE_COUNT_SQL = f"SELECT COUNT(*) FILTER (WHERE {_PRICE_EXPR} = 0) AS zero_prices FROM catalogue_raw"


def synthetic_quantity(spark: SparkSession, source: str) -> DataFrame:
    """line_no, product_id and a repeatable quantity from 1 to 5 that depends only on product_id."""
    return _catalogue(spark, source).select("line_no", "product_id",
                                            qty.synthetic_quantity("product_id").alias("quantity"))


def catalogue_line_total(spark: SparkSession, source: str) -> DataFrame:
    """line_no, parsed price, demonstration quantity and their product."""
    df = cleaning.with_total(cleaning.with_quantity(cleaning.with_price(_catalogue(spark, source))))
    return df.select("line_no", "price", "quantity", "total_amount")


def flag_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """line_no, product_id and whether an earlier row has the same product (NULLs equal)."""
    return cleaning.flag_duplicates(_catalogue(spark, source).select("line_no", "product_id"), ["product_id"])


FLAG_DUPLICATES_SQL = """
SELECT line_no, product_id,
       line_no > MIN(line_no) OVER (PARTITION BY product_id) AS is_duplicate
FROM catalogue_raw
"""


def dedup_keep_first(spark: SparkSession, source: str) -> DataFrame:
    """The first row of each product in file order (NULL ids as one product)."""
    return cleaning.dedup_keep_first(_catalogue(spark, source), ["product_id"])


DEDUP_KEEP_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY line_no) AS rn FROM catalogue_raw)
WHERE rn = 1
"""


def renumber_catalogue(spark: SparkSession, source: str) -> DataFrame:
    """Survivors of de-duplication numbered 0, 1, 2, ... in file order."""
    survivors = cleaning.first_positions(_catalogue(spark, source), ["product_id"]).select(
        F.col("_first").alias("line_no"))
    return cleaning.renumber(survivors, "line_no").select("row_index", "line_no")


RENUMBER_CATALOGUE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS BIGINT) AS row_index, line_no
FROM (SELECT MIN(line_no) AS line_no FROM catalogue_raw GROUP BY product_id)
"""


def duplicate_count(spark: SparkSession, source: str, table: str = "catalogue_raw",
                    keys: list[str] | None = None) -> DataFrame:
    """Rows that repeat an earlier row's key (NULL keys equal)."""
    return profiling.duplicate_count(load_table(spark, source, table), keys or ["product_id"])


DUPLICATE_COUNT_SQL = """
SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_id FROM catalogue_raw)) AS duplicates
FROM catalogue_raw
"""


def table_shape(spark: SparkSession, source: str, table: str = "catalogue_raw") -> DataFrame:
    """Row and column count of one table."""
    return profiling.shape(load_table(spark, source, table), table)


TABLE_SHAPE_SQL = "SELECT 'catalogue_raw' AS table_name, COUNT(*) AS row_count, 11 AS column_count FROM catalogue_raw"


def column_profile(spark: SparkSession, source: str, table: str = "catalogue_raw") -> DataFrame:
    """Position, name, type and present-value count of each column of one table."""
    return profiling.column_profile(load_table(spark, source, table))


def null_counts(spark: SparkSession, source: str, table: str = "catalogue_raw",
                cols: list[str] | None = None) -> DataFrame:
    """Missing values per column of one table (NaN counts as missing in double columns)."""
    return profiling.null_counts(load_table(spark, source, table), cols)


NULL_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'line_no' AS column_name, COUNT(*) FILTER (WHERE line_no IS NULL) AS missing FROM catalogue_raw
  UNION ALL SELECT 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM catalogue_raw
  UNION ALL SELECT 'title', COUNT(*) FILTER (WHERE title IS NULL) FROM catalogue_raw
  UNION ALL SELECT 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM catalogue_raw
  UNION ALL SELECT 'rating', COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM catalogue_raw
  UNION ALL SELECT 'ratings_count', COUNT(*) FILTER (WHERE ratings_count IS NULL) FROM catalogue_raw
  UNION ALL SELECT 'seller_name', COUNT(*) FILTER (WHERE seller_name IS NULL) FROM catalogue_raw
  UNION ALL SELECT 'product_description', COUNT(*) FILTER (WHERE product_description IS NULL) FROM catalogue_raw
  UNION ALL SELECT 'initial_price', COUNT(*) FILTER (WHERE initial_price IS NULL) FROM catalogue_raw
  UNION ALL SELECT 'final_price', COUNT(*) FILTER (WHERE final_price IS NULL) FROM catalogue_raw
  UNION ALL SELECT 'availability', COUNT(*) FILTER (WHERE availability IS NULL) FROM catalogue_raw)
"""


def catalogue_quality_report(spark: SparkSession, source: str, threshold: float = 4.0) -> DataFrame:
    """One-row quality summary: size, missing ratings, median, high-rated, duplicates, zero prices.

    Two passes over the table: the exact median first, then every count in one aggregate.
    """
    df = _catalogue(spark, source)
    med = exact_median(df, "rating")
    r = F.col("rating")
    missing = r.isNull() | F.isnan(r)
    filled = F.when(missing, F.lit(med).cast("double")).otherwise(r)
    per_key = (df.groupBy("product_id")
               .agg(F.count("*").alias("n"), F.count_if(missing).alias("miss"),
                    F.count_if(filled >= threshold).alias("high"),
                    F.count_if(parse_price("final_price") == 0).alias("zero")))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("miss").cast("bigint").alias("missing_rating"),
        F.lit(med).cast("double").alias("median_rating"),
        F.sum("high").cast("bigint").alias("high_rated"),
        (F.sum("n") - F.count("*")).cast("bigint").alias("duplicate_rows"),
        F.sum("zero").cast("bigint").alias("zero_prices"),
        F.count("*").cast("bigint").alias("rows_after_dedup"))


CATALOGUE_QUALITY_REPORT_SQL = f"""
WITH {_MEDIAN_CTE}
SELECT COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS missing_rating,
       CAST(ANY_VALUE(m.med) AS DOUBLE) AS median_rating,
       COUNT(*) FILTER (WHERE CASE WHEN rating IS NULL OR isnan(rating) THEN m.med ELSE rating END >= 4.0) AS high_rated,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_id FROM catalogue_raw)) AS duplicate_rows,
       COUNT(*) FILTER (WHERE {_PRICE_EXPR} = 0) AS zero_prices,
       (SELECT COUNT(*) FROM (SELECT DISTINCT product_id FROM catalogue_raw)) AS rows_after_dedup
FROM catalogue_raw, m
"""


def approx_median_rating(spark: SparkSession, source: str, rank_error: float = 0.01) -> DataFrame:
    """A present rating whose rank is within ``rank_error * n`` of the middle."""
    return approx_median(_catalogue(spark, source), "rating", rank_error, alias="approx_median_rating")


def _published_csv(spark: SparkSession, source: str, root: str) -> str:
    version = new_version(root)
    write_csv(_catalogue(spark, source), f"{version}/catalogue_csv")
    publish(spark, version)
    return f"{version}/catalogue_csv"


def catalogue_csv_roundtrip(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as a headed CSV file set and read it back with the declared schema.

    Text survives exactly; as for a notebook-style reader, empty text and the missing-value tokens
    read back as NULL.
    """
    path = _published_csv(spark, source, out_dir or new_run_dir(spark, "catalogue_csv"))
    return blank_tokens_to_null(read_csv(spark, path, schema=CATALOGUE))


def csv_read_inferred(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as CSV, then read it with no schema: tokens become NULL, types are inferred."""
    path = _published_csv(spark, source, out_dir or new_run_dir(spark, "catalogue_csv_inferred"))
    return infer_types(blank_tokens_to_null(read_csv(spark, path), PANDAS_MISSING_TOKENS))


def _token_null(col: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"))
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END AS {col}"


CATALOGUE_CSV_ROUNDTRIP_SQL = f"""
SELECT line_no, product_id, {_token_null('title')}, {_token_null('category')}, rating, ratings_count,
       {_token_null('seller_name')}, {_token_null('product_description')}, {_token_null('initial_price')},
       {_token_null('final_price')}, {_token_null('availability')}
FROM catalogue_raw
"""

COLUMN_PROFILE_SQL = """
SELECT * FROM (
  SELECT 0 AS position, 'line_no' AS column_name, 'bigint' AS data_type, COUNT(line_no) AS non_null FROM catalogue_raw
  UNION ALL SELECT 1, 'product_id', 'bigint', COUNT(product_id) FROM catalogue_raw
  UNION ALL SELECT 2, 'title', 'string', COUNT(title) FROM catalogue_raw
  UNION ALL SELECT 3, 'category', 'string', COUNT(category) FROM catalogue_raw
  UNION ALL SELECT 4, 'rating', 'double', COUNT(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) FROM catalogue_raw
  UNION ALL SELECT 5, 'ratings_count', 'bigint', COUNT(ratings_count) FROM catalogue_raw
  UNION ALL SELECT 6, 'seller_name', 'string', COUNT(seller_name) FROM catalogue_raw
  UNION ALL SELECT 7, 'product_description', 'string', COUNT(product_description) FROM catalogue_raw
  UNION ALL SELECT 8, 'initial_price', 'string', COUNT(initial_price) FROM catalogue_raw
  UNION ALL SELECT 9, 'final_price', 'string', COUNT(final_price) FROM catalogue_raw
  UNION ALL SELECT 10, 'availability', 'string', COUNT(availability) FROM catalogue_raw)
"""


def seller_report(spark: SparkSession, source: str) -> DataFrame:
    """Products, ratings and mean discount per seller."""
    return reports.seller_report(load_table(spark, source, "catalogue_raw"))


SELLER_REPORT_SQL = f"""
WITH f AS (SELECT * FROM catalogue_raw QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY line_no) = 1),
     i AS (SELECT line_no, {_PRICE_EXPR.replace("final_price", "initial_price")} AS initial FROM catalogue_raw),
     p AS ({PARSE_PRICES_SQL})
SELECT COALESCE(seller_name, 'Unknown Seller') AS seller_name, COUNT(*) AS products,
       CAST(SUM(COALESCE(ratings_count, 0)) AS BIGINT) AS ratings_count,
       AVG(CASE WHEN NOT isnan(rating) THEN rating END) AS mean_rating,
       AVG(CASE WHEN initial > 0 AND price > 0 THEN 100 * (initial - price) / initial END) AS mean_discount_pct
FROM f JOIN i USING (line_no) JOIN p USING (line_no) GROUP BY 1
"""


def compare_market_prices(spark: SparkSession, source: str) -> DataFrame:
    """The shop's prices beside those of catalogue listings with similar names."""
    return matching.compare_market_prices(load_table(spark, source, "shop_products"), _catalogue(spark, source))


# Unicode white space, as the pattern of the SQL dialect does not cover it by a class.
_SQL_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _sql_words(text: str) -> str:
    return f"list_distinct(list_filter(regexp_split_to_array(lower({text}), '{_SQL_SPACE}'), lambda w: w <> ''))"


COMPARE_MARKET_PRICES_SQL = f"""
WITH f AS (SELECT line_no, title FROM catalogue_raw QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY line_no) = 1),
     p AS ({PARSE_PRICES_SQL}),
     l AS (SELECT line_no, price, {_sql_words("title")} AS words FROM f JOIN p USING (line_no) WHERE price > 0 AND title IS NOT NULL),
     s AS (SELECT DISTINCT product_id, {_sql_words("concat_ws(' ', brand, product_name)")} AS words FROM shop_products),
     m AS (SELECT DISTINCT s.product_id, l.line_no, l.price FROM s JOIN l
           ON len(list_intersect(s.words, l.words)) > 0
           AND 2 * len(list_intersect(s.words, l.words)) >= len(list_distinct(list_concat(s.words, l.words)))),
     o AS (SELECT product_id, MIN(unit_price) AS list_price FROM shop_products GROUP BY 1)
SELECT m.product_id, o.list_price, COUNT(*) AS listings, MIN(price) AS lowest_price, AVG(price) AS mean_price
FROM m JOIN o ON m.product_id IS NOT DISTINCT FROM o.product_id GROUP BY 1, 2
"""
