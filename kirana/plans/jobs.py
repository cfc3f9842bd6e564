"""End-to-end jobs: catalogue cleaning, loading the order database, applying a batch of orders.

Each job runs from one entry point given an input folder and an output folder, reads its inputs
with declared schemas, and writes every product into the output folder, never over its input.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.missing import is_missing
from kirana.functions.prices import parse_price
from kirana.operators import changes as chg
from kirana.operators import cleaning
from kirana.operators.integrity import failed_rules, flag_membership
from kirana.operators.positions import exact_median
from kirana.schemas import CATALOGUE, ORDER_TABLES, TableSpec
from kirana.session import new_run_dir
from kirana.sources.csv import read_csv, write_csv
from kirana.sources.tables import load_table, read_version, read_written, table_path, write_table
from kirana.sources.versions import appended_folders, current_version, new_version, publish, write_appended_folders

# Rows of one CSV file of the cleaned catalogue: values may span lines, so one task reads a whole file.
ROWS_PER_CSV_FILE = 250_000

CLEANED_CATALOGUE = T.StructType(CATALOGUE.fields + [
    T.StructField("price", T.DoubleType()), T.StructField("quantity", T.LongType()),
    T.StructField("total_amount", T.DoubleType())])


@dataclass
class CleaningReport:
    """What the cleaning job measured on the way."""
    median_rating: float | None
    nulls_before: dict[str, int]
    nulls_after: dict[str, int]
    high_rated: int
    duplicates: int
    zero_prices: int


def clean_catalogue_job(spark: SparkSession, input_path: str, output_dir: str,
                        threshold: float = 4.0, rows_per_file: int = ROWS_PER_CSV_FILE) -> tuple[DataFrame, CleaningReport]:
    """Clean the catalogue at ``input_path`` and publish it as headed CSV files in file order.

    Passes over the input: the exact median (two small aggregates), one aggregate for every report
    figure, and the cleaning itself.  The report aggregate groups by product first, so the duplicate
    count and the zero-price count of the surviving rows come out of the same pass.
    """
    raw = spark.read.schema(CATALOGUE).parquet(input_path)
    median = exact_median(raw, "rating")
    fields = CATALOGUE.fields
    after_missing = [_missing(_filled_expr(f, median), f.dataType).alias(f"_after_{i}") for i, f in enumerate(fields)]
    staged = raw.select(*[F.col(f.name) for f in fields], *after_missing,
                        (_filled_expr(CATALOGUE["rating"], median) >= threshold).alias("_high"),
                        (parse_price("final_price") == 0).alias("_zero"))
    per_key = staged.groupBy("product_id").agg(
        F.count("*").alias("_n"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"b{i}") for i, f in enumerate(fields)],
        *[F.count_if(F.col(f"_after_{i}")).alias(f"a{i}") for i, _ in enumerate(fields)],
        F.count_if(F.coalesce(F.col("_high"), F.lit(False))).alias("_high"),
        F.min(F.struct("line_no", "_zero")).alias("_first"))
    totals = per_key.agg(
        F.sum("_n").alias("rows"), F.count("*").alias("keys"),
        *[F.sum(f"b{i}").alias(f"b{i}") for i, _ in enumerate(fields)],
        *[F.sum(f"a{i}").alias(f"a{i}") for i, _ in enumerate(fields)],
        F.sum("_high").alias("high"), F.count_if(F.col("_first._zero")).alias("zero")).first()
    report = CleaningReport(
        median_rating=median,
        nulls_before={f.name: int(totals[f"b{i}"] or 0) for i, f in enumerate(fields)},
        nulls_after={f.name: int(totals[f"a{i}"] or 0) for i, f in enumerate(fields)},
        high_rated=int(totals["high"] or 0),
        duplicates=int((totals["rows"] or 0) - (totals["keys"] or 0)),
        zero_prices=int(totals["zero"] or 0))
    files = max(1, -(-totals["keys"] // rows_per_file))
    cleaned = (cleaning.clean_catalogue(raw, median).select(*CLEANED_CATALOGUE.names)
               .repartitionByRange(files, "line_no").sortWithinPartitions("line_no"))
    version = new_version(output_dir)
    write_csv(cleaned, f"{version}/cleaned_catalogue")
    _write_report(spark, report, f"{version}/cleaning_report")
    publish(spark, version)
    return read_csv(spark, f"{version}/cleaned_catalogue", schema=CLEANED_CATALOGUE), report


def _missing(c: Column, dtype: T.DataType) -> Column:
    return (c.isNull() | F.isnan(c)) if isinstance(dtype, T.DoubleType) else c.isNull()


def _filled_expr(field: T.StructField, median: float | None) -> Column:
    c = F.col(field.name)
    if field.name == "rating":
        return F.when(c.isNull() | F.isnan(c), F.lit(median).cast("double")).otherwise(c)
    if field.name in cleaning.CONSTANT_FILLS:
        return F.coalesce(c, F.lit(cleaning.CONSTANT_FILLS[field.name]).cast(field.dataType))
    return c


def _write_report(spark: SparkSession, report: CleaningReport, path: str) -> None:
    rows = ([("median_rating", None, report.median_rating)]
            + [("nulls_before", c, float(n)) for c, n in report.nulls_before.items()]
            + [("nulls_after", c, float(n)) for c, n in report.nulls_after.items()]
            + [("high_rated", None, float(report.high_rated)), ("duplicates", None, float(report.duplicates)),
               ("zero_prices", None, float(report.zero_prices))])
    spark.createDataFrame(rows, "metric string, column_name string, value double").coalesce(1).write.parquet(path)


def clean_catalogue(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned catalogue rows as written: filled, first row per product, priced, with totals."""
    out = out_dir or new_run_dir(spark, "clean_catalogue")
    cleaned, _ = clean_catalogue_job(spark, table_path(source, "catalogue_raw"), out)
    return cleaned


# --- loading the order database -----------------------------------------------------------------

# Tables in dependency order; tables in one group do not reference each other and load together.
LOAD_ORDER = (("shop_customers", "shop_products"), ("shop_orders",), ("order_items",))

QUARANTINE = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_id", T.LongType()),
                           T.StructField("failed_rules", T.ArrayType(T.StringType()))])


def _any(conditions: list[Column]) -> Column:
    """True when any condition is true; a NULL condition counts as false."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def _local_checks(spec: TableSpec) -> dict[str, Column]:
    checks = {"not_null": ~_any([F.col(c).isNull() for c in spec.required])}
    if spec.lengths:
        checks["too_long"] = ~_any([F.char_length(c) > n for c, n in spec.lengths.items()])
    rules = spec.rules()
    if rules:
        checks["check"] = ~_any([~r for r in rules.values()])
    return checks


def judge_table(rows: DataFrame, spec: TableSpec, accepted_parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of one table with the sorted list of rules each breaks."""
    key = spec.key
    dup_keys = (rows.groupBy(key).agg(F.count("*").alias("_n")).where((F.col("_n") > 1) & F.col(key).isNotNull())
                .select(key))
    flagged = flag_membership(rows, key, dup_keys, "_dup_key")
    checks = _local_checks(spec)
    checks["primary_key"] = ~F.col("_dup_key")
    drop = ["_dup_key"]
    if spec.name == "shop_customers":
        dup_email = (rows.where(F.col("email").isNotNull()).groupBy("email").agg(F.count("*").alias("_n"))
                     .where(F.col("_n") > 1).select("email"))
        flagged = flag_membership(flagged, "email", dup_email, "_dup_email")
        checks["unique_email"] = ~F.col("_dup_email")
        drop.append("_dup_email")
    fk = []
    for column, (parent, parent_col) in spec.references.items():
        flag = f"_has_{column}"
        flagged = flag_membership(flagged, column, accepted_parents[parent].select(parent_col), flag)
        fk.append(F.col(column).isNull() | F.col(flag))
        drop.append(flag)
    if fk:
        checks["foreign_key"] = reduce(lambda a, b: a & b, fk)
    return flagged.withColumn("_failed", failed_rules(checks)).drop(*drop)


def load_order_tables_job(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Load the four exports, quarantine failing rows, write accepted rows as typed tables.

    Parents are judged before children, and a child's references are checked against the
    *accepted* parent rows only.  Accepted tables are written first and read back, so each child
    is judged against what was actually written.
    """
    accepted: dict[str, DataFrame] = {}

    def load_one(name: str) -> None:
        spec = ORDER_TABLES[name]
        rows = load_table(spark, source, name).distinct()
        # Judged once and kept (spilling to disk as needed) for its two writes; a lost block is
        # recomputed from the lineage.
        judged = judge_table(rows, spec, accepted).persist(StorageLevel.MEMORY_AND_DISK)
        write_table(judged.where(F.size("_failed") == 0).select(*spec.columns), f"{output_dir}/tables/{name}")
        write_table(judged.where(F.size("_failed") > 0)
                    .select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"),
                            F.col("_failed").alias("failed_rules")),
                    f"{output_dir}/quarantine/table={name}")
        judged.unpersist()

    for group in LOAD_ORDER:
        # Independent tables are judged concurrently: Spark runs jobs submitted from several
        # threads side by side on the cluster.
        with ThreadPoolExecutor(max_workers=len(group)) as pool:
            list(pool.map(load_one, group))
        for name in group:
            accepted[name] = read_written(spark, f"{output_dir}/tables/{name}", ORDER_TABLES[name].schema)
    return read_written(spark, f"{output_dir}/quarantine", QUARANTINE).select(*QUARANTINE.names)


def load_order_tables(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Failing distinct rows of the four exports with their failed rules (accepted rows are written)."""
    return load_order_tables_job(spark, source, out_dir or new_run_dir(spark, "load_order_tables"))


# --- one batch of incoming orders ---------------------------------------------------------------

def current_order_tables(spark: SparkSession, source: str, output_dir: str) -> dict[str, DataFrame]:
    """The order tables of ``source`` with every batch that :func:`place_orders_job` applied into ``output_dir``."""
    tables = {n: load_table(spark, source, n) for n in ORDER_TABLES}
    applied = current_version(spark, output_dir)
    if applied:
        tables["shop_products"] = read_written(spark, f"{applied}/tables/shop_products", tables["shop_products"].schema)
        for name in ("shop_orders", "order_items"):
            tables[name] = read_version(spark, tables[name].schema, table_path(source, name), *appended_folders(
                spark, output_dir, name))
    return tables


def place_orders_job(spark: SparkSession, source: str, batch_id: int, output_dir: str) -> DataFrame:
    """Apply batch ``batch_id`` all or nothing; returns the violations (empty when applied).

    Only when the batch breaks no rule are its orders and lines written, as folders appended to the
    stored orders and lines tables (which are never copied), together with the product table with
    reduced stock.  The three are published as one version; a refused batch publishes nothing.
    The batch is judged against the tables as the last batch applied into ``output_dir`` left them.
    """
    t = current_order_tables(spark, source, output_dir)
    batch_orders = load_table(spark, source, "incoming_orders").where(F.col("batch_id") == batch_id)
    batch_items = load_table(spark, source, "incoming_items").where(F.col("batch_id") == batch_id)
    violations = chg.batch_violations(batch_orders, batch_items, t["shop_customers"], t["shop_orders"],
                                      t["order_items"], t["shop_products"])
    version = new_version(output_dir)
    write_table(violations, f"{version}/violations")
    found = read_written(spark, f"{version}/violations",
                         T.StructType([T.StructField("entity", T.StringType()), T.StructField("id", T.LongType()),
                                       T.StructField("rule", T.StringType())]))
    if found.limit(1).count() == 0:
        new_orders, new_items = chg.batch_additions(batch_orders, batch_items)
        write_table(new_orders, f"{version}/appended/shop_orders")
        write_table(new_items, f"{version}/appended/order_items")
        write_table(chg.reduce_stock(t["shop_products"], batch_items.distinct()), f"{version}/tables/shop_products")
        write_appended_folders(spark, version, ["shop_orders", "order_items"])
        publish(spark, version)
    return found


def first_batch(spark: SparkSession, source: str) -> int | None:
    """The smallest batch id of the incoming orders, or None when there are none."""
    return load_table(spark, source, "incoming_orders").agg(F.min("batch_id")).first()[0]


def place_orders(spark: SparkSession, source: str, batch_id: int | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Violations of one incoming batch (by default the first); the batch is applied when there are none."""
    b = first_batch(spark, source) if batch_id is None else batch_id
    return place_orders_job(spark, source, b, out_dir or new_run_dir(spark, "place_orders"))


LOAD_ORDER_TABLES_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_customers),
     p AS (SELECT DISTINCT * FROM shop_products),
     o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     cj AS (SELECT customer_id AS row_id, list_sort(list_filter([
         CASE WHEN customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR city IS NULL
                   OR state IS NULL OR join_date IS NULL THEN 'not_null' END,
         CASE WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100 OR length(city) > 50
                   OR length(state) > 50 THEN 'too_long' END,
         CASE WHEN customer_id IN (SELECT customer_id FROM c GROUP BY customer_id HAVING COUNT(*) > 1) THEN 'primary_key' END,
         CASE WHEN email IN (SELECT email FROM c WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1) THEN 'unique_email' END
         ], lambda x: x IS NOT NULL)) AS f FROM c),
     pj AS (SELECT product_id AS row_id, list_sort(list_filter([
         CASE WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL OR brand IS NULL OR unit_price IS NULL
                   OR stock_qty IS NULL THEN 'not_null' END,
         CASE WHEN length(product_name) > 100 OR length(category) > 50 OR length(brand) > 50 THEN 'too_long' END,
         CASE WHEN product_id IN (SELECT product_id FROM p GROUP BY product_id HAVING COUNT(*) > 1) THEN 'primary_key' END,
         CASE WHEN unit_price <= 0 OR stock_qty < 0 THEN 'check' END
         ], lambda x: x IS NOT NULL)) AS f FROM p),
     oj AS (SELECT order_id AS row_id, list_sort(list_filter([
         CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL
                   OR total_amount IS NULL THEN 'not_null' END,
         CASE WHEN length(status) > 20 THEN 'too_long' END,
         CASE WHEN order_id IN (SELECT order_id FROM o GROUP BY order_id HAVING COUNT(*) > 1) THEN 'primary_key' END,
         CASE WHEN total_amount < 0 OR status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') THEN 'check' END,
         CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT row_id FROM cj WHERE len(f) = 0) THEN 'foreign_key' END
         ], lambda x: x IS NOT NULL)) AS f FROM o),
     ij AS (SELECT item_id AS row_id, list_sort(list_filter([
         CASE WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
                   OR unit_price IS NULL THEN 'not_null' END,
         CASE WHEN item_id IN (SELECT item_id FROM i GROUP BY item_id HAVING COUNT(*) > 1) THEN 'primary_key' END,
         CASE WHEN quantity <= 0 OR unit_price <= 0 OR discount_pct < 0 OR discount_pct > 100 THEN 'check' END,
         CASE WHEN (order_id IS NOT NULL AND order_id NOT IN (SELECT row_id FROM oj WHERE len(f) = 0))
                OR (product_id IS NOT NULL AND product_id NOT IN (SELECT row_id FROM pj WHERE len(f) = 0))
              THEN 'foreign_key' END
         ], lambda x: x IS NOT NULL)) AS f FROM i)
SELECT 'shop_customers' AS table_name, row_id, f AS failed_rules FROM cj WHERE len(f) > 0
UNION ALL SELECT 'shop_products', row_id, f FROM pj WHERE len(f) > 0
UNION ALL SELECT 'shop_orders', row_id, f FROM oj WHERE len(f) > 0
UNION ALL SELECT 'order_items', row_id, f FROM ij WHERE len(f) > 0
"""

PLACE_ORDERS_SQL = """
WITH b AS (SELECT MIN(batch_id) AS b FROM incoming_orders),
     bo AS (SELECT DISTINCT * REPLACE (COALESCE(status, 'Pending') AS status) FROM incoming_orders
            WHERE batch_id = (SELECT b FROM b)),
     bi AS (SELECT DISTINCT * FROM incoming_items WHERE batch_id = (SELECT b FROM b))
SELECT 'order' AS entity, order_id AS id, 'unknown_customer' AS rule FROM bo
  WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION SELECT 'order', order_id, 'order_exists' FROM bo WHERE order_id IN (SELECT order_id FROM shop_orders)
UNION SELECT 'order', order_id, 'bad_status' FROM bo WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
UNION SELECT 'order', order_id, 'negative_total' FROM bo WHERE total_amount < 0
UNION SELECT 'item', item_id, 'item_exists' FROM bi WHERE item_id IN (SELECT item_id FROM order_items)
UNION SELECT 'item', item_id, 'unknown_order' FROM bi
  WHERE order_id NOT IN (SELECT order_id FROM bo) AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION SELECT 'item', item_id, 'unknown_product' FROM bi
  WHERE product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
UNION SELECT 'item', item_id, 'bad_quantity' FROM bi WHERE quantity <= 0
UNION SELECT 'item', item_id, 'bad_price' FROM bi WHERE unit_price <= 0
UNION SELECT 'item', item_id, 'bad_discount' FROM bi WHERE discount_pct < 0 OR discount_pct > 100
UNION SELECT 'product', d.product_id, 'short_stock'
  FROM (SELECT product_id, SUM(quantity) AS q FROM bi GROUP BY product_id) d
  LEFT JOIN (SELECT product_id, MIN(stock_qty) AS s FROM shop_products GROUP BY product_id) s ON d.product_id = s.product_id
  WHERE COALESCE(s.s, 0) - d.q < 0
"""
