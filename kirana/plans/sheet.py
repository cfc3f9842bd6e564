"""Jobs over the raw sales sheet: import with typed dates under a spaced view name, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import reports, sheet_tables, typed
from kirana.operators.components import stored
from kirana.schemas import CATALOGUE, SALES_SHEET
from kirana.session import new_run_dir
from kirana.sources.sheet import describe_view, import_sheet
from kirana.sources.tables import load_table, table_path, write_table
from kirana.sources.versions import new_version, publish

# The raw sheet is exposed to SQL under a name with spaces, which SQL must quote with backticks.
SALES_SHEET_VIEW = "raw sales sheet"


def import_sales_sheet_job(spark: SparkSession, source: str,
                           view_name: str = SALES_SHEET_VIEW) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Import the sheet as a view under a spaced name; returns the view and its (column, type) list."""
    import_sheet(load_table(spark, source, "sales_sheet", SALES_SHEET), view_name)
    described = [(r["col_name"], r["data_type"]) for r in describe_view(spark, view_name).collect()]
    return spark.table(f"`{view_name}`"), described


def import_sales_sheet(spark: SparkSession, source: str, view_name: str = SALES_SHEET_VIEW) -> DataFrame:
    """The sales sheet with its order date typed, registered as a view under a spaced name."""
    return import_sales_sheet_job(spark, source, view_name)[0]


def sheet_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """The customer name column of the raw sheet, selected by its name in the input."""
    return load_table(spark, source, "sales_sheet").select(F.col("`customer_name`"))


SHEET_CUSTOMER_NAMES_SQL = "SELECT customer_name FROM sales_sheet"


def sheet_sales_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Rows, quantity, sales and profit of the raw sheet per state and category."""
    return reports.sheet_sales_by_state(load_table(spark, source, "sales_sheet"))


SHEET_SALES_BY_STATE_SQL = """
SELECT state, category, COUNT(*) AS row_count, CAST(SUM(quantity) AS BIGINT) AS quantity,
       SUM(sales) AS sales, SUM(profit) AS profit
FROM sales_sheet GROUP BY state, category
"""


IMPORT_SALES_SHEET_SQL = """
SELECT * REPLACE (CAST(CASE
    WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(order_date, '%m/%d/%Y')
    WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(order_date, '%Y-%m-%d')
    WHEN regexp_matches(order_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN try_strptime(order_date, '%d-%m-%Y')
  END AS DATE) AS order_date)
FROM sales_sheet
"""


def sheet_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Monthly rows, quantity, sales and profit of the raw sales sheet, by its typed order date."""
    return reports.sheet_monthly_sales(import_sheet(load_table(spark, source, "sales_sheet", SALES_SHEET)))


SHEET_MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS row_count,
       CAST(SUM(quantity) AS BIGINT) AS quantity, SUM(sales) AS sales, SUM(profit) AS profit
FROM ({IMPORT_SALES_SHEET_SQL}) GROUP BY 1
"""


def load_raw_typed(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Every value of the raw sales sheet and catalogue that does not fit its declared type.

    Publishes both as typed tables with all their rows, in which these values are NULL.
    """
    version = new_version(out_dir or new_run_dir(spark, "load_raw_typed"))
    reports_of = []
    for name, schema, readers in (("sales_sheet", SALES_SHEET, typed.SHEET_READERS),
                                  ("catalogue_raw", CATALOGUE, typed.CATALOGUE_READERS)):
        raw = spark.read.parquet(table_path(source, name))
        write_table(typed.bind_columns(raw, schema.names, readers), f"{version}/tables/{name}")
        reports_of.append(typed.misfits(raw, schema.names, readers, name))
    publish(spark, version)
    return reports_of[0].unionByName(reports_of[1])


def normalise_sales_sheet(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """One row per order of the sales sheet; publishes its customers, products, orders and order lines as tables."""
    rows = load_table(spark, source, "sales_sheet", SALES_SHEET)
    summaries = stored(sheet_tables.order_summaries(rows), "sheet-orders")
    version = new_version(out_dir or new_run_dir(spark, "normalise_sales_sheet"))
    for name, table in sheet_tables.sheet_tables(rows, summaries).items():
        write_table(table, f"{version}/tables/{name}")
    publish(spark, version)
    return summaries.select("order_id", "order_date", "customer_name", "lines", "units", "total_amount")


NORMALISE_SALES_SHEET_SQL = f"""
SELECT order_id, arg_min(order_date, row_id) FILTER (order_date IS NOT NULL) AS order_date,
       arg_min(customer_name, row_id) FILTER (customer_name IS NOT NULL) AS customer_name, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units, SUM(sales) AS total_amount
FROM ({IMPORT_SALES_SHEET_SQL}) GROUP BY order_id
"""
