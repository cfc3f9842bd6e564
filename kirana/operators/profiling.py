"""Table profiling: shape, per-column types and counts, missing values, duplicates, previews.

Every profile is one aggregate pass: all per-column counts go into a single ``agg`` and are then
turned into rows with ``stack`` on the one-row result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.missing import is_missing, present


def _stack(one_row: DataFrame, entries: list[tuple], names: list[str], types: list[str]) -> DataFrame:
    """Rows from literal and column entries of a one-row frame, via SQL ``stack``."""
    def sql_value(v, t):
        if isinstance(v, str) and v.startswith("`"):
            return f"CAST({v} AS {t})"
        if isinstance(v, str):
            return "CAST('" + v.replace("\\", "\\\\").replace("'", "\\'") + f"' AS {t})"
        return f"CAST({v} AS {t})"
    body = ", ".join(sql_value(v, t) for entry in entries for v, t in zip(entry, types))
    return one_row.selectExpr(f"stack({len(entries)}, {body}) AS ({', '.join(names)})")


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table name, number of rows and number of top-level columns."""
    return df.agg(F.lit(table_name).alias("table_name"), F.count("*").alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, lower-case Spark SQL type and number of present values (NaN absent)."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(present(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [(i, f.name, f.dataType.simpleString(), f"`c{i}`") for i, f in enumerate(fields)]
    return _stack(counts, entries, ["position", "column_name", "data_type", "non_null"],
                  ["INT", "STRING", "STRING", "BIGINT"])


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per chosen column: rows where it is missing (NULL, or NaN in float columns)."""
    chosen = [f for f in df.schema.fields if cols is None or f.name in cols]
    counts = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(chosen)])
    entries = [(f.name, f"`m{i}`") for i, f in enumerate(chosen)]
    return _stack(counts, entries, ["column_name", "missing"], ["STRING", "BIGINT"])


def duplicate_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows that repeat an earlier row's key (rows minus distinct keys)."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def head(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-n, not a full sort)."""
    return df.orderBy(F.asc(order_by)).limit(n)


def tail(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The last ``n`` rows, listed in ascending ``order_by`` order."""
    return df.orderBy(F.desc(order_by)).limit(n).orderBy(F.asc(order_by))
