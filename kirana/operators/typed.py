"""Rows bound by position to declared types, with every value that does not fit reported."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.prices import strip_currency, to_number
from kirana.sources.sheet import parse_sheet_date

Reader = Callable[[Column], Column]


def text_up_to(length: int) -> Reader:
    """Text of at most ``length`` characters."""
    return lambda c: F.when(F.char_length(c) <= length, c)


def number_as(kind: str) -> Reader:
    """A number that the type ``kind`` can hold once rounded to its decimal places."""
    return lambda c: c.try_cast(kind)


def price_as(kind: str) -> Reader:
    """Currency text as a number of type ``kind``."""
    return lambda c: to_number(strip_currency(c), None).try_cast(kind)


# How the columns of both sources are read; a column without an entry always fits.
SHEET_READERS = {"order_date": parse_sheet_date, "city": text_up_to(50), "state": text_up_to(50), "category": text_up_to(50),
                 "product_name": text_up_to(100), "quantity": number_as("int"), "sales": number_as("decimal(12,2)"),
                 "profit": number_as("decimal(12,2)")}
CATALOGUE_READERS = {"category": text_up_to(50), "initial_price": price_as("decimal(10,2)"),
                     "final_price": price_as("decimal(10,2)")}


def bind_columns(df: DataFrame, names: list[str], readers: dict[str, Reader]) -> DataFrame:
    """``df`` with its columns renamed by position and typed by ``readers``; what does not fit becomes NULL."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}")
    return df.toDF(*names).select(*[readers[name](F.col(name)).alias(name) if name in readers else F.col(name)
                                    for name in names])


def misfits(df: DataFrame, names: list[str], readers: dict[str, Reader], table_name: str) -> DataFrame:
    """(table_name, row_id, column_name, value) of every value that its reader refuses; NULL always fits.

    The first column is the row's id.  ``value`` is the text as it was, NULL for number columns.
    """
    bound = df.toDF(*names)
    found = [F.when(F.col(name).isNotNull() & read(F.col(name)).isNull(), F.struct(
        F.lit(name).alias("column_name"),
        (F.col(name) if bound.schema[name].dataType == T.StringType() else F.lit(None).cast("string")).alias("value")))
        for name, read in readers.items()]
    return (bound.select(F.lit(table_name).alias("table_name"), F.col(names[0]).alias("row_id"),
                         F.explode(F.array_compact(F.array(*found))).alias("found"))
            .select("table_name", "row_id", "found.*"))
