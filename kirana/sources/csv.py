"""Headed CSV files, written and read back without losing text.

Spark's CSV defaults trim white space on write, backslash-escape quotes and read an empty quoted
field as NULL.  These helpers set the options that make a round trip exact: quotes are doubled,
white space is kept, NULL is an empty unquoted field and empty text is ``""``.  ``multiLine`` keeps
values with embedded newlines whole; every part file is still read by its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a notebook-style CSV reader treats as a missing value: empty text and these tokens.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# The full default missing-value spellings of the pandas CSV reader, for reads that infer types.
PANDAS_MISSING_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                         "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# A read-side NULL token that no real field equals, so that an unquoted empty field (NULL) and a
# quoted empty field (empty text) stay distinct; only a field equal to the whole token would clash.
_NULL_MARKER = "\u0000\u0001kirana-null\u0001\u0000"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # otherwise a NUL character beside a quote is lost
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV file set (one part file per partition, no index column)."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read a headed CSV exactly as written by :func:`write_csv`.

    With a schema, values are parsed to its types.  Without one every column is text; use
    :func:`infer_types` to choose types.
    """
    reader = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
              .option("charToEscapeQuoteEscaping", '"')
              .option("multiLine", "true" if multiline else "false")
              .option("nullValue", _NULL_MARKER).option("emptyValue", ""))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def blank_tokens_to_null(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Text columns with empty text and missing-value tokens replaced by NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when((c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


# Recognised spellings in type inference.
_INT_TEXT = r"^[+-]?[0-9]+$"
_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|infinity)$"
_TRUE_FALSE = ("True", "False", "TRUE", "FALSE", "true", "false")


def infer_types(df: DataFrame) -> DataFrame:
    """Choose bigint, double, boolean or string for each text column in one aggregate pass.

    A column becomes bigint when every present value is an integer, double when every present value
    is a number, boolean when every value is a true/false word, and stays text otherwise.  A column
    with no present value stays text.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df
    aggs: list[Column] = []
    for name in text_cols:
        c = F.col(f"`{name}`")
        aggs += [F.count(c).alias(f"n|{name}"),
                 F.count_if(c.rlike(_INT_TEXT) & c.try_cast("bigint").isNotNull()).alias(f"i|{name}"),
                 F.count_if(F.lower(c).rlike(_FLOAT_TEXT)).alias(f"f|{name}"),
                 F.count_if(c.isin(*_TRUE_FALSE)).alias(f"b|{name}")]
    stats = df.agg(*aggs).first()
    casts = {}
    for name in text_cols:
        n = stats[f"n|{name}"]
        if n == 0:
            continue
        if stats[f"i|{name}"] == n:
            casts[name] = "bigint"
        elif stats[f"f|{name}"] == n:
            casts[name] = "double"
        elif stats[f"b|{name}"] == n:
            casts[name] = "boolean"
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if casts.get(f.name) == "boolean":
            c = F.lower(c) == "true"
        elif f.name in casts:
            c = c.cast(casts[f.name])
        out.append(c.alias(f.name))
    return df.select(*out)
