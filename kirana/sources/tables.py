"""Reading and writing the Parquet tables, always with a declared schema.

A declared schema spares Spark a footer scan for inference and pins the types the rules expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` is stored inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` from ``folder`` (stored as ``<folder>/<name>.parquet``)."""
    declared = schema or SCHEMAS.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Several tables of one folder, by name."""
    return {n: load_table(spark, folder, n) for n in names}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; by default refuse to touch an existing location."""
    df.write.mode(mode).parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table this library wrote, read back with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_version(spark: SparkSession, schema: T.StructType, *parts: str) -> DataFrame:
    """A table version kept as several part folders: the stored table plus folders appended to it.

    Appending a batch writes only the new rows; the large stored table is never copied.
    """
    return spark.read.schema(schema).parquet(*parts)


def load_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows given by position (for example text columns of a sheet) as a table of ``schema``.

    Columns are renamed by position and cast to the declared types; a value that does not fit its
    type becomes NULL, so :func:`kirana.operators.integrity.cast_violations` can report it.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    renamed = df.toDF(*schema.names)
    return renamed.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
