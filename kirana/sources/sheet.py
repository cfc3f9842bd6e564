"""Import of the raw sales sheet.

The sheet keeps its column names as read (they may hold spaces or capitals) and is exposed to SQL
under a name with spaces.  Order dates arrive as text in three spellings and become a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order date spellings: month/day/year with slashes, ISO year-month-day, day-month-year with dashes.
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_DMY = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z"


def _iso_text(year: Column, month: Column, day: Column) -> Column:
    return F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))


def parse_sheet_date(c: str | Column) -> Column:
    """Date from M/D/YYYY, YYYY-MM-DD or DD-MM-YYYY text; anything else, or an impossible date, is NULL."""
    t = F.col(c) if isinstance(c, str) else c
    iso = (F.when(t.rlike(_MDY), _iso_text(F.regexp_extract(t, _MDY, 3), F.regexp_extract(t, _MDY, 1),
                                           F.regexp_extract(t, _MDY, 2)))
           .when(t.rlike(_ISO), t)
           .when(t.rlike(_DMY), _iso_text(F.regexp_extract(t, _DMY, 3), F.regexp_extract(t, _DMY, 2),
                                          F.regexp_extract(t, _DMY, 1))))
    return F.try_to_date(iso, "yyyy-MM-dd")


def import_sheet(sheet: DataFrame, view_name: str | None = None, date_column: str = "order_date") -> DataFrame:
    """The sheet with its date column typed; registered as a temporary view when a name is given."""
    cols = [parse_sheet_date(F.col(f"`{c}`")).alias(c) if c == date_column else F.col(f"`{c}`")
            for c in sheet.columns]
    imported = sheet.select(*cols)
    if view_name:
        imported.createOrReplaceTempView(f"`{view_name}`")
    return imported


def describe_view(spark, view_name: str) -> DataFrame:
    """Column names and types of a view, by its (possibly spaced) name."""
    return spark.sql(f"DESCRIBE `{view_name}`")
