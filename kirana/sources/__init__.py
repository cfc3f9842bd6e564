"""Table sources and sinks: Parquet tables, exact CSV round trips, partitioned layouts, the raw sheet."""

from kirana.sources.csv import MISSING_TOKENS, blank_tokens_to_null, infer_types, read_csv, write_csv
from kirana.sources.layout import read_layout, write_layout
from kirana.sources.sheet import describe_view, import_sheet, parse_sheet_date
from kirana.sources.tables import (load_table, load_tables, load_typed, read_version, read_written, table_path,
                                   write_table)

__all__ = ["MISSING_TOKENS", "blank_tokens_to_null", "infer_types", "read_csv", "write_csv",
           "read_layout", "write_layout", "describe_view", "import_sheet", "parse_sheet_date",
           "load_table", "load_tables", "load_typed", "read_version", "read_written", "table_path", "write_table"]
