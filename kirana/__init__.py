"""Retail order and catalogue analytics on Spark DataFrames.

The package is split by role:

* ``sources``   -- reading and writing tables (Parquet, CSV, partitioned layouts, run folders)
* ``functions`` -- column expressions (price parsing, tiers, date ranges, missing values)
* ``operators`` -- DataFrame-to-DataFrame building blocks (filters, joins, aggregates,
  profiling, cleaning, integrity checks, batch changes, ordered positions)
* ``plans``     -- named jobs that load the tables from a folder and run one question end to end
* ``streaming`` -- Structured Streaming jobs over the incoming feeds
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
