"""Dealing rows out over as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Aggregates and sorts hold about half a kilobyte a row, so a task stays at some hundred megabytes.
TASK_ROWS = 1_000_000


def tasks_for(rows: DataFrame, count: int, task_rows: int = TASK_ROWS) -> int:
    """How many tasks ``count`` rows need: one per core at least, more as the table grows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // task_rows))
