"""Price tier classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_tier(price: str | Column, low: float = 1000, high: float = 3000) -> Column:
    """'Budget' below ``low``, 'Mid-Range' from ``low`` to ``high`` inclusive, else 'Premium'.

    A NULL price falls through to 'Premium', as a searched CASE does.
    """
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p < low, "Budget")
            .when(p.between(low, high), "Mid-Range")
            .otherwise("Premium"))
