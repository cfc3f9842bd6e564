"""Column expressions shared by the operators; all run inside the JVM (no Python UDFs)."""
from kirana.functions.missing import is_missing, present
from kirana.functions.prices import parse_price, strip_currency, to_number
from kirana.functions.quantity import synthetic_quantity
from kirana.functions.tiers import price_tier

__all__ = [ "is_missing", "present", "parse_price", "strip_currency",
           "to_number", "synthetic_quantity", "price_tier"]
