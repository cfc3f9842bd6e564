"""Structured Streaming jobs over the incoming feeds."""

__all__ = [
           ]
