"""Retail batch analytics and bus-fleet change streams on PySpark."""

__version__ = "0.1.0"
