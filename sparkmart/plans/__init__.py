"""Batch queries, organized by domain.

Each module defines DataFrame transformations, each paired with a query entry point that takes
``(spark, data_dir)`` and applies the transformation to the stored tables.
"""
