"""Batch jobs that write tables and files.

Each job takes its paths as arguments and is idempotent. The accompanying built-in
``(spark, data_dir)`` query runs the job in a new scratch directory and returns its output.
"""
