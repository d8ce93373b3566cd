"""Structured Streaming jobs.

Jobs never drop late data, so they use no watermarks, and results are independent of arrival order and batch
boundaries. Spark's state store holds only state bounded by dimension cardinality (stores, weeks, buckets).
State that grows with event volume is kept in Parquet tables, from which each batch reads only the data it affects.

Each ``start_*`` function returns the running query. The corresponding ``(spark, data_dir)`` wrapper runs the
job over a stored table's files and returns its output. Its checkpoint and tables go to a new scratch folder,
or to ``folder`` if given. Calling it again with the same ``folder`` resumes the job and reads only new files.
"""
