"""Publish an upsert table as plain partitioned Parquet, for consumers that do not use this library."""

from sparkmart import files
from sparkmart.operators.partitioning import spread_in_order
from sparkmart.sinks.incremental import UpsertTable


def publish_changes(table: UpsertTable, path: str) -> None:
    """Incrementally sync ``table`` to ``path``, keeping only the latest row per key.

    Only partitions modified since the last publish are overwritten. Spark stages them and commits once all are
    written, so a failure leaves the previous data readable, and the next call catches up.
    A column added to the table is missing from older partitions until they are rewritten.
    """
    spark = table.spark
    checkpoint_path = f"{path}/_published"
    last_commit_number = table.last_number()
    df = table.read_partitions_written_after(
        int(files.read_text(spark, checkpoint_path) or 0)
    )
    if df is not None:
        writer = spread_in_order(
            df, *table.partition_by, *table.cluster_by
        ).write.partitionBy(*table.partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
    files.write_text(spark, checkpoint_path, str(last_commit_number))
