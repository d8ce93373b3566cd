"""Partitioning helpers and join hints for cases where Spark's size-in-bytes estimates are misleading."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target rows per task: for aggregation only, and for tasks that also sort and re-aggregate.
COMBINED_ROWS_PER_TASK = 1_000_000
SORTED_ROWS_PER_TASK = 500_000

# Maximum salt values per key. This caps both the tasks per key and the partial results passed downstream.
MAX_PARTS = 256

_SALT_COLUMN = "_part"


def hint_no_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides scale with the fact data.

    Keys compress so well that Spark could mistake millions of them for a table small enough to broadcast.
    """
    return rows.hint("merge")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` without letting Spark coalesce small partitions.

    Use this for small inputs that feed expensive operations, such as a 100x fan-out.
    """
    return rows.repartition(_shuffle_partitions(rows), *keys)


def spread_in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Like ``spread``, but use sorted, similarly sized range partitions; a hot leading key can span several."""
    return rows.repartitionByRange(
        _shuffle_partitions(rows), *order
    ).sortWithinPartitions(*order)


def in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """Like ``spread_in_order``, but let Spark coalesce small partitions to avoid writing many small files."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Estimate the partitions needed to sort and aggregate ``tables`` in bounded memory, with at least one per core.

    This triggers an eager count, which for stored tables reads little more than the file footers.
    """
    row_count = reduce(DataFrame.union, (table.select() for table in tables)).count()
    return max(ceil(row_count / SORTED_ROWS_PER_TASK), _default_parallelism(tables[0]))


def repartition_with_salt(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` and a new salt column ``_part``, sizing the partitions for aggregation.

    One split of a highly compressed file can hold tens of millions of rows, all of which would land in one hash table.
    The salt is derived from the input partition ID, so a hot key is still aggregated by many tasks.
    """
    num_partitions = max(
        ceil(rows.count() / COMBINED_ROWS_PER_TASK), _default_parallelism(rows)
    )
    return rows.withColumn(
        _SALT_COLUMN, F.spark_partition_id() % MAX_PARTS
    ).repartition(num_partitions, *keys, _SALT_COLUMN)


def partial_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Pre-aggregate ``rows`` in bounded memory to at most ``MAX_PARTS`` rows per key, which the caller must merge.

    Each salted group is fully aggregated within its partition. Grouping by ``keys`` alone would add a shuffle whose
    partitions Spark sizes by compressed bytes and whose partition count is capped at ``spark.sql.shuffle.partitions``.
    """
    return (
        repartition_with_salt(rows, *keys)
        .groupBy(*keys, _SALT_COLUMN)
        .agg(*aggregates)
        .drop(_SALT_COLUMN)
    )


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
