"""Skew handling for heavily duplicated rows (including their ids) whose copies must be split across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.storage import store
from sparkmart.operators.partitioning import spread

MAX_COPIES_PER_GROUP = 1024


def salt_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``salt`` column that numbers the copies of each row with a skewed ``doc_id`` and is null otherwise.

    Only ids are shuffled to detect skew. The affected rows are counted and then regenerated, so the result does not
    depend on input partitioning.
    """
    id_counts = df.groupBy(F.col("doc_id").alias("crowded_id")).count()
    skewed_ids = store(
        id_counts.filter(F.col("count") > MAX_COPIES_PER_GROUP).drop("count")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("crowded_id"))

    duplicate_counts = (
        df.join(skewed_ids, join_condition, "left_semi").groupBy(*df.columns).count()
    )
    salted = replicate_rows(duplicate_counts, F.col("count"), "salt").drop("count")
    return df.join(skewed_ids, join_condition, "left_anti").unionByName(
        salted, allowMissingColumns=True
    )


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row ``num_copies`` times (at least 1), with a zero-based copy index in ``index_col``.

    A row's copies are distributed across tasks in blocks to avoid skew.
    """
    blocks = df.withColumn(
        index_col,
        F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(MAX_COPIES_PER_GROUP))),
    )
    block_end = F.least(F.col(index_col) + MAX_COPIES_PER_GROUP, num_copies) - 1
    return spread(blocks, "row_key", index_col).withColumn(
        index_col, F.explode(F.sequence(index_col, block_end))
    )
