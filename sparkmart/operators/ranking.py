"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned and sorted within each partition. Each partition is numbered independently, then
offset by the totals of the preceding partitions. There is only one total per partition regardless of data
volume, so the offsets are computed on the driver and broadcast.
"""

from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.schemas import build_schema
from sparkmart.sources.tables import create_local_df
from sparkmart.workspace import checkpoint_partitions

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in ``order``. The output is sorted by it, across and within partitions."""
    sorted_df = _range_partition_and_sort(df, order)
    numbered = sorted_df.withColumn(
        "_place", F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    )
    with_offsets = numbered.join(_partition_offsets(sorted_df, F.lit(0)), "_slice")
    return with_offsets.select(
        (F.col("_rows_before") + F.col("_place")).alias(output_col), *df.columns
    )


def with_cumulative_sum(
    df: DataFrame, order: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``rank_no`` in ``order``, plus ``cumulative`` and ``grand_total`` of the non-null ``value_col``."""
    sorted_df = _range_partition_and_sort(df, order)
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.join(
        _partition_offsets(sorted_df, F.col(value_col)), "_slice"
    ).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("rank_no"),
        (F.col("_sum_before") + F.sum(value_col).over(running_window)).alias(
            "cumulative"
        ),
        "grand_total",
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, then checkpoint so later stages and retries see the same sampled boundaries."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint_partitions(sorted_df.withColumn("_slice", F.spark_partition_id()))


def _partition_offsets(sorted_df: DataFrame, value: Column) -> DataFrame:
    totals_df = sorted_df.groupBy("_slice").agg(F.count("*"), F.sum(value))
    totals = sorted(totals_df.collect())
    with localcontext(prec=38):
        row_offsets, sum_offsets = (
            [*accumulate((row[index] for row in totals), initial=0)] for index in (1, 2)
        )

    id_type, count_type, sum_type = (field.dataType for field in totals_df.schema)
    schema = build_schema(
        _slice=id_type,
        _rows_before=count_type,
        _sum_before=sum_type,
        grand_total=sum_type,
    )
    offsets = (
        (row[0], *offset, sum_offsets[-1])
        for row, *offset in zip(totals, row_offsets, sum_offsets)
    )
    return F.broadcast(create_local_df(sorted_df.sparkSession, offsets, schema))
