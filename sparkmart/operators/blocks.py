"""Skew-resistant window functions that split each key across multiple tasks.

A window partitioned by key sorts all of a hot key's rows in a single task. Here each key's ordered rows are split
into blocks. The window runs within each block; a second, much smaller window runs over one summary row per block
to carry in values from the preceding or following blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkmart.functions.numbers import zero_if_null
from sparkmart.operators.partitioning import hint_no_broadcast


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be evaluated per block and combined across block boundaries."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> BlockWindowFunction:
    """Build a running sum up to and including the current row. ``value`` must not be null."""
    return _running(
        F.sum, value, lambda block_sum, offset: block_sum + zero_if_null(offset)
    )


def running_max(value: Column) -> BlockWindowFunction:
    """Build a running maximum up to and including the current row."""
    return _running(F.max, value, F.greatest)


def previous_row(*columns: str) -> BlockWindowFunction:
    """Build a lag that returns the previous row's ``columns`` as a struct, or null for a key's first row."""
    return _adjacent_row(F.lag, F.max_by, F.struct(*columns))


def next_row(*columns: str) -> BlockWindowFunction:
    """Build a lead that returns the next row's ``columns`` as a struct, or null for a key's last row."""
    return _adjacent_row(F.lead, F.min_by, F.struct(*columns))


def _running(
    agg_fn: Callable, value: Column, combine_fn: Callable
) -> BlockWindowFunction:
    start = Window.unboundedPreceding
    return BlockWindowFunction(
        within=lambda window: agg_fn(value).over(window.rowsBetween(start, 0)),
        summary=lambda order: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=combine_fn,
    )


def _adjacent_row(
    shift_fn: Callable, boundary_fn: Callable, row: Column
) -> BlockWindowFunction:
    return BlockWindowFunction(
        within=lambda window: shift_fn(row).over(window),
        summary=lambda order: boundary_fn(row, order),
        across=lambda summary, window: shift_fn(summary).over(window),
        combine=F.coalesce,
    )


def apply_within_blocks(
    df: DataFrame, block_window: WindowSpec, /, **window_fns: BlockWindowFunction
) -> DataFrame:
    """Like ``apply_across_blocks``, but reset for each ``block_window`` partition, avoiding the rescan and join."""
    return df.withColumns(
        {name: fn.within(block_window) for name, fn in window_fns.items()}
    )


def apply_across_blocks(
    df: DataFrame,
    /,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    **window_fns: BlockWindowFunction,
) -> DataFrame:
    """Add one column per entry of ``window_fns``, evaluated over each key's rows in ascending ``order``.

    ``order`` must be unique within a key, and ``block`` must be non-decreasing in that order. ``df`` is read twice,
    so materialize it if it is expensive to compute.
    """
    # Struct equality is null-safe on fields, so rows with null keys still join to their block summary.
    with_blocks = df.withColumn("_block", F.struct(*keys, block.alias("_number")))

    summaries = with_blocks.groupBy("_block").agg(
        *(fn.summary(F.struct(*order)).alias(name) for name, fn in window_fns.items())
    )
    key_window = Window.partitionBy(*(F.col("_block")[key] for key in keys)).orderBy(
        "_block._number"
    )
    carryover = summaries.select(
        "_block",
        F.struct(
            *(
                fn.across(F.col(name), key_window).alias(name)
                for name, fn in window_fns.items()
            )
        ).alias("_carried"),
    )

    block_window = Window.partitionBy("_block").orderBy(*order)
    return with_blocks.join(hint_no_broadcast(carryover), "_block").select(
        *df.columns,
        *(
            fn.combine(fn.within(block_window), F.col("_carried")[name]).alias(name)
            for name, fn in window_fns.items()
        ),
    )
