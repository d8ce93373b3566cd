"""Lookback windows and sessionization for per-key time series, with timestamps in epoch milliseconds after 1970.

Windows are partitioned by key and time block, so a hot key is spread across as many tasks as it has
blocks. Each key must have at most one row per millisecond.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkmart.functions.dates import HOUR_MS
from sparkmart.functions.numbers import integer_divide
from sparkmart.workspace import materialize

BLOCK_MS = 2 * HOUR_MS


class LookbackWindow:
    """A per-key window that covers at least the ``lookback_ms`` milliseconds before each row.

    Rows near the end of a block are replicated into the next block, then dropped once the window is evaluated.
    """

    def __init__(self, keys: Sequence[str], time_col: str, lookback_ms: int):
        self._time = F.col(time_col)
        self._reach_ms = lookback_ms
        self._block_ms = max(BLOCK_MS, lookback_ms)
        self.window: WindowSpec = Window.partitionBy(*keys, "_block").orderBy(time_col)

    def with_columns(self, df: DataFrame, /, **columns: Column) -> DataFrame:
        """Add ``columns``, which are expressions over ``self.window``."""
        return self.in_blocks(df, **columns).drop("_block")

    def in_blocks(self, df: DataFrame, /, **columns: Column) -> DataFrame:
        """Like ``with_columns``, but keep ``_block``. A later window by key and ``_block`` needs no extra shuffle."""
        block_id = integer_divide(self._time, self._block_ms)
        in_overlap = self._time % self._block_ms >= self._block_ms - self._reach_ms
        block_ids = F.when(in_overlap, F.array(block_id, block_id + 1)).otherwise(
            F.array(block_id)
        )
        windowed = df.withColumn("_block", F.explode(block_ids)).withColumns(columns)
        return windowed.filter(F.col("_block") == block_id)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_ms: int,
    columns: Sequence[str],
    block: str | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``time_col`` and ``columns`` lagged per key; null if the gap exceeds ``max_gap_ms``.

    If ``block`` is given, the time block is kept under that name. The result is partitioned by key and time block.
    """
    lookback = LookbackWindow(keys, time_col, max_gap_ms)
    # Lag each column separately; lagging a struct would shuffle these columns twice.
    previous = F.struct(
        *(
            F.lag(name).over(lookback.window).alias(name)
            for name in (time_col, *columns)
        )
    )
    lagged = lookback.in_blocks(df, previous=previous).withColumn(
        "previous",
        F.when(
            F.col(time_col) - F.col("previous")[time_col] <= max_gap_ms,
            F.col("previous"),
        ),
    )
    return lagged.withColumnRenamed("_block", block) if block else lagged.drop("_block")


def summarize_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_ms: int,
    *,
    same: Sequence[str],
    sums: Mapping[str, Column],
    firsts: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of a key's rows with equal ``same`` columns and gaps of at most ``max_gap_ms``.

    Output columns: the keys, ``run_no`` (1-based, in time order), ``same``, ``start_ms``, ``end_ms``, ``row_count``,
    the ``sums`` over the run, and the ``firsts`` columns from its first row.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    labelled = df.withColumns(
        {"_block": integer_divide(time_col, BLOCK_MS), "_label": F.struct(*same)}
    )
    is_new_run = ~_continues_run(
        time_col, "_label", time_col, "_label", block_window, max_gap_ms
    )
    partial_runs = materialize(
        labelled.withColumn(
            "_piece",
            F.count_if(is_new_run).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_block", "_piece", "_label")
        .agg(
            F.min(time_col).alias("start_ms"),
            F.max(time_col).alias("end_ms"),
            F.count("*").alias("row_count"),
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.min_by(name, time_col).alias(name) for name in firsts),
        )
    )
    return (
        partial_runs.join(
            _block_run_offsets(partial_runs, keys, max_gap_ms), [*keys, "_block"]
        )
        .select(
            "*", "_label.*", (F.col("_runs_before") + F.col("_piece")).alias("run_no")
        )
        .groupBy(*keys, "run_no", *same)
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *(F.sum(name).alias(name) for name in ("row_count", *sums)),
            *(F.min_by(name, "start_ms").alias(name) for name in firsts),
        )
    )


def _block_run_offsets(
    partial_runs: DataFrame, keys: Sequence[str], max_gap_ms: int
) -> DataFrame:
    """Count, per key and block, the runs that ended before the block's first partial run."""
    blocks = partial_runs.groupBy(*keys, "_block").agg(
        F.count("*").alias("pieces"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.min_by("_label", "_piece").alias("first_label"),
        F.max_by("_label", "_piece").alias("last_label"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    is_continued = _continues_run(
        "start_ms", "first_label", "end_ms", "last_label", key_window, max_gap_ms
    ).cast("int")
    cumulative_runs = F.sum(F.col("pieces") - is_continued).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.select(
        *keys, "_block", (cumulative_runs - F.col("pieces")).alias("_runs_before")
    )


def _continues_run(
    start: str,
    label: str,
    end: str,
    end_label: str,
    window: WindowSpec,
    max_gap_ms: int,
) -> Column:
    """Check that ``start`` is within the max gap of the previous row's ``end`` and ``label`` equals its ``end_label``."""
    is_within_gap = F.col(start) - F.lag(end).over(window) <= max_gap_ms
    return F.coalesce(
        is_within_gap & (F.col(label) == F.lag(end_label).over(window)), F.lit(False)
    )
