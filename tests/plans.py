"""Helpers for checking physical plans and execution metrics."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|collect_list"
)
_WINDOW_WITHOUT_PARTITION = re.compile(
    r"windowspecdefinition\((\S+ (ASC|DESC) |specifiedwindowframe)"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, Python UDFs, ``collect_list`` or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert not _UNSCALABLE_OPERATORS.search(plan), plan
    assert not _WINDOW_WITHOUT_PARTITION.search(plan), plan


@contextmanager
def checking_writes(check: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``check`` on every DataFrame written in the block, since a job's result often just scans the written data."""
    with pytest.MonkeyPatch.context() as patch:
        original_init = DataFrameWriter.__init__

        def init_with_check(writer: DataFrameWriter, df: DataFrame) -> None:
            check(df)
            original_init(writer, df)

        patch.setattr(DataFrameWriter, "__init__", init_with_check)
        yield


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    # Spark evicts skipped stages from the status store first. They processed no rows, so they can be ignored.
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return [*map(context.statusStore().lastStageAttempt, retained_stage_ids)]


def count_scanned_and_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the total scanned and shuffled row counts across its stages."""
    stages = _collect_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def measure_max_task_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum rows read by a single task in stages that sort or build a hash table."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    row_counts = []
    for stage in _collect_stage_metrics(spark, action):
        if stage.peakExecutionMemory():
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            task_metrics = (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            )
            row_counts += (
                metrics.inputMetrics().recordsRead()
                + metrics.shuffleReadMetrics().recordsRead()
                for metrics in task_metrics
            )
    return max(row_counts)
