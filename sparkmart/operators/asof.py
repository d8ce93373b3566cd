"""As-of join on dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.partitioning import hint_no_broadcast


def join_last_before(
    events: DataFrame, states: DataFrame, keys: Sequence[str], day: str, since: str
) -> DataFrame:
    """Join each event to its key's latest state whose ``since`` date is strictly before the event's ``day``.

    ``states`` must have one row per key and date, with no null keys or dates. Unmatched events get null state columns.

    The lookup runs over distinct days, so its window holds at most two rows per calendar day however many
    events a key has. The events themselves only pass through an equi-join, where Spark splits skewed partitions.
    """
    state_cols = [name for name in states.columns if name not in keys]
    event_days = events.select(*keys, day).dropna().distinct()
    state_days = states.select(
        *keys, F.col(since).alias(day), F.struct(*state_cols).alias("_state")
    )

    is_state = F.col("_state").isNotNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(day, is_state)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    state_lookup = (
        event_days.unionByName(state_days, allowMissingColumns=True)
        .withColumn("_last", F.last("_state", ignorenulls=True).over(running_window))
        .filter(~is_state & F.col("_last").isNotNull())
        .select(*keys, day, "_last.*")
    )
    return events.join(hint_no_broadcast(state_lookup), [*keys, day], "left").select(
        *events.columns, *state_cols
    )
