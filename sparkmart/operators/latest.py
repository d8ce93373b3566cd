"""Deduplication by key. Each task reduces to one row per key before the shuffle, regardless of skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order`` (nulls sort lowest), plus any per-key ``aggregates``."""
    if not aggregates:
        return _first_per_key(df, keys, map(F.desc, order))
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row"), *aggregates
    )
    return latest.select("*", "_row.*").select(
        *df.columns, *latest.columns[len(keys) + 1 :]
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's row with the smallest ``order`` (nulls sort lowest)."""
    return _first_per_key(df, keys, map(F.asc, order))


def _first_per_key(
    df: DataFrame, keys: Sequence[str], order: Iterable[Column]
) -> DataFrame:
    """Keep the first row per key. Spark optimizes the filter into a group limit before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
