"""Null-safe semi and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` whose ``keys`` occur in ``right``. If ``right`` is small, ``left`` is not shuffled."""
    return _filter_by_keys(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` whose ``keys`` do not occur in ``right``."""
    return _filter_by_keys(left, right, keys, "left_anti")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Wrapping the keys in a struct makes the comparison null-safe.
    join_key = F.struct(*keys)
    return left.join(
        right.select(join_key.alias("_other_key")), join_key == F.col("_other_key"), how
    )
