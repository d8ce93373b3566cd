"""Lookups in dimension tables that may contain duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    """Left join dimension ``attributes`` to ``facts`` on ``join_key``, without dropping or duplicating fact rows.

    Duplicate keys resolve to the minimum non-null value of each attribute, and unmatched keys yield null.
    Spark broadcasts the dimension if its runtime size allows, and shuffles it otherwise.
    """
    # Spark's skew join optimization requires both sides to come directly from a shuffle. Aggregating the key along
    # with the attributes forces another shuffle of the small result instead of reusing the groupBy partitioning.
    min_exprs = (F.min(name).alias(name) for name in (join_key, *attributes))
    deduplicated = dimension.groupBy(F.col(join_key).alias("_group")).agg(*min_exprs)
    return facts.join(deduplicated.drop("_group"), join_key, "left")
