"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The JVM does not JIT-compile generated methods larger than 8,000 bytes, so each step computes only a few columns.
_COLUMNS_PER_STEP = 6


def compute_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    With ``withColumn``, predicate pushdown inlines the expression into every filter that references the column,
    which can parse the same document repeatedly. Such filters cannot be pushed through a generator, so a generator
    over a one-element array acts as an optimization barrier without changing the rows.
    """
    exprs = [expr.alias(name) for name, expr in columns.items()]
    for start in range(0, len(exprs), _COLUMNS_PER_STEP):
        df = df.select(
            "*", F.inline(F.array(F.struct(*exprs[start : start + _COLUMNS_PER_STEP])))
        )
    return df
