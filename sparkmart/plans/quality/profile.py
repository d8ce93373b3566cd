"""Single-pass column profiling with bounded memory."""

from collections.abc import Iterable
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from sparkmart.schemas import AMOUNT
from sparkmart.sources.tables import read_table, create_local_df

# Distinct counts have a standard error of about 0.8%, and medians have a rank error of at most 0.1%.
SKETCH_LOG2_REGISTERS = 14
MEDIAN_ACCURACY = 1000

# The median sketch stores doubles, which preserve cent precision for amounts below this limit.
_DOUBLE_PRECISION_LIMIT = 1e13


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count.

    Decimal columns also get a min, max and approximate median. The median is always a value from the column;
    resolving one with more than 15 digits requires additional scans of that column.
    """
    # Sketch aggregates evaluate their arguments in interpreted mode, so precompute them in a codegen projection.
    sketch_inputs = df.withColumns(
        {
            f"_hash_{name}": F.when(F.isnotnull(name), F.xxhash64(name))
            for name in df.columns
        }
    ).withColumns(
        {
            f"_number_{field.name}": F.col(field.name).cast("double")
            for field in _decimal_fields(df.schema)
        }
    )
    profiles = sketch_inputs.agg(
        F.array(*map(_column_profile_expr, df.schema)).alias("profiles")
    )
    profile_df = profiles.select(
        F.lit(table_name).alias("table_name"), F.inline("profiles")
    )
    resolved_rows = (
        (
            *row[:-1],
            _resolve_decimal_quantile(
                df.select(F.col(row.column_name).alias("value")), row.median_value, 0.5
            ),
        )
        for row in profile_df.take(len(df.columns))
    )
    return create_local_df(
        df.sparkSession,
        resolved_rows,
        profile_df.withColumn("median_value", F.lit(None).cast(AMOUNT)).schema,
    )


def _resolve_decimal_quantile(
    values: DataFrame, estimate: float | None, quantile: float
) -> Decimal | None:
    """Return the decimal ranked closest to ``quantile`` overall, among those that round to the double ``estimate``."""
    if estimate is None or abs(estimate) < _DOUBLE_PRECISION_LIMIT:
        return estimate if estimate is None else Decimal(f"{estimate:.2f}")
    value = F.col("value")
    double_value = F.col("value").cast("double")
    min_tied_expr = F.min(F.when(double_value == estimate, value))
    count_exprs = (
        F.count(value),
        F.count_if(double_value < estimate),
        F.count_if(double_value == estimate),
    )
    total_count, below_count, tied_count, min_tied_value = values.agg(
        *count_exprs, min_tied_expr
    ).first()

    # Recurse on the offsets from the smallest tied value, which have at least 15 fewer digits.
    offsets = values.filter(double_value == estimate).select(
        (value - F.lit(min_tied_value)).alias("value")
    )
    quantile = min(max((quantile * total_count - below_count) / tied_count, 0.0), 1.0)
    with localcontext(prec=AMOUNT.precision):
        return min_tied_value + _resolve_decimal_quantile(
            offsets,
            offsets.agg(F.percentile_approx(double_value, quantile)).first()[0],
            quantile,
        )


def _decimal_fields(fields: Iterable[StructField]) -> list[StructField]:
    return [field for field in fields if isinstance(field.dataType, DecimalType)]


def _column_profile_expr(column: StructField) -> Column:
    name = column.name
    hash_column = f"_hash_{column.name}"
    decimal_stats = {
        "min_value": F.min(name).cast(AMOUNT),
        "max_value": F.max(name).cast(AMOUNT),
        "median_value": F.percentile_approx(f"_number_{name}", 0.5, MEDIAN_ACCURACY),
    }
    if not _decimal_fields([column]):
        decimal_stats = dict.fromkeys(decimal_stats, F.lit(None).cast(AMOUNT))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(hash_column)).alias("null_count"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(hash_column, SKETCH_LOG2_REGISTERS)
        ).alias("distinct_values"),
        *(expr.alias(stat_name) for stat_name, expr in decimal_stats.items()),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the two fact tables as a post-load check."""
    sales_profile, inventory_profile = (
        profile_columns(read_table(spark, data_dir, name), name)
        for name in ("retail_sales", "retail_inventory")
    )
    return sales_profile.unionByName(inventory_profile)
