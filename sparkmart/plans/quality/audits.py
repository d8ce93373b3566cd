"""Audits of null, duplicate and orphan keys, and of the revenue they cause the metrics to drop or overcount."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.numbers import zero_if_null, total, totals
from sparkmart.operators.matching import semi_join
from sparkmart.operators.partitioning import hint_no_broadcast
from sparkmart.plans.metrics.pairs import SALE_DAY_KEY, align_date_column
from sparkmart.schemas import FEEDS
from sparkmart.sources.tables import read_retail

# Expected primary key columns of each table.
TABLE_KEYS = {
    "sales": ("trans_id", "prod_key"),
    "inventory": ("cal_dt", "store_key", "prod_key"),
    "store": ("store_key",),
    "product": ("prod_key",),
    "calendar": ("cal_dt",),
}

# Foreign key columns of each fact table, by referenced dimension.
FOREIGN_KEYS = {
    "sales": {"store": "store_key", "product": "prod_key", "calendar": "trans_dt"},
    "inventory": {"store": "store_key", "product": "prod_key", "calendar": "cal_dt"},
}

_KEY_AUDIT_COLUMNS = (
    "surplus_copies",
    "null_key_rows",
    "repeated_keys",
    "conflicting_keys",
)
_ORPHAN_COUNT_COLUMNS = {
    "store": "unknown_store_rows",
    "product": "unknown_product_rows",
    "calendar": "unknown_date_rows",
}


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of key violation counts for each of the five tables. ``tables`` is keyed by feed name."""
    audit_results = []
    for feed, key_columns in TABLE_KEYS.items():
        table_name = F.lit(f"retail_{feed}").alias("table_name")
        if feed in FOREIGN_KEYS:
            audit_results.append(
                _count_key_violations(
                    _find_duplicate_or_null_key_rows(tables[feed], key_columns),
                    key_columns,
                ).select(table_name, *_KEY_AUDIT_COLUMNS)
            )
            audit_results.append(
                _count_orphan_rows(tables, feed).select(table_name, "*")
            )
        else:
            audit_results.append(
                _count_key_violations(tables[feed], key_columns).select(table_name, "*")
            )

    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), audit_results
    )
    metric_names = ("row_count", *_KEY_AUDIT_COLUMNS, *_ORPHAN_COUNT_COLUMNS.values())
    return combined.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metric_names)
    )


def _has_null(key_columns: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, key_columns))


def _find_duplicate_or_null_key_rows(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return rows whose key is duplicated or contains a null, to avoid full-row comparison across a large table."""
    invalid_keys = (
        df.groupBy(*key_columns)
        .count()
        .filter((F.col("count") > 1) | _has_null(key_columns))
    )
    return semi_join(df, invalid_keys, key_columns)


def _count_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    distinct_rows = df.groupBy(*df.columns).count()
    key_counts = distinct_rows.groupBy(*key_columns).agg(
        F.sum("count").alias("rows"), F.count("*").alias("variants")
    )
    row_count = F.col("rows")
    distinct_count = F.col("variants")
    return key_counts.agg(
        total(row_count),
        total(row_count - distinct_count),
        total(F.when(_has_null(key_columns), row_count)),
        F.count_if(~_has_null(key_columns) & (row_count > 1)),
        F.count_if(~_has_null(key_columns) & (distinct_count > 1)),
    ).toDF("row_count", *_KEY_AUDIT_COLUMNS)


def _count_orphan_rows(tables: Mapping[str, DataFrame], feed: str) -> DataFrame:
    """Compute a fact table's ``row_count`` and its orphan row count for each dimension in a single scan."""

    def build_key_struct(dimension: str, column: str) -> Column:
        numeric_key = F.unix_date(column) if dimension == "calendar" else F.col(column)
        return F.struct(
            F.lit(dimension).alias("dimension"), numeric_key.cast("long").alias("value")
        )

    fact_keys = F.inline(
        F.array(
            *(
                build_key_struct(*foreign_key)
                for foreign_key in FOREIGN_KEYS[feed].items()
            )
        )
    )
    key_occurrences = tables[feed].select(fact_keys, F.lit(1).alias("rows"))
    for dimension in FOREIGN_KEYS[feed]:
        dimension_keys = F.inline(
            F.array(build_key_struct(dimension, *TABLE_KEYS[dimension]))
        )
        key_occurrences = key_occurrences.union(
            tables[dimension].select(dimension_keys, F.lit(0))
        )

    key_counts = key_occurrences.groupBy("dimension", "value").agg(
        *totals("rows"), (F.min("rows") == 0).alias("is_known")
    )
    is_orphan = F.isnotnull("value") & ~F.col("is_known")
    rows_by_dimension = {
        dimension: F.when(F.col("dimension") == dimension, F.col("rows"))
        for dimension in _ORPHAN_COUNT_COLUMNS
    }
    return key_counts.agg(
        total(rows_by_dimension["store"]).alias("row_count"),
        *(
            total(F.when(is_orphan, rows_by_dimension[dimension])).alias(name)
            for dimension, name in _ORPHAN_COUNT_COLUMNS.items()
        ),
    )


def audit_join_coverage(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate sales lines and revenue per store and outcome (``fate``) of the join with inventory and calendar.

    Matching rows are counted per key rather than joined, so the audit stays cheap even when the real join fans out.
    """
    daily_sales = sales.groupBy(*SALE_DAY_KEY).agg(
        F.count("*").alias("line_count"), *totals("sales_amt")
    )
    inventory_counts = (
        align_date_column(inventory)
        .groupBy(*SALE_DAY_KEY)
        .agg(F.count("*").alias("stock_rows"))
    )
    calendar_counts = (
        align_date_column(calendar)
        .groupBy("trans_dt")
        .agg(F.count("*").alias("calendar_rows"))
    )

    match_count = zero_if_null(F.col("stock_rows") * F.col("calendar_rows"))
    join_outcome = (
        F.when(F.greatest(*map(F.isnull, SALE_DAY_KEY)), "null_key")
        .when(F.isnull("stock_rows"), "no_inventory")
        .when(F.isnull("calendar_rows"), "no_calendar")
        .when(match_count > 1, "multiplied")
        .otherwise("once")
    )
    return (
        daily_sales.join(hint_no_broadcast(inventory_counts), SALE_DAY_KEY, "left")
        .join(calendar_counts, "trans_dt", "left")
        .groupBy("store_key", join_outcome.alias("fate"))
        .agg(
            *totals("line_count", "sales_amt"),
            total(F.col("line_count") * match_count).alias("joined_rows"),
            total(F.col("sales_amt") * match_count).alias("joined_amt"),
        )
    )


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the keys of the five warehouse tables before they are joined."""
    return audit_keys(dict(zip(FEEDS, read_retail(spark, data_dir, *FEEDS))))


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue the metrics join drops or overcounts per store."""
    return audit_join_coverage(
        *read_retail(spark, data_dir, "sales", "inventory", "calendar")
    )
