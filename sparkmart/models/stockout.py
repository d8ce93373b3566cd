"""Logistic regression for the probability that a product in stock today is out of stock tomorrow.

The main features are *days of cover* (how long stock would last at the recent sales rate) and whether a delivery is due.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.defaults import RUN_DATE
from sparkmart.functions.numbers import zero_if_null
from sparkmart.models.linear import fit_linear_predictor
from sparkmart.operators.partitioning import estimate_num_partitions
from sparkmart.plans.stock.days import (
    STOCK_DAY_KEY,
    next_day_value,
    store_product_window,
    stock_days,
    trailing,
    with_daily_sales,
)
from sparkmart.sources.tables import read_retail
from sparkmart.workspace import materialize

HISTORY_DAYS = 28

# Regularizes the risk towards 0.5 where training data is lacking; the pseudo-observations total about two real examples.
PRIOR_WEIGHT = 0.1


def build_stockout_examples(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return in-stock days that have a next-day record, with point-in-time features and the ``out_next_day`` label."""
    num_days = trailing(F.lit(1), HISTORY_DAYS)
    on_hand = F.last(F.col("on_hand").cast("double"), ignorenulls=True).over(
        store_product_window()
    )
    examples = with_daily_sales(
        stock_days(inventory), sales, estimate_num_partitions(sales, inventory)
    ).select(
        *STOCK_DAY_KEY,
        "is_out",
        "is_promoted",
        next_day_value("is_out").alias("out_next_day"),
        F.greatest(on_hand, F.lit(0.0)).alias("on_hand"),
        F.isnull("on_hand").alias("is_uncounted"),
        (F.col("next_delivery_dt") <= F.date_add("cal_dt", 1))
        .eqNullSafe(True)
        .alias("is_delivery_due"),
        F.greatest(
            trailing(F.col("sales_qty").cast("double"), HISTORY_DAYS) / num_days,
            F.lit(0.0),
        ).alias("daily_qty"),
        (trailing(F.col("is_out").cast("int"), HISTORY_DAYS) / num_days).alias(
            "out_share"
        ),
    )
    return examples.filter(~F.col("is_out") & F.isnotnull("out_next_day")).drop(
        "is_out"
    )


def _build_features() -> dict[str, Column]:
    log_cover = F.log((F.col("on_hand") + 0.5) / (F.col("daily_qty") + 0.25))
    return {
        "log_cover": log_cover,
        "cover_beyond_three_days": F.greatest(log_cover - 1, F.lit(0.0)),
        "log_daily_qty": F.log1p("daily_qty"),
        "is_empty": F.col("on_hand") == 0,
        "is_uncounted": F.col("is_uncounted"),
        "is_delivery_due": F.col("is_delivery_due"),
        "cover_if_delivery_due": zero_if_null(
            F.when(F.col("is_delivery_due"), log_cover)
        ),
        "is_promoted": F.col("is_promoted"),
        "out_share": F.col("out_share"),
    }


def score_risk(sales: DataFrame, inventory: DataFrame, first_day: date) -> DataFrame:
    """Train on examples before ``first_day`` and predict ``risk`` for those on or after it."""
    examples = materialize(build_stockout_examples(sales, inventory))
    label = F.col("out_next_day")
    train_df = examples.filter(F.col("cal_dt") < first_day)
    log_odds = fit_linear_predictor(
        train_df,
        _build_features(),
        label,
        F.lit(1.0),
        0.5,
        PRIOR_WEIGHT,
        family="binomial",
    )
    risk = F.round(1 / (1 + F.exp(-log_odds)), 8)
    return examples.filter(F.col("cal_dt") >= first_day).select(
        *STOCK_DAY_KEY, label, risk.alias("risk")
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, first_day: date = RUN_DATE - timedelta(days=6)
) -> DataFrame:
    """Return the next-day stockout risk and the actual outcome for each example from ``first_day`` on."""
    return score_risk(*read_retail(spark, data_dir, "sales", "inventory"), first_day)
