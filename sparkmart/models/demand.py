"""Forecast next week's sales quantity per store and product.

A single linear model covers all store-products. Its features are each store-product's sales rates over several
lookback windows, plus interactions with promotions and stock-outs, so fast and slow sellers share the same
coefficients. It is trained on every store-product's past weeks to predict the residual between the following week's
quantity and the recent rate.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.defaults import RUN_DATE
from sparkmart.functions.numbers import zero_if_null, integer_divide, total
from sparkmart.models.linear import fit_linear_predictor
from sparkmart.plans.stock.days import (
    STORE_PRODUCT_KEY,
    drop_null_key_sales,
    store_product_window,
    stock_days,
    trailing,
)
from sparkmart.sources.tables import read_retail
from sparkmart.workspace import materialize

# A store-product is forecast only if it had a sale within this many weeks.
ACTIVE_WEEKS = 4
LONG_RUN_WEEKS = 13

# Regularization strength that shrinks the forecast towards the recent rate. A few hundred training weeks outweigh it.
PRIOR_WEIGHT = 25.0


def build_weekly_history(
    sales: DataFrame, inventory: DataFrame, as_of: date
) -> DataFrame:
    """Build point-in-time features and the ``next_qty`` label per store-product and potentially active week.

    Features are computed as of each week's end. Weeks are counted back from ``as_of``, and later data is excluded.
    """

    def to_week_end(date_col: str) -> Column:
        return F.date_add(date_col, F.datediff(F.lit(as_of), date_col) % 7).alias(
            "week_end"
        )

    weekly_sales = (
        drop_null_key_sales(sales.filter(F.col("trans_dt") <= as_of))
        .groupBy(*STORE_PRODUCT_KEY, to_week_end("trans_dt"))
        .agg(
            F.sum("sales_qty").cast("double").alias("qty"),
            F.min("trans_dt").alias("first_sale"),
        )
    )
    weekly_inventory = (
        stock_days(inventory.filter(F.col("cal_dt") <= as_of))
        .groupBy(*STORE_PRODUCT_KEY, to_week_end("cal_dt"))
        .agg(
            F.min("cal_dt").alias("first_count"),
            F.count_if("is_promoted").alias("promo_days"),
            F.count_if("is_out").alias("out_days"),
            F.max_by("is_promoted", "cal_dt").alias("ends_promoted"),
            F.max_by("is_out", "cal_dt").alias("ends_out"),
        )
    )

    history_window = store_product_window("week_end")
    first_day = F.min(F.least("first_sale", "first_count")).over(
        history_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def trailing_daily_avg(name: str, weeks: int) -> Column:
        listed_days = F.least(F.datediff("week_end", first_day) + 1, F.lit(7 * weeks))
        return trailing(F.col(name), 7 * weeks, day="week_end") / listed_days

    return _fill_missing_weeks(
        weekly_sales.join(weekly_inventory, [*STORE_PRODUCT_KEY, "week_end"], "full"),
        as_of,
    ).select(
        *STORE_PRODUCT_KEY,
        "week_end",
        (
            trailing(
                F.col("first_sale"), 7 * ACTIVE_WEEKS, day="week_end", aggregate=F.count
            )
            > 0
        ).alias("is_active"),
        zero_if_null("qty").alias("last_rate"),
        (7 * trailing_daily_avg("qty", ACTIVE_WEEKS)).alias("recent_rate"),
        (7 * trailing_daily_avg("qty", LONG_RUN_WEEKS)).alias("long_rate"),
        trailing_daily_avg("promo_days", ACTIVE_WEEKS).alias("recent_promo_share"),
        trailing_daily_avg("promo_days", LONG_RUN_WEEKS).alias("long_promo_share"),
        trailing_daily_avg("out_days", LONG_RUN_WEEKS).alias("long_out_share"),
        zero_if_null(F.col("ends_promoted").cast("int")).alias("ends_promoted"),
        zero_if_null(F.col("ends_out").cast("int")).alias("ends_out"),
        zero_if_null(F.sum("qty").over(history_window.rangeBetween(7, 7))).alias(
            "next_qty"
        ),
    )


def _fill_missing_weeks(weekly_history: DataFrame, as_of: date) -> DataFrame:
    """Add null-filled rows for missing weeks in which a store-product still counts as active."""
    next_recorded_week = F.coalesce(
        F.lead("week_end").over(store_product_window("week_end")),
        F.lit(as_of + timedelta(weeks=1)),
    )
    gap_weeks = (
        F.least(
            integer_divide(F.datediff(next_recorded_week, "week_end"), 7),
            F.lit(ACTIVE_WEEKS),
        ).cast("int")
        - 1
    )
    metric_cols = [
        name
        for name in weekly_history.columns
        if name not in (*STORE_PRODUCT_KEY, "week_end")
    ]
    return (
        weekly_history.withColumn("quiet_weeks", gap_weeks)
        .withColumn("weeks_later", F.explode(F.sequence(F.lit(0), "quiet_weeks")))
        .select(
            *STORE_PRODUCT_KEY,
            F.date_add("week_end", 7 * F.col("weeks_later")).alias("week_end"),
            *(
                F.when(F.col("weeks_later") == 0, F.col(name)).alias(name)
                for name in metric_cols
            ),
        )
    )


def forecast_demand(sales: DataFrame, inventory: DataFrame, as_of: date) -> DataFrame:
    """Return ``forecast_qty`` for the seven days after ``as_of`` for each store-product with a recent sale."""
    is_past = F.col("week_end") < as_of
    active_weeks = materialize(
        build_weekly_history(sales, inventory, as_of).filter("is_active")
    )

    features = {name: F.col(name) for name in ("last_rate", "recent_rate", "long_rate")}
    for name in (
        "recent_promo_share",
        "long_promo_share",
        "long_out_share",
        "ends_promoted",
        "ends_out",
    ):
        features[name] = F.col(name) * F.col("long_rate")
    # Variance grows with sales volume, so downweight best sellers to keep them from dominating the fit.
    residual = F.col("next_qty") - F.col("recent_rate")
    weight = 1 / (1 + F.abs("long_rate"))
    correction = fit_linear_predictor(
        active_weeks.filter(is_past), features, residual, weight, 0.0, PRIOR_WEIGHT
    )
    forecast = F.greatest(F.col("recent_rate") + correction, F.lit(0.0))
    return active_weeks.filter(~is_past).select(
        *STORE_PRODUCT_KEY, F.round(forecast, 4).alias("forecast_qty")
    )


def backtest_forecast(sales: DataFrame, inventory: DataFrame, as_of: date) -> DataFrame:
    """Join each forecast with the previous week's quantity and the actual quantity sold."""

    def sum_weekly_qty(week_end: date) -> Column:
        in_week = F.col("trans_dt").between(week_end - timedelta(days=6), week_end)
        return total(F.when(in_week, F.col("sales_qty")))

    week = timedelta(weeks=1)
    actuals = (
        drop_null_key_sales(sales)
        .filter(
            (F.col("trans_dt") > as_of - ACTIVE_WEEKS * week)
            & (F.col("trans_dt") <= as_of + week)
        )
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            sum_weekly_qty(as_of).alias("last_week_qty"),
            sum_weekly_qty(as_of + week).alias("actual_qty"),
        )
    )
    return actuals.join(forecast_demand(sales, inventory, as_of), STORE_PRODUCT_KEY)


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Forecast next week's sales quantity per store and product, and backtest on that held-out week."""
    return backtest_forecast(*read_retail(spark, data_dir, "sales", "inventory"), as_of)
