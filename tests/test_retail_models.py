"""Test that the retail models beat naive baselines on held-out data without look-ahead leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.models.demand import (
    backtest_forecast,
    forecast_demand,
    weekly_demand_forecast,
)
from sparkmart.models.elasticity import fit_elasticities
from sparkmart.models.segments import demand_segments, segment_listings
from sparkmart.models.stockout import score_risk, stockout_risk
from sparkmart.sources.tables import read_retail
from tests.builders import DAY, to_multiset, sale, stock, table
from tests.comparison import assert_same_rows, run_sql

NON_NULL_KEYS_FILTER = "store_key IS NOT NULL AND prod_key IS NOT NULL"


def load_inputs_as_of(spark, data_dir, cutoff_date):
    sales, inventory = read_retail(spark, data_dir, "sales", "inventory")
    return sales.filter(F.col("trans_dt") <= cutoff_date), inventory.filter(
        F.col("cal_dt") <= cutoff_date
    )


def test_forecast_beats_last_week_baseline_without_leakage(spark, medium_tables):
    result = weekly_demand_forecast(spark, medium_tables).toArrow()
    expected_sql = f"""
        SELECT store_key, prod_key,
               coalesce(sum(sales_qty) FILTER (trans_dt BETWEEN '2023-07-24' AND '2023-07-30'), 0) AS last_week_qty,
               coalesce(sum(sales_qty) FILTER (trans_dt BETWEEN '2023-07-31' AND '2023-08-06'), 0) AS actual_qty
        FROM retail_sales WHERE {NON_NULL_KEYS_FILTER} GROUP BY ALL HAVING bool_or(trans_dt BETWEEN '2023-07-03' AND '2023-07-30')"""
    assert_same_rows(
        result.drop_columns("forecast_qty"), run_sql(expected_sql, medium_tables)
    )

    last_week, actual, forecast = (
        column.to_numpy().astype(float) for column in result.columns[2:]
    )
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert np.abs(forecast - actual).sum() <= 0.95 * np.abs(last_week - actual).sum()

    point_in_time_df = forecast_demand(
        *load_inputs_as_of(spark, medium_tables, DAY), DAY
    )
    assert_same_rows(
        point_in_time_df.toArrow(), result.select(point_in_time_df.columns)
    )


def test_forecast_without_history_uses_recent_rate_clipped_at_zero(spark):
    monday = DAY - timedelta(days=6)
    sales = [
        sale(trans_dt=monday, sales_qty=6),
        sale(prod_key=2, sales_qty=-3),
        sale(prod_key=3, sales_qty=None),
    ]
    sales += [sale(prod_key=None)]
    result = backtest_forecast(
        table(spark, "retail_sales", sales), table(spark, "retail_inventory", []), DAY
    )
    assert to_multiset(result, "prod_key", "forecast_qty") == to_multiset(
        [(1, 6), (2, 0), (3, 0)]
    )


def test_forecast_shrinks_less_toward_recent_rate_as_training_data_grows(spark):
    def get_forecast_qty(num_listings):
        weekly_sales = [(DAY - timedelta(days=13), 4), (DAY - timedelta(days=6), 8)]
        sales = [
            sale(prod_key=key, trans_dt=day, sales_qty=qty)
            for key in range(num_listings)
            for day, qty in weekly_sales
        ]
        result = forecast_demand(
            table(spark, "retail_sales", sales),
            table(spark, "retail_inventory", []),
            DAY,
        )
        return result.first().forecast_qty

    assert 6 < get_forecast_qty(1) < get_forecast_qty(5) < get_forecast_qty(200)


def test_stockout_risk_ranks_stockouts_higher_without_leakage(spark, medium_tables):
    result = stockout_risk(spark, medium_tables)
    expected_sql = f"""
        WITH days AS (
            SELECT store_key, prod_key, cal_dt, coalesce(bool_or(out_of_stock_flg = 1), false) AS is_out
            FROM retail_inventory WHERE {NON_NULL_KEYS_FILTER} GROUP BY ALL)
        SELECT store_key, prod_key, today.cal_dt, tomorrow.is_out AS out_next_day
        FROM days today JOIN days tomorrow USING (store_key, prod_key)
        WHERE tomorrow.cal_dt = today.cal_dt + 1 AND NOT today.is_out AND today.cal_dt >= '2023-07-24'"""
    scored = result.toArrow()
    assert_same_rows(scored.drop_columns("risk"), run_sql(expected_sql, medium_tables))

    risk = scored["risk"].to_numpy()
    is_stockout = scored["out_next_day"].to_numpy()
    assert 0 <= risk.min() and risk.max() <= 1
    assert (
        1 + np.sign(risk[is_stockout, None] - risk[~is_stockout])
    ).mean() / 2 >= 0.75
    assert 0.5 <= risk.mean() / is_stockout.mean() <= 2

    # Keep only the keys of tomorrow's rows, so today's rows are still scored but no future values leak.
    today = date(2023, 7, 24)
    sales, inventory = load_inputs_as_of(spark, medium_tables, today)
    next_day_df = read_retail(spark, medium_tables, "inventory")[0].filter(
        F.col("cal_dt") == today + timedelta(days=1)
    )
    masked_df = inventory.unionByName(
        next_day_df.select("store_key", "prod_key", "cal_dt"), allowMissingColumns=True
    )
    point_in_time_df = score_risk(sales, masked_df, today).drop("out_next_day")
    assert_same_rows(
        point_in_time_df.toArrow(),
        result.filter(F.col("cal_dt") == today).drop("out_next_day").toArrow(),
    )


def test_stockout_risk_defaults_to_one_half_without_history(spark):
    inventory = [
        stock(inventory_on_hand_qty=None),
        stock(cal_dt=DAY + timedelta(days=1), out_of_stock_flg=1),
    ]
    result = score_risk(
        table(spark, "retail_sales", []),
        table(spark, "retail_inventory", inventory * 2),
        DAY,
    )
    assert to_multiset(result) == to_multiset([(1, 1, DAY, True, 0.5)])


def test_stockout_risk_separates_low_and_high_stock_with_few_examples(spark):
    inventory = []
    for key, on_hand in enumerate([1, 1, 1, 90, 90, 90]):
        for day in (DAY - timedelta(days=40), DAY):
            inventory.append(
                stock(prod_key=key, cal_dt=day, inventory_on_hand_qty=on_hand)
            )
            inventory.append(
                stock(
                    prod_key=key,
                    cal_dt=day + timedelta(days=1),
                    out_of_stock_flg=int(on_hand == 1),
                )
            )
    result = score_risk(
        table(spark, "retail_sales", []),
        table(spark, "retail_inventory", inventory),
        DAY,
    ).collect()
    assert len(result) == 6 and all(
        (row.risk > 0.5) == row.out_next_day for row in result
    )


def test_elasticity_controls_for_store_fixed_effects(spark):
    sales = [
        sale(
            store_key=store,
            trans_dt=DAY - timedelta(days=day),
            sales_price=price,
            sales_qty=store**5 * 64 / price**2,
        )
        for store in (1, 2)
        for day, price in enumerate([store, 2 * store, 4 * store] * 5)
    ]
    assert fit_elasticities(table(spark, "retail_sales", sales)).collect() == [
        (1, 30, 2, pytest.approx(-2))
    ]


def test_segments_are_compact_and_assign_listings_to_nearest_centroid(
    spark, medium_tables
):
    weekday_shares_sql = ", ".join(
        f"avg((isodow(trans_dt) = {day})::INTEGER)" for day in range(1, 8)
    )
    expected_sql = f"""
        SELECT store_key, prod_key, count(*) AS line_count, [{weekday_shares_sql}] AS profile
        FROM retail_sales WHERE {NON_NULL_KEYS_FILTER} AND trans_dt IS NOT NULL GROUP BY ALL HAVING line_count >= 50 ORDER BY ALL"""
    expected = run_sql(expected_sql, medium_tables)
    result = (
        demand_segments(spark, medium_tables).orderBy("store_key", "prod_key").toArrow()
    )
    assert_same_rows(result.select(range(3)), expected.select(range(3)))

    profiles = np.array(expected["profile"].to_pylist())
    labels = result["segment_no"].to_numpy()
    assert list(dict.fromkeys(labels)) == [1, 2, 3]
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3)]
    )
    distances = np.linalg.norm(profiles - centroids[labels - 1], axis=1)
    assert result["centre_distance"].to_numpy() == pytest.approx(distances)
    assert (
        distances
        <= np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1) + 0.005
    ).all()
    assert (distances**2).sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(("weekdays", "expected"), [([], []), ([3, 0, 3], [1, 2, 1])])
def test_few_distinct_profiles_yield_one_segment_per_profile(spark, weekdays, expected):
    sales = [
        sale(prod_key=key, trans_dt=DAY - timedelta(days=day))
        for key, day in enumerate(weekdays)
    ]
    result = segment_listings(
        table(spark, "retail_sales", [*sales, sale(trans_dt=None)]), min_lines=1
    )
    assert to_multiset(
        result, "prod_key", "segment_no", "centre_distance"
    ) == to_multiset((*pair, 0) for pair in enumerate(expected))
