"""Test retail queries against hand-computed results on small inputs covering ties, nulls and boundary values."""

from datetime import date, timedelta

import pytest

from tests.builders import DAY, MORNING, to_csv_line, feed_lines, sale, stock
from tests.worked import Case, check_cases

MONDAY, JULY = date(2023, 7, 24), date(2023, 7, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Sunday, 30 July 2023."""
    return DAY + timedelta(days=offset)


def sold(offset=0, qty=1, amt=10, **overrides):
    return sale(trans_dt=day(offset), sales_qty=qty, sales_amt=amt, **overrides)


def build_inventory_row(offset=0, on_hand=5, flag=0, on_order=None, **overrides):
    quantities = {"inventory_on_hand_qty": on_hand, "inventory_on_order_qty": on_order}
    return stock(cal_dt=day(offset), out_of_stock_flg=flag, **quantities, **overrides)


def landed(key, size_bytes=1, offset_hours=0, bucket="b"):
    modified_at = MORNING + timedelta(hours=offset_hours)
    return {
        "bucket_name": bucket,
        "object_key": key,
        "size_bytes": size_bytes,
        "modified_at": modified_at,
    }


def build_snapshot_lines(feed, offset, *rows):
    return feed_lines(
        f"{feed}_{day(offset)}.csv",
        "header",
        *(to_csv_line(feed, row) for row in rows),
        "malformed",
    )


def baskets(*basket_items):
    return [
        sale(trans_id=trans_id, prod_key=key)
        for trans_id, prod_keys in enumerate(basket_items)
        for key in prod_keys
    ]


CASES = {
    "basket_pairs": Case(
        "prod_a prod_b pair_baskets a_baskets b_baskets confidence lift",
        [(1, 2, 5, 9, 6, 5 / 9, 5 * 10 / 54)],
        retail_sales=baskets(*[(1, 2, 2)] * 5, *[(1, 3)] * 4, (2,), (None,))
        + [sale(trans_id=None)],
    ),
    "frequent_itemsets": Case(
        "itemset item_count basket_count",
        [("2", 1, 21), ("10", 1, 20), ("2,10", 2, 20)],
        retail_sales=baskets(*[(10, 2, 3, 3)] * 19, (10, 2), (2,)),
    ),
    "brand_margin_quarterly": Case(
        "brand yr_qtr_num products sales_amt sales_mgrn margin_rate mismatched_lines",
        [("äb", 20232, 1, 20, 7, 0.35, 1), (None, None, 0, 0, 0, None, 0)],
        retail_sales=[
            *(sold(sales_cost=6, sales_mgrn=margin) for margin in (4, 3)),
            sold(1, amt=None, prod_key=None),
        ],
        retail_product=[
            {"prod_key": 1, "brand_name": name} for name in (" ÄB ", "öl", " ")
        ],
        retail_calendar=[
            {"cal_dt": DAY, "yr_qtr_num": quarter} for quarter in (20233, 20232)
        ],
    ),
    "category_stock_cube": Case(
        "rolled_up category_key promotion_flg row_count in_stock_percentage waste_qty",
        [
            (2, 4, True, 2, 50, 3),
            (2, 4, None, 1, None, 0),
            (3, 4, None, 3, 50, 3),
            (7, None, None, 3, 50, 3),
        ],
        where="rolled_up IN (2, 3, 7)",
        retail_inventory=[
            *(
                build_inventory_row(0, 5, flag, promotion_flg=True, waste_qty=1.5)
                for flag in (0, 1)
            ),
            build_inventory_row(flag=None),
        ],
        retail_product=[{"prod_key": 1, "category_key": key} for key in (None, 9, 4)],
    ),
    "delivery_postponements": Case(
        "cal_dt old_date new_date days_added on_order is_out_of_stock",
        [(day(1), day(5), day(8), 3, 12, True)],
        retail_inventory=[
            build_inventory_row(
                offset,
                flag=flag,
                on_order=on_order,
                next_delivery_dt=day(delivery_offset),
            )
            for offset, flag, on_order, delivery_offset in [
                (0, 0, 12, 5),
                (1, 1, 3, 8),
                (1, 0, 12, 4),
                (2, 0, 13, 9),
                (4, 0, 13, 10),
            ]
        ],
    ),
    "inventory_gap_fill": Case(
        "cal_dt on_hand counted_on days_stale",
        [
            (day(0), -1, day(0), 0),
            (day(1), -1, day(0), 1),
            (day(2), -1, day(0), 2),
            (day(3), 7, day(3), 0),
        ],
        retail_inventory=[
            build_inventory_row(0, -2),
            build_inventory_row(0, -1),
            build_inventory_row(1, None),
            build_inventory_row(3, 7),
            build_inventory_row(5, None),
        ],
    ),
    "join_coverage_audit": Case(
        "store_key fate line_count sales_amt joined_rows joined_amt",
        [
            (None, "null_key", 1, 10, 0, 0),
            (1, "multiplied", 2, 10, 4, 20),
            (1, "once", 1, 10, 1, 10),
            (1, "no_calendar", 1, 10, 0, 0),
            (1, "no_inventory", 1, 10, 0, 0),
        ],
        retail_sales=[
            sold(store_key=None),
            sold(amt=None),
            sold(),
            sold(1),
            sold(2),
            sold(3),
        ],
        retail_inventory=[
            build_inventory_row(),
            build_inventory_row(),
            build_inventory_row(1),
            build_inventory_row(2),
        ],
        retail_calendar=[{"cal_dt": day(0)}, {"cal_dt": day(1)}],
    ),
    "sales_inventory_join": Case(
        "inventory_on_hand_qty wk_num",
        [(on_hand, week) for on_hand in (1, 2) for week in (30, None)],
        retail_sales=[sold(), sold(1), sold(store_key=None)],
        retail_inventory=[
            build_inventory_row(0, 1),
            build_inventory_row(0, 2),
            build_inventory_row(1),
            build_inventory_row(store_key=None),
        ],
        retail_calendar=[{"cal_dt": DAY, "wk_num": week} for week in (30, None)],
    ),
    "product_abc_classes": Case(
        "prod_key revenue rank_no cumulative_share abc_class",
        [
            (1, 40, 1, 0.4, "A"),
            (2, 40, 2, 0.8, "A"),
            (3, 15, 3, 0.95, "B"),
            (4, 5, 4, 1, "C"),
        ],
        retail_sales=[
            sold(prod_key=key, amt=amt)
            for key, amt in [
                (2, 40),
                (1, 50),
                (1, -10),
                (3, 15),
                (4, 5),
                (5, 0),
                (None, 9),
            ]
        ],
    ),
    "promotion_lift": Case(
        "prod_key promo_days base_days promo_out_days base_out_days promo_mean_qty base_mean_qty lift",
        [(1, 1, 2, 1, 0, 6, 1.5, 4), (2, 0, 1, 0, 0, None, 0, None)],
        retail_inventory=[
            build_inventory_row(promotion_flg=True),
            build_inventory_row(flag=1),
            build_inventory_row(1),
            build_inventory_row(2),
            build_inventory_row(prod_key=2),
        ],
        retail_sales=[sold(0, 7), sold(0, -1), sold(1, 3), sold(3, 99)],
    ),
    "replenishment_list": Case(
        "prod_key stock_date on_hand on_order sold_28d weeks_of_supply order_qty",
        [(1, day(-1), 2, 1, 17, 2 / 4.25, 2)],
        retail_inventory=[
            build_inventory_row(-1, 2, on_order=1),
            build_inventory_row(-1, 2),
            build_inventory_row(0, None),
            build_inventory_row(1, 0),
        ]
        + [build_inventory_row(prod_key=2)],
        retail_sales=[
            sold(-27, 17),
            sold(-28, 99),
            sold(1, 99),
            sold(0, 20, prod_key=2),
        ],
    ),
    "sales_market_rollup": Case(
        "month_start level_name market_key store_key line_count baskets margin",
        [
            (JULY, "store", 3, 1, 1, 1, 6),
            (JULY, "store", None, 2, 2, 1, 20),
            (JULY, "all", None, None, 3, 1, 26),
        ]
        + [(JULY, level, 3, None, 1, 1, 6) for level in ("market", "submarket")]
        + [(JULY, level, None, None, 2, 1, 20) for level in ("market", "submarket")],
        retail_sales=[
            sold(sales_cost=4),
            sold(store_key=2),
            sold(store_key=2, trans_id=None),
            sale(trans_dt=None),
        ],
        retail_store=[{"store_key": 1, "market_key": key} for key in (None, 7, 3)],
    ),
    "sales_opening_stock": Case(
        "trans_dt counted_on opening_on_hand exceeds_stock",
        [
            (day(-400), None, None, None),
            (day(0), day(-400), 3, False),
            (day(1), day(0), 0, True),
            (day(2), day(0), 0, None),
        ],
        retail_inventory=[
            build_inventory_row(-400, 1),
            build_inventory_row(-400, 3),
            build_inventory_row(-1, None),
            build_inventory_row(0, 0),
        ],
        retail_sales=[sold(-400), sold(0, 3), sold(1), sold(2, None)],
    ),
    "sales_week_comparison": Case(
        "sales_amt previous_week_amt year_ago_amt trailing_4w_amt year_ratio",
        [
            (4, None, None, 4, None),
            (100, None, None, 100, None),
            (0, 100, None, 100, None),
            (20, None, 4, 20, 5),
        ],
        retail_sales=[
            sold(-364, amt=4),
            sold(-28, amt=100),
            sold(-27, amt=None),
            sold(-6),
            sold(0),
        ],
    ),
    "top_products_weekly": Case(
        "week_start rank_no prod_key prod_name revenue_share",
        [
            (MONDAY, 1, 6, "Z", 0.5),
            *((MONDAY, key + 1, key, None, 0.1) for key in range(1, 5)),
        ],
        retail_sales=[
            *(sold(prod_key=key) for key in range(1, 7)),
            sold(-6, amt=40, prod_key=6),
        ],
        retail_product=[
            {"prod_key": 6, "prod_name": name} for name in ("a", "Z", None)
        ],
    ),
    "stream_weekly_sales": Case(
        "yr_wk_num category_key line_count sales_qty sales_amt sales_cost avg_price",
        [(202330, 2, 2, 4, 10, 0, 2.5), (None, None, 1, 0, 10, 0, None)],
        retail_sales=[sold(0, 3), sold(amt=None), sold(1, 0, prod_key=8)],
        retail_product=[{"prod_key": 1, "category_key": key} for key in (5, 2)],
        retail_calendar=[
            {"cal_dt": DAY, "yr_wk_num": week} for week in (202331, 202330)
        ],
    ),
    "stock_flow_reconciliation": Case(
        "month_start checked_days sold_qty waste_qty received_qty lost_qty",
        [(JULY, 1, 2, 1, 0, 3), (date(2023, 8, 1), 1, 0, 0, 16, 0)],
        retail_inventory=[
            build_inventory_row(0, 10),
            build_inventory_row(1, 4),
            build_inventory_row(1, 3, waste_qty=1),
            build_inventory_row(2, 20),
            build_inventory_row(4, 0),
        ],
        retail_sales=[sold(0, 9), sold(1, 3), sold(1, -1)],
    ),
    "stock_transfer_candidates": Case(
        "store_key donor_store_key donor_on_hand distance_km",
        [(1, 2, 5, 111.194927), (9, None, None, None)],
        retail_inventory=[
            build_inventory_row(0, on_hand, flag, store_key=key)
            for key, on_hand, flag in [
                (1, 0, 1),
                (3, 5, 0),
                (2, 5, 0),
                (4, 0, 0),
                (9, 5, 1),
            ]
        ],
        retail_store=[
            {"store_key": key, "latitude": 0, "longitude": lon}
            for key, lon in enumerate([0, 1, -1, 0], 1)
        ],
    ),
    "stockout_episodes": Case(
        "start_date end_date day_count ended_by had_order",
        [
            (day(0), day(1), 2, "unknown", True),
            (day(3), day(3), 1, "restocked", False),
            (day(5), day(5), 1, "unknown", False),
        ],
        retail_inventory=[build_inventory_row(on_order=6)]
        + [
            build_inventory_row(offset, flag=flag)
            for offset, flag in [
                (0, 1),
                (1, 1),
                (1, 1),
                (3, 1),
                (4, 0),
                (5, 1),
                (6, None),
            ]
        ],
    ),
    "stockout_lost_sales": Case(
        "cal_dt actual_amt baseline_days expected_amt lost_amt",
        [
            (day(-40), 0, 0, None, None),
            (day(0), 1, 2, 5.01, 4.01),
            (day(1), 10, 1, 0, 0),
        ],
        retail_inventory=[
            build_inventory_row(offset, flag=int(offset in (-40, 0, 1)))
            for offset in (-40, -29, -28, -1, 0, 1)
        ],
        retail_sales=[
            sold(-29, amt=900),
            sold(-28, amt=10.01),
            sold(0, amt=1),
            sold(1),
        ],
    ),
    "weekly_stock_position": Case(
        "week_start sales_qty stock_days out_of_stock_days closing_on_hand closing_on_order weeks_of_supply",
        [(MONDAY, 4, 2, 1, 6, 9, 1.5), (day(1), 1, 0, 0, None, None, None)],
        retail_inventory=[
            build_inventory_row(-1, 6),
            build_inventory_row(-1, 2, on_order=9),
            build_inventory_row(0, None, flag=1, on_order=1),
        ],
        retail_sales=[sold(-6, 2), sold(-6, 2), sold(1)],
    ),
    "warehouse_key_audit": Case(
        "row_count surplus_copies null_key_rows repeated_keys conflicting_keys unknown_store_rows unknown_product_rows",
        [(5, 1, 1, 2, 1, 1, 4), (1, 0, 0, 0, 0, None, None)],
        where="row_count > 0",
        retail_sales=[
            sold(),
            sold(),
            sold(trans_id=2),
            sold(trans_id=2, store_key=8),
            sold(prod_key=None),
        ],
        retail_store=[{"store_key": 1}],
    ),
    "landing_listing": Case(
        "table_name file_date date_form",
        [
            ("a_b", DAY, "iso"),
            ("sales", day(2), "unpadded"),
            ("sales", DAY, "compact"),
            *[(None, None, None)] * 4,
        ],
        landing_objects=[
            landed(f"{name}.csv")
            for name in (
                "a_b_2023-07-30",
                "sales_2023-08-1",
                "sales_20230730",
                "Sales_2023-07-30",
                "sales_2023-02-29",
            )
        ]
        + [landed("x/sales_2023-07-30.csv"), landed("sales_2023-07-30.csv.tmp")],
    ),
    "feed_completeness": Case(
        "file_date feeds_present is_ready empty_files total_bytes",
        [(day(2), 0, False, 0, 0), (day(3), 2, False, 1, 7)],
        where="file_date >= '2023-08-01'",
        landing_objects=[
            landed(f"{name}_{day(3)}.csv", size_bytes)
            for name, size_bytes in [("sales", 0), ("store", 7), ("x", 5)]
        ]
        + [landed(f"sales_{day(4)}.csv")],
    ),
    "missing_feeds": Case(
        "expected_key last_landed_date",
        [
            ("sales_2023-07-13.csv", JULY),
            ("store_2023-07-13.csv", None),
            ("store_2023-07-14.csv", None),
        ],
        where="feed LIKE 's%' AND file_date <= '2023-07-14'",
        landing_objects=[
            landed(f"sales_{JULY}.csv"),
            landed("sales_2023-07-14.csv", 0),
            landed("store_20230713.csv"),
        ],
    ),
    "feed_manifest": Case(
        "table_name location size_bytes versions",
        [("price_list", f"b/price_list_{DAY}.csv", 3, 2)],
        landing_objects=[
            landed(f"price_list_{file_date}.csv", *args)
            for file_date, *args in [(DAY, 3, 0), (day(-1), 4, 9)]
        ]
        + [landed("price_list_2023-09-31.csv")],
    ),
    "stream_feed_ready": Case(
        "bucket_name last_feed is_late",
        [("early", "store", False), ("late", "store", True)],
        landing_objects=[
            landed(f"{feed}_{MORNING.date()}.csv", 0, offset_hours, bucket)
            for bucket, offset_hours, missing_feed in [
                ("early", 17.999, ""),
                ("late", 18, ""),
                ("short", 0, "sales"),
            ]
            for feed in ("calendar", "inventory", "product", "sales", "store")
            if feed != missing_feed
        ],
    ),
    "snapshot_diff": Case(
        "trans_dt sales_amt old_copies new_copies change_type",
        [
            (day(-1), 10, 2, 1, "removed"),
            (day(-1), 11, 0, 1, "backdated"),
            (DAY, 10, 0, 1, "new_day"),
        ],
        feed_lines=build_snapshot_lines("sales", -1, sold(-1), sold(-1), {})
        + build_snapshot_lines("sales", 0, {}, sold(-1), sold(-1, amt=11), sold()),
    ),
    "product_history": Case(
        "version_no prod_name valid_from valid_to",
        [
            (1, "tea", day(0), day(2)),
            (2, "Tea", day(2), day(5)),
            (3, "Tea", day(6), None),
        ],
        feed_lines=[
            line
            for offset, names in {
                0: ["tea"],
                1: ["x", "tea"],
                2: ["Tea"],
                5: [],
                6: ["Tea"],
            }.items()
            for line in build_snapshot_lines(
                "product",
                offset,
                *({"prod_key": 1, "prod_name": name} for name in names),
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def retail_cases(request, spark, tmp_path_factory):
    yield from check_cases(request, spark, CASES, tmp_path_factory.mktemp("retail"))


@pytest.mark.parametrize("case", CASES)
def test_query_returns_expected_rows(retail_cases, case):
    retail_cases[case].result()
