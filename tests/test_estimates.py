"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest

from sparkmart.functions.dates import HOUR_MS
from sparkmart.plans.fleet.speeds import approx_speed_percentiles
from sparkmart.plans.quality.profile import approx_column_profile, profile_columns
from sparkmart.plans.sales.baskets import approx_basket_counts
from sparkmart.streaming.sales import TRACKED_PRODUCTS, approx_frequent_products
from tests.builders import DAY, MORNING_MS, make_df, report, sale, write_table


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory, messy_tables):
    """Extend ``messy_tables`` with enough rows to exceed every sketch's capacity and force approximation."""
    rng = Random(3)
    data_dir = tmp_path_factory.mktemp("crowded")
    product_keys = [key for key in range(20, 50) for _ in range(key * 7)] + list(
        range(100, 100 + 7 * TRACKED_PRODUCTS)
    )
    rng.shuffle(product_keys)
    sales = [
        sale(
            trans_id=rng.randint(1, 40_000),
            prod_key=key,
            trans_dt=DAY - timedelta(days=rng.randint(0, 13)),
            sales_amt=rng.randint(1, 10**6) / 100,
        )
        for key in product_keys
    ]
    reports = [
        report(
            10_000 + i,
            kph=rng.randint(0, 120),
            secs_since_report=i,
            event_time=MORNING_MS + i,
        )
        for i in range(20_000)
    ]
    for name, rows in {
        "retail_sales": sales,
        "bus_status": reports,
        "retail_inventory": [],
    }.items():
        write_table(data_dir, name, read_rows(messy_tables, name) + rows)
    return str(data_dir)


def is_approx_quantile(estimate, values, quantile):
    """Return whether ``estimate`` occurs in ``values`` within 1% rank error of ``quantile``."""
    min_rank = math.floor((quantile - 0.01) * len(values))
    max_rank = math.ceil((quantile + 0.01) * len(values))
    return estimate in sorted(values)[max(min_rank - 1, 0) : max_rank]


def test_approx_basket_counts_at_every_grouping_level(spark, crowded_tables):
    baskets = defaultdict(list)
    for row in read_rows(crowded_tables, "retail_sales"):
        store, day = row["store_key"], row["trans_dt"]
        if None not in (store, day, row["trans_id"]):
            week = day - timedelta(days=day.weekday())
            grouping_sets = {
                "store_week": (store, week),
                "store": (store, None),
                "week": (None, week),
                "all": (None, None),
            }
            for level, keys in grouping_sets.items():
                baskets[(level, *keys)].append(row["trans_id"])

    actual = approx_basket_counts(spark, crowded_tables).collect()
    assert Counter(row[:4] for row in actual) == {
        (*group, len(ids)): 1 for group, ids in baskets.items()
    }
    assert all(
        row.baskets == pytest.approx(len(set(baskets[row[:3]])), rel=0.05, abs=2)
        for row in actual
    )


def test_approx_speed_percentiles(spark, crowded_tables):
    groups = defaultdict(list)
    for row in read_rows(crowded_tables, "bus_status"):
        if (row["event_time"] or 0) > 0 and 0 <= row["kph"] <= 120:
            groups[row["route_id"], row["event_time"] // HOUR_MS % 24].append(
                (row["kph"], row["secs_since_report"])
            )

    actual = approx_speed_percentiles(spark, crowded_tables).collect()
    assert Counter(row[:3] for row in actual) == {
        (*group, len(rows)): 1 for group, rows in groups.items()
    }
    for row in actual:
        speeds, ages = zip(*groups[row[:2]])
        assert all(
            is_approx_quantile(row[f"kph_p{percentile}"], speeds, percentile / 100)
            for percentile in (50, 85, 95)
        )
        assert is_approx_quantile(row.age_p95, ages, 0.95)


def test_approx_frequent_products(spark, crowded_tables):
    sales = read_rows(crowded_tables, "retail_sales")
    line_counts = Counter(
        keys
        for row in sales
        if None not in (keys := (row["store_key"], row["prod_key"]))
    )
    store_line_counts = Counter(store for store, _ in line_counts.elements())

    def get_frequent_keys(min_support):
        return {
            keys
            for keys, count in line_counts.items()
            if count >= min_support * store_line_counts[keys[0]]
        }

    actual = approx_frequent_products(spark, crowded_tables).collect()
    assert (
        get_frequent_keys(0.01)
        <= {row[:2] for row in actual}
        <= get_frequent_keys(0.008)
    )
    for row in actual:
        assert row.store_lines == store_line_counts[row.store_key]
        assert (
            abs(row.estimated_lines - line_counts[row[:2]]) <= 0.002 * row.store_lines
        )


def test_approx_column_profile(spark, crowded_tables):
    actual = approx_column_profile(spark, crowded_tables).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 21
    for row in actual:
        column = pq.read_table(f"{crowded_tables}/{row.table_name}.parquet")[
            row.column_name
        ]
        values = column.drop_null().to_pylist()
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.05, abs=2)
        if values and "decimal" in str(column.type):
            assert (row.min_value, row.max_value) == (min(values), max(values))
            assert is_approx_quantile(row.median_value, values, 0.5)
        else:
            assert row[-3:] == (None, None, None)


@pytest.mark.parametrize("whole_part", ["1234567890123456", "-" + "9" * 36])
def test_median_preserves_digits_beyond_double_precision(spark, whole_part):
    rows = [
        (Decimal(f"{whole_part}.77"), Decimal(f"{whole_part}.{cents:02d}"))
        for cents in range(99)
    ]
    actual = profile_columns(
        make_df(spark, rows, "same decimal(38,2), rising decimal(38,2)"), "amounts"
    ).collect()
    assert [str(row.median_value) for row in actual] == [
        f"{whole_part}.77",
        f"{whole_part}.49",
    ]
