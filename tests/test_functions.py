from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkmart.functions.csv_fields import has_valid_quoting, split_fields, strict_cast
from sparkmart.functions.dates import (
    DAY_MS,
    epoch_ms_to_timestamp,
    parse_date,
    utc_date,
    utc_hour,
    week_start,
)
from sparkmart.functions.file_names import file_name, parse_file_name
from sparkmart.functions.geo import distance_km
from sparkmart.functions.numbers import money_ratio, safe_divide
from sparkmart.schemas import AMOUNT, BOOLEAN, DATE, INT, TEXT
from tests.builders import make_df


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate ``expression`` over a ``value`` column of ``inputs`` and return a dict of input to result."""
    result_df = make_df(
        spark, [(value,) for value in inputs], f"value {data_type}"
    ).select("value", expression)
    return dict(result_df.collect())


def test_split_fields_strips_only_quoting(spark):
    expected = {
        "a, b ,": ["a", " b ", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'back\\,"slash\\"': ["back\\", "slash\\"],
        "": [""],
    }
    assert evaluate(spark, split_fields(F.col("value")), expected) == expected


def test_quoting_validation_handles_any_line_length(spark):
    long_field = '"' + 'x"",' * 100_000
    expected = {'1,"a"': True, '1,"a': False, long_field + '"': True, long_field: False}
    expected |= {
        '"a"b': True,
        '1,Tea "Gold" 5,2': True,
        '"a,b"c,d': True,
        'a"b,"c': False,
        '"a""': False,
    }
    assert evaluate(spark, has_valid_quoting(F.col("value")), expected) == expected


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (INT, {"-7": -7, "007": 7}, ["+7", " 7", "7\n", "7.0", "2147483648", "٧"]),
        (
            AMOUNT,
            {"2": Decimal(2), "-0.25": Decimal("-0.25")},
            ["0.125", ".5", "1.", "1e2", "9" * 37],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-7-1", "2023-07-01T00", "0000-01-01"],
        ),
        (BOOLEAN, {"true": True, "false": False}, ["TRUE", "1", "yes"]),
        (TEXT, {" x ": " x "}, []),
    ],
)
def test_strict_cast_accepts_only_exact_formats(spark, kind, accepted, refused):
    expected = accepted | dict.fromkeys(["", *refused])
    assert evaluate(spark, strict_cast(F.col("value"), kind), expected) == expected


def test_parse_file_name_requires_full_match(spark):
    day = date(2023, 8, 1)
    expected = {
        file_name("sales", day): ("sales", day, "iso"),
        file_name("price_list", day, compact=True): ("price_list", day, "compact"),
        "sales_2023-08-1.csv": ("sales", day, "unpadded"),
        "sales_2023-8-01.csv": None,
        "sales_2023-0801.csv": None,
        "sales_2023-06-31.csv": None,
        "Sales_2023-08-01.csv": None,
        "in/sales_2023-08-01.csv": None,
        "sales_2023-08-01.csv\n": None,
    }
    assert evaluate(spark, parse_file_name("value"), expected) == expected


def test_parse_date_ignores_surrounding_whitespace():
    assert (
        parse_date(" 2023-07-30\n")
        == parse_date(datetime(2023, 7, 30, 12))
        == date(2023, 7, 30)
    )
    with pytest.raises(ValueError):
        parse_date("../2023-07-30")


def test_date_parts_use_utc(spark):
    date_parts = F.struct(
        utc_date("value"), utc_hour("value"), week_start(utc_date("value"))
    )
    expected = {
        4 * DAY_MS - 1: (date(1970, 1, 4), 23, date(1969, 12, 29)),
        4 * DAY_MS: (date(1970, 1, 5), 0, date(1970, 1, 5)),
    }
    assert evaluate(spark, date_parts, expected, "long") == expected


def test_out_of_range_epoch_ms_returns_null(spark):
    assert evaluate(
        spark, F.unix_millis(epoch_ms_to_timestamp("value")), [-1, 2**62], "long"
    ) == {-1: -1, 2**62: None}


def test_money_ratio_rounds_once_half_away_from_zero(spark):
    cases = [
        ("0.01", "2", "0.01"),
        ("-0.01", "2", "-0.01"),
        ("499.96", "100000", "0.00"),
        ("10", "-3", "-3.33"),
    ]
    cases += [
        ("2.01", "2", "1.01"),
        ("0", "-3", "0"),
        ("99999999989.99", "2", "49999999995.00"),
        ("1", "0", None),
    ]
    rows = [
        (Decimal(a) * scale, Decimal(b) * scale, expected and Decimal(expected))
        for a, b, expected in cases
        for scale in (1, 10**15)
    ]
    df = make_df(
        spark, rows, "a decimal(38,2), b decimal(38,2), expected decimal(38,2)"
    )
    for actual, expected, quotient in df.select(
        money_ratio("a", "b"), "expected", safe_divide("a", "b")
    ).collect():
        assert actual == expected
        assert (quotient is None) == (expected is None)


def test_distance_handles_antimeridian_and_antipodes(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (45.0, 9.0, 45.0, 9.0),
    ]
    distances_df = make_df(
        spark, pairs, "a double, b double, c double, d double"
    ).select(distance_km(*"abcd"))
    assert [row[0] for row in distances_df.collect()] == pytest.approx(
        [111.195, 20015.087, 0], abs=1e-3
    )
