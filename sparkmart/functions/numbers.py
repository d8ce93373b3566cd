"""Arithmetic expressions that return the same result whether or not ANSI mode is enabled."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.schemas import AMOUNT

# Amounts up to this many cents can be multiplied by 200 and still be represented exactly as a double.
_EXACT_CENTS_LIMIT = 1e13


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return zero_if_null(F.sum(value))


def totals(*col_names: str) -> list[Column]:
    """Apply ``total`` to each column, preserving its name."""
    return [total(name).alias(name) for name in col_names]


def integer_divide(value: Column | str, divisor: int) -> Column:
    """Perform integer division, truncating towards zero."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null for a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null unless the denominator is positive."""
    return F.when(as_column(denominator) > 0, safe_divide(numerator, denominator))


def times(amount: Column | str, count: Column | str) -> Column:
    """Multiply ``amount`` by ``count``; null on overflow. The common count of 1 skips the decimal multiplication."""
    return F.when(as_column(count) == 1, as_column(amount)).otherwise(
        F.try_multiply(amount, count)
    )


def money_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts exactly and round half away from zero to two decimal places; null for a zero denominator."""
    numerator, denominator = as_column(numerator), as_column(denominator)

    # Fast path: high-precision decimal division is very slow, so divide typical amounts as whole cents.
    a, b = (F.rint(amount.cast("double") * 100) for amount in (numerator, denominator))
    cents = F.signum(a * b).cast("long") * F.floor(
        F.try_divide(200 * F.abs(a) + F.abs(b), 2 * F.abs(b))
    )
    fast_ratio = (cents * F.lit(Decimal("0.01"))).cast(AMOUNT)

    # Avoid double rounding: decimal division rounds to six places first, which would turn 0.0049996 into 0.01.
    # Subtracting the remainder beforehand truncates the quotient to whole thousandths, which round correctly.
    thousandths = F.try_multiply(numerator, F.lit(1000))
    divisible = thousandths - F.try_mod(thousandths, denominator)
    decimal_ratio = F.round(F.try_divide(divisible, denominator) / 1000, 2).try_cast(
        AMOUNT
    )
    return F.when(F.abs(a) + F.abs(b) >= _EXACT_CENTS_LIMIT, decimal_ratio).otherwise(
        fast_ratio
    )


def in_stock_percentage(
    out_of_stock_count: Column | str, observed_count: Column | str
) -> Column:
    """Return the percentage of stock observations not flagged as out of stock; null if there are no observations."""
    return 100 * (1 - safe_divide(out_of_stock_count, observed_count))
