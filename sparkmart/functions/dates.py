"""Date and time helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.numbers import integer_divide

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# There is no year 0000, although Spark would accept it.
YEAR_PATTERN = "(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"


def parse_date(value: date | str) -> date:
    """Parse a scheduler date argument: a date, or a ``yyyy-MM-dd`` string with optional surrounding whitespace."""
    return (
        date.fromisoformat(value.strip())
        if isinstance(value, str)
        else date(*value.timetuple()[:3])
    )


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def epoch_ms_to_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(epoch_ms, F.lit(1000)))


def floor_ms(timestamp: Column | str, step_ms: int) -> Column:
    """Convert a timestamp to epoch milliseconds, rounded down to a multiple of ``step_ms``."""
    epoch_ms = F.unix_millis(timestamp)
    return epoch_ms - F.pmod(epoch_ms, F.lit(step_ms))


def epoch_day(epoch_ms: Column | str) -> Column:
    """Convert non-negative epoch milliseconds to whole UTC days since the epoch."""
    return integer_divide(epoch_ms, DAY_MS)


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert non-negative epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(epoch_ms).try_cast("int"))


def utc_hour(epoch_ms: Column | str) -> Column:
    """Extract the UTC hour of day (0 to 23) from non-negative epoch milliseconds."""
    return (integer_divide(epoch_ms, HOUR_MS) % 24).cast("int")
