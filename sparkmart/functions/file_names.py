"""Build and parse landed file names of the form ``<table>_<date>.csv``."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.dates import ISO_DATE_PATTERN, YEAR_PATTERN
from sparkmart.schemas import FEEDS

# Date formats found in landing buckets. Only files with an ISO date count as deliveries.
DATE_FORMAT_PATTERNS = {
    "iso": ISO_DATE_PATTERN,
    "unpadded": YEAR_PATTERN + "-[0-9]{2}-[0-9]",
    "compact": YEAR_PATTERN + "[0-9]{4}",
}

_TABLE_NAME_PATTERN = "[a-z_]+"
_DELIVERY_FILE_PATTERN = rf"\A(?:{'|'.join(FEEDS)})_({ISO_DATE_PATTERN})\.csv\z"
_FILE_NAME_PARTS_PATTERN = (
    rf"\A({_TABLE_NAME_PATTERN})_([0-9]{{4}})-?([0-9]{{2}})-?([0-9]{{1,2}})\.csv\z"
)


def file_name(feed: str, snapshot_date: date, *, compact: bool = False) -> str:
    """Return the file name of a feed's snapshot for ``snapshot_date``."""
    return f"{feed}_{snapshot_date.isoformat().replace('-', '') if compact else snapshot_date.isoformat()}.csv"


def build_file_name_column(feed_col: Column | str, date_col: Column | str) -> Column:
    """Build the column expression equivalent of ``file_name``."""
    return F.concat(feed_col, F.lit("_"), F.concat_ws("", date_col), F.lit(".csv"))


def extract_delivery_date(col_name: str) -> Column:
    """Extract the date from a file name column; null unless it names one of the five feeds and a valid ISO date."""
    return F.regexp_extract(col_name, _DELIVERY_FILE_PATTERN, 1).try_cast("date")


def extract_delivery_feed(col_name: str) -> Column:
    """Extract the feed from a file name for which ``extract_delivery_date`` is not null."""
    return F.substring_index(col_name, "_", 1)


def parse_file_name(col_name: str) -> Column:
    """Parse the file name in column ``col_name`` into a struct of ``table_name``, ``file_date`` and ``date_form``.

    The result is null unless the entire name matches a known format and its date is valid.
    """
    name_col = F.col(col_name)
    date_format = F.coalesce(
        *(
            F.when(name_col.rlike(rf"\A{_TABLE_NAME_PATTERN}_{pattern}\.csv\z"), fmt)
            for fmt, pattern in DATE_FORMAT_PATTERNS.items()
        )
    )
    file_date = F.regexp_replace(
        name_col, _FILE_NAME_PARTS_PATTERN, "$2-$3-$4"
    ).try_cast("date")
    parts = F.struct(
        F.regexp_extract(name_col, _FILE_NAME_PARTS_PATTERN, 1).alias("table_name"),
        file_date.alias("file_date"),
        date_format.alias("date_form"),
    )
    return F.when(date_format.isNotNull() & file_date.isNotNull(), parts)
