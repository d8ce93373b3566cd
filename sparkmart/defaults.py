"""Default business dates for the built-in queries."""

from datetime import date, datetime, timezone

# The date whose snapshots are exported, checked and aggregated into metrics.
RUN_DATE = date(2023, 7, 30)

# Inclusive date range for which daily files are expected in every landing bucket.
FIRST_FEED_DATE = date(2023, 7, 13)
LAST_FEED_DATE = date(2023, 8, 2)

# Files requested by name for loading into the sales table, in order.
REQUESTED_FILES = (
    "sales_2023-07-31.csv.tmp",
    "sales_2023-07-30.csv",
    "inventory_2023-07-29.csv",
    "sales_extra.csv",
    "sales_2023-07-29.csv",
    "sales_2023-07-31.csv.tmp",
)

# Target timestamp for point-in-time recovery of the status table from its change log.
RECOVERY_POINT = datetime(2023, 7, 28, 7, 0, tzinfo=timezone.utc)
