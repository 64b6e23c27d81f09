"""Default dates for the queries."""

from datetime import date

FIRST_FILED_DAY = date(2025, 1, 1)
LAST_FILED_DAY = date(2025, 11, 13)

# Date range of the unprocessed inbox data.
RUN_DAY = date(2025, 11, 14)
LAST_INBOX_DAY = date(2026, 1, 31)

# Start dates of the last complete month of data and of the current month.
LAST_COMPLETE_MONTH = date(2025, 10, 1)
CURRENT_MONTH = date(2025, 11, 1)

PARTIALLY_WRITTEN_DAY = date(2025, 8, 19)
