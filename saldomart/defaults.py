"""Default dates and labels for job arguments. The start date is also a session config option."""

from datetime import date

# The first posting date to load, and the lower bound of the date dimension.
START_DATE = date(2024, 1, 1)
# The new start date of a warehouse after old history is dropped.
MOVED_START_DATE = date(2025, 1, 1)
# The date of the full extract, and therefore the as-of date for open items.
EXTRACT_DATE = date(2026, 6, 30)
# The lookback window of an incremental run, in days before the run date.
WINDOW_DAYS = 14
# The catalog schema that exposes the mart to other sessions.
CATALOG_SCHEMA = "mart"

# Profit-and-loss layout labels: one at level 00 and four at level 0.
EBITDA = "EBITDA"
REVENUE = "A. Revenue"
PROJECT_COSTS = "B. Project costs"
PERSONNEL_COSTS = "C. Personnel costs"
OPERATING_COSTS = "D. Operating costs"
