"""Date ranges and business settings for the standard reports."""

from datetime import date

from tallybook.sources.events import DayRange

# A reporting year closes on 30 December.
YEAR_2020 = DayRange(date(2020, 1, 1), date(2020, 12, 30))
YEAR_2021 = DayRange(date(2021, 1, 1), date(2021, 12, 30))
FIRST_DAYS_OF_2021 = DayRange(date(2021, 1, 1), date(2021, 1, 5))
HOLIDAY_SEASON = DayRange(date(2020, 12, 15), date(2021, 1, 15))

# The daily totals backfill runs up to each cutoff date in order, then processes the remaining shards.
BACKFILL_CUTOFF_DATES = (date(2020, 11, 30), date(2020, 12, 31))

# Models are trained on data before this month and evaluated on this month.
HOLDOUT_MONTH = DayRange(date(2021, 1, 1), date(2021, 1, 31))
FIRST_CHURN_TEST_MONTH = date(2022, 10, 1)
SALES_FORECAST_MONTH = date(2022, 12, 1)
FIRST_SALES_DATE = date(2021, 7, 1)

REPORT_TIME_ZONE = "America/Chicago"
RETENTION_WEEKS = 14
TRACKED_COHORT_MONTH = date(2022, 3, 1)
SUMMER_COHORT_MONTH = date(2022, 6, 1)

# Start position of the campaign tag in an ad URL with the standard prefix.
TAG_POSITION = 49
RUN_DISTANCE = 4000
HEAVY_VISITOR_SHARE = 0.01

# Regexes over event codes: view (V), cart (C), begin checkout (B), shipping (S), payment (Y) and purchase (P).
SHOPPING_PATTERNS = {
    "full_path": "V+C[VC]*B+S+Y+P",
    "back_to_browsing": "C+V+",
    "left_checkout": "B[BSY]*$",
}
