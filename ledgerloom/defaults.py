"""Default reporting dates and periods for the built-in queries."""

from datetime import date

from ledgerloom.periods import Period

REPORT_DATE = date(2018, 2, 1)
MONTH = Period.reported_on(REPORT_DATE)
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
FORECAST_MONTH = QUARTER.months()[-1]
