"""Default reporting periods for the built-in queries."""

from datetime import date

from growthledger.functions.days import DayRange

# The last complete business day in the source tables.
AS_OF = date(2024, 7, 14)

# From the service's first business day to the last complete one.
HISTORY = DayRange(date(2023, 12, 1), AS_OF)

# The six months covered by the report sheets.
REPORTING_PERIOD = DayRange(date(2024, 1, 1), date(2024, 6, 30))

# Dates with enough prior history for anomaly detection.
MONITORED_PERIOD = DayRange(date(2024, 1, 1), AS_OF)

# Grant dates for which the point job tracks the usage rate.
POINT_USAGE_PERIOD = DayRange(date(2023, 12, 15), date(2024, 7, 7))
