"""Default job dates. They never come from the system clock, so every run is reproducible."""

from datetime import date, datetime, time

from optionbook.functions.market_time import CLOSING_HOUR

BUSINESS_DAY = date(2026, 6, 19)
HOLDOUT_FROM = date(2026, 5, 1)

# In the market time zone, matching the timestamps in price documents.
RUN_TIME = datetime.combine(BUSINESS_DAY, time(CLOSING_HOUR))
