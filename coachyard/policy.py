"""Company-wide constants that jobs use as defaults."""

from datetime import date

BUSINESS_DATE = date(2018, 2, 28)
SERVICE_YEARS = (2016, 2017)
FIRST_SERVICE_DAY = date(SERVICE_YEARS[0], 1, 1)
LAST_SERVICE_DAY = date(SERVICE_YEARS[-1], 12, 31)

HUB_CITY_ID = 1
MAX_FIRST_NAME_LENGTH = 20
LAST_SECOND_OF_DAY = 86_399

WORKING_DAY_IDS = (1, 2, 3, 4, 5)
WORKING_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
WEEKEND_DAYS = ("Saturday", "Sunday")
