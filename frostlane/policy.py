"""Business constants. Jobs take them as default arguments and never read the current date."""

from datetime import date, datetime, time, timezone
from decimal import Decimal

# Date of the warehouse extract. Ages and delays are measured as of the start of this day, in UTC.
REPORTING_DATE = date(2026, 7, 16)
REPORTING_INSTANT = datetime.combine(REPORTING_DATE, time.min, timezone.utc)

# The first day of the reporting year; earlier data is considered historical.
REPORTING_YEAR_START = date(2026, 1, 1)

# The first day of operations that the warehouse covers.
FIRST_OPERATING_DAY = date(2025, 1, 1)

# A reading strictly more than this many degrees from its shipment's target is an excursion.
TOLERANCE_C = Decimal(3)

# Readings ingested more than this many hours after being recorded are excluded from the daily log.
MAX_UPLOAD_DELAY_HOURS = 48

# Target temperature by cargo type. Other cargo types are not temperature-controlled.
TARGET_BY_CARGO_C = {"FRESH_PRODUCE": 4, "FROZEN_FOOD": -18, "DAIRY": 2, "MEAT": -2}

# Sensor samples planned for each temperature-controlled trip.
SAMPLES_PER_TRIP = 15

# Days from delivery to the invoice date and to the due date, respectively.
INVOICE_AFTER_DAYS = 1
DUE_AFTER_DAYS = 31

# Maximum allowed difference between the invoiced amount and the agreed revenue.
BILLING_TOLERANCE = Decimal("0.01")
