"""Business constants shared across jobs."""

from datetime import datetime

BASE_CURRENCY = "KZT"
FOREIGN_CURRENCIES = ("USD", "EUR", "RUB")

# Default as-of time. Jobs never read the system clock, so reruns are deterministic.
REPORT_TIME = datetime(2024, 5, 31, 18)
REPORT_DATE = REPORT_TIME.date()

# Compliance thresholds: amount in the base currency, count per clock hour, interval between payments.
LARGE_AMOUNT_THRESHOLD = 5_000_000
MAX_TRANSACTIONS_PER_HOUR = 10
RAPID_INTERVAL_SECONDS = 60
