"""Default reporting period and cutoff dates for the queries."""

from datetime import date

LAST_MONTH = date(2024, 3, 1)
REPORT_MONTH = LAST_MONTH.month

# Retention cutoff for rooms: the start of the six-month reporting period.
KEEP_FROM = date(2023, 10, 1)

# Training cutoffs: models are trained on chats before these dates.
PREDICT_FROM = date(2024, 1, 1)
FORECAST_FROM = date(2024, 3, 4)
