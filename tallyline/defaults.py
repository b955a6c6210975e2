"""Default parameters for the reports, streams and models."""

from datetime import date

GENRE = "Fantasy"
TOP_MOVIES = 100
TOP_CATEGORIES = 10
# Allowed lateness: a rating can miss one monthly delivery and still count towards its event date.
MAX_DAYS_LATE = 62
RETENTION_DAYS = 365

# Dates used by the functions in `queries`. Jobs and plans take them as arguments.
FALLBACK_DATE = date(2024, 1, 2)
TRAINING_CUTOFF = date(2023, 11, 1)
FORECAST_START = date(2023, 12, 4)
