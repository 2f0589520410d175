"""Default parameters for the built-in queries. Values are fixed to keep results reproducible."""

from datetime import UTC, date, datetime

NOW = datetime(2025, 3, 10, 6, tzinfo=UTC)
TODAY = NOW.date()
LAST_FLIGHT_DATE = date(2025, 4, 9)
FIRST_DIGEST_DATE = date(2025, 2, 9)
TRAINING_CUTOFF = date(2025, 3, 4)
CHAT_ID = 7000000001
