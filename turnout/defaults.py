"""Default dates and timestamps for the named queries.

No job reads the wall clock, so every run can be reproduced from its arguments.
"""

from datetime import UTC, date, datetime

AS_OF = datetime(2024, 1, 1, 11, 30, tzinfo=UTC)
BACKFILL_DAY = date(2024, 1, 1)
LOADER_START = datetime(2023, 12, 31, tzinfo=UTC)
RECOMMENDER_CUTOFF = datetime(2023, 12, 31, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
