"""Default dates and random seed for the built-in queries.

No job reads the system clock, so all results are reproducible. Jobs take these values as arguments, and
the ``queries`` modules pass the defaults below unless ``as_of`` or ``seed`` is overridden.
"""

from datetime import date, datetime

TODAY = date(2026, 7, 1)
RUN_TIME = datetime(2026, 7, 1, 2, 0)
SEED = 42

# Historical nightly loads replayed by the incremental and time-travel queries.
FIRST_RUN = datetime(2024, 6, 30, 2, 0)
RECENT_RUNS = (datetime(2026, 5, 15, 2, 0), datetime(2026, 6, 15, 2, 0), RUN_TIME)
VEHICLE_MERGE_TIMES = (datetime(2026, 5, 1, 2, 0), *RECENT_RUNS)
STAR_REFRESH_TIMES = (
    datetime(2024, 8, 1, 2, 0),
    datetime(2025, 12, 15, 2, 0),
    RUN_TIME,
)
YEAR_START = datetime(2026, 1, 1)

# Time of the history audit and the as-of timestamps it queries.
AUDIT_TIME = datetime(2026, 7, 1, 12, 0)
RECOVERY_POINT = datetime(2026, 6, 10)
AUDIT_TIMESTAMPS = (
    datetime(2026, 5, 20),
    RECOVERY_POINT,
    datetime(2026, 6, 15, 2, 0),
    AUDIT_TIME,
)

# Train/test split dates: models are trained on earlier data and evaluated on the rest.
HOLDOUT_START = date(2026, 4, 1)
FORECAST_START = date(2026, 6, 3)
