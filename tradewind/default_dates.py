"""Default job dates, chosen to match the sample data. Scheduled runs should pass their own."""

from datetime import datetime

# Warehouse run times to replay. Each run processes the files that had landed by that time.
MERGE_RUNS = (datetime(2025, 2, 5), datetime(2025, 2, 7))
USER_SNAPSHOT_RUNS = (*MERGE_RUNS, datetime(2025, 2, 12))
REVIEW_SNAPSHOT_RUNS = (
    datetime(2024, 3, 1),
    datetime(2024, 10, 1),
    datetime(2025, 7, 1),
)

REVIEW_LOOKUP_TIME = datetime(2024, 7, 1, 2)
MESSAGE_EXPIRY = datetime(2025, 4, 10, 12)

# Training cutoffs: models train on data before these times and score the rest.
TRAINING_END = datetime(2025, 3, 24)
FIRST_FORECAST_DAY = TRAINING_END.date()
MARKETPLACE_TRAINING_END = datetime(2024, 9, 1)
