"""Default dates for the folder-level jobs.

They describe a single nightly run, with an extract taken on 1 January 2025 and a warehouse last
loaded in mid-November 2024. Scheduled runs pass their own dates.
"""

from datetime import date, datetime

LOAD_TIME = datetime(2025, 1, 1, 5)
REPORT_TIME = datetime(2025, 1, 1, 6)
WATERMARK = datetime(2024, 11, 1, 5)
REPLAYED_RUN_TIMES = (
    datetime(2024, 10, 1, 6),
    datetime(2024, 11, 1, 6),
    datetime(2024, 11, 1, 18),
    datetime(2024, 11, 15, 6),
    datetime(2024, 11, 15, 18),
)

# Earliest creation date fully covered by the extract.
EXTRACT_START = date(2024, 7, 1)
# Reference date for age and recency calculations.
AS_OF = date(2024, 11, 15)
# PII is erased for customers last active before this date.
ERASURE_CUTOFF = date(2023, 1, 1)

# Models are trained on data before these dates and evaluated on later data.
TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_CUTOFF = date(2024, 8, 1)
