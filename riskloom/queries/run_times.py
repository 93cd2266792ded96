"""Fixed run timestamps and schedules used by the built-in queries."""

from datetime import datetime, timedelta

from riskloom.functions.times import RunSchedule

RUN_TIME = datetime(2025, 2, 1)
DAILY_RUNS = RunSchedule(first=datetime(2024, 11, 2), last=RUN_TIME)
FIRST_LOADED_DAY = datetime(2024, 10, 31)
LAST_EXPORT_TIME = datetime(2025, 1, 31)
# A one-day step per line would exceed the supported date range at under a million lines.
EXPORT_STEP = timedelta(seconds=1)
EARLIER_BUILD_TIME = datetime(2025, 1, 15)
DECEMBER = (datetime(2024, 12, 1), datetime(2025, 1, 1))
AUDIT_START = datetime(2025, 1, 1)
