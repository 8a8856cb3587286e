"""The default reporting period for jobs. All times are UTC.

The period is fixed so that results are reproducible. The CLI shifts it to end at the current time.
"""

from datetime import datetime, timezone

QUARTER_START = datetime(2026, 7, 1)
AS_OF = datetime(2026, 10, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime in whole seconds, as the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
