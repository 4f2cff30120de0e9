"""Planning dates and load timestamps.

Each run reads the clock once and passes the value on as a literal, so the date stays consistent
when a job crosses midnight or a task is retried.
"""

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

# Default planning date for queries, fixed so that calls without a date are reproducible.
# Scheduled entry points and the CLI default to today instead.
DEFAULT_AS_OF = date(2024, 1, 15)


def today(spark: SparkSession) -> date:
    """Return the current date in the session time zone."""
    return spark.sql("VALUES (current_date())").first()[0]


def now() -> datetime:
    """Return the current UTC timestamp."""
    return datetime.now(timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
