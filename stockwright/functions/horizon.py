"""SQL expressions for the planning horizon: numbered buckets for this month and the next 18."""

from datetime import date

MONTHS_AHEAD = 18
KEY_MONTHS_BACK = 12
BUCKETS = range(MONTHS_AHEAD + 1)
MONTH_COLUMNS = [f"m{bucket:02d}" for bucket in BUCKETS]

# Label of bucket 0 in exported files; later buckets append "+n".
CURRENT_MONTH_LABEL = "Current_Month"


def day(value: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{value:%Y-%m-%d}'"


def horizon_end(as_of: date) -> str:
    """Build an expression for the last day of the final bucket."""
    return f"last_day(add_months({day(as_of)}, {MONTHS_AHEAD}))"


def in_horizon(column: str, as_of: date) -> str:
    """Build a predicate for dates up to the end of the horizon.

    Unlike a filter on the bucket, this can be pushed down to the scan.
    """
    return f"{column} <= {horizon_end(as_of)}"


def in_key_window(column: str, as_of: date) -> str:
    """Build a predicate for dates from 12 months before ``as_of`` to 18 months after, inclusive."""
    start_date = f"add_months({day(as_of)}, -{KEY_MONTHS_BACK})"
    end_date = f"add_months({day(as_of)}, {MONTHS_AHEAD})"
    return f"({column} >= {start_date} AND {column} <= {end_date})"


def months_after(column: str, as_of: date) -> str:
    """Build an expression for the calendar month offset from ``as_of``; negative for past months."""
    return f"(year({column}) * 12 + month({column}) - {as_of.year * 12 + as_of.month})"


def month_bucket(column: str, as_of: date) -> str:
    """Map a date to its bucket: 0 for this month and backlog, 1..18 for later months, else null."""
    return f"IF({in_horizon(column, as_of)}, greatest({months_after(column, as_of)}, 0), NULL)"


def bucket_start(bucket: str | int, as_of: date) -> str:
    """Build an expression for the first day of a bucket's calendar month."""
    return f"add_months({day(as_of.replace(day=1))}, {bucket})"


def bucket_label(bucket: str) -> str:
    """Build an expression for the bucket label used by external systems."""
    return f"concat('{CURRENT_MONTH_LABEL}', IF({bucket} = 0, '', concat('+', string({bucket}))))"
