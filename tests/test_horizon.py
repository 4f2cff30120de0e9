"""Test planning calendar expressions across the horizon for edge-case as-of dates."""

from datetime import date, timedelta

import pytest

from stockwright.functions.horizon import bucket_start, day, in_key_window, month_bucket
from tests.builders import shift_months
from tests.comparison import to_tuples

DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-08-31",
    "2025-02-28",
    "2022-08-30",
]


@pytest.mark.parametrize("as_of", [date.fromisoformat(text) for text in DATES], ids=str)
def test_buckets_and_key_window(spark, as_of):
    dates_df = spark.range(-400, 620).selectExpr(
        f"date_add({day(as_of)}, int(id)) AS due"
    )
    bucket = month_bucket("due", as_of)
    result_df = dates_df.selectExpr(
        "due", bucket, bucket_start(bucket, as_of), in_key_window("due", as_of)
    )

    month_starts = [shift_months(as_of.replace(day=1), months) for months in range(20)]
    expected = []
    for due in (as_of + timedelta(offset) for offset in range(-400, 620)):
        bucket_index = sum(start <= due for start in month_starts[1:])
        expected_bucket = (
            (bucket_index, month_starts[bucket_index])
            if bucket_index <= 18
            else (None, None)
        )
        expected.append(
            (
                due,
                *expected_bucket,
                shift_months(as_of, -12) <= due <= shift_months(as_of, 18),
            )
        )
    assert to_tuples(result_df) == expected


def test_null_date_has_null_bucket(spark):
    null_date_df = spark.sql("SELECT date(NULL) AS due")
    assert to_tuples(
        null_date_df.selectExpr(month_bucket("due", date(2024, 1, 15)))
    ) == [(None,)]
