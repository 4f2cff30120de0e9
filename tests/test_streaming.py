"""Tests for streaming jobs with out-of-order input and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockwright.sources.extract import get_table_path
from stockwright.sources.streams import read_table_stream
from stockwright.sources.tables import Table
from stockwright.statements import load_statement
from stockwright.streaming import stream_change_activity, stream_line_of_balance
from stockwright.streaming.activity import ActivityStream
from stockwright.streaming.balance import BalanceStream
from stockwright.streaming.deliveries import UnmatchedDeliveryStream
from stockwright.streaming.forecast import ForecastStream
from stockwright.streaming.production import ProductionStream
from stockwright.streaming.reschedules import RescheduleStream
from tests.builders import AS_OF, make_arrow_table, read_table_rows
from tests.comparison import assert_matches_sql, to_multiset, run_sql
from tests.conftest import settings

# Maps each job class to a function that builds its extra constructor arguments.
JOB_ARG_FACTORIES = {
    ForecastStream: lambda extract: (extract, AS_OF),
    BalanceStream: lambda extract: (extract.daily_balance, AS_OF),
    ProductionStream: lambda extract: (extract.reservations, AS_OF),
    ActivityStream: lambda extract: (),
    RescheduleStream: lambda extract: (extract.reservations,),
    UnmatchedDeliveryStream: lambda extract: (),
}


def write_landing_batch(
    landing_dir: Path, data_dir: str, table: str, batch_index: int
) -> None:
    """Write one third of a table's shuffled rows to a landing directory."""
    rows = read_table_rows(data_dir, table)
    random.Random(table).shuffle(rows)
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows[batch_index::3]),
        landing_dir / f"part-{batch_index}.parquet",
    )


def test_invalid_lines_are_quarantined_once_across_batches(
    spark, messy_dir, output_dir
):
    for _ in range(2):
        stream_line_of_balance(spark, messy_dir, output_dir=output_dir)
    quarantine = Table(spark, output_dir, "stream_line_of_balance/feed_quarantine")
    invalid_sql = f"SELECT line_id, status FROM ({load_statement('balance_feed_load')}) WHERE status <> 'ok'"
    assert to_multiset(quarantine.read().select("line_id", "status")) == to_multiset(
        run_sql(messy_dir, invalid_sql)
    )
    assert len(quarantine.versions()) == 3


def test_multi_file_table_is_replayed_in_place_with_utc_windows(
    spark, messy_dir, tmp_path
):
    table = "reservation_changes"
    output_path = tmp_path / "output"
    for batch_index in range(3):
        write_landing_batch(
            Path(get_table_path(str(tmp_path), table)), messy_dir, table, batch_index
        )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        activity_df = stream_change_activity(spark, str(tmp_path), str(output_path))
    assert_matches_sql(activity_df, messy_dir, "stream_change_activity")
    assert not list(output_path.glob("*/replayed"))
    assert (
        "RocksDB"
        in (output_path / "stream_change_activity/progress/offsets/0").read_text()
    )


def test_running_job_retracts_unmatched_item_when_header_arrives(spark, tmp_path):
    def process_batch(table, *postings):
        rows = [
            {"delivery_id": delivery_id, "posted_at": posted_at}
            for delivery_id, posted_at in postings
        ]
        pq.write_table(make_arrow_table(table, rows), tmp_path / "incoming")
        (tmp_path / "incoming").rename(tmp_path / table / "part.parquet")
        query.processAllAvailable()
        return to_multiset(job.result().select("delivery_id"))

    job = UnmatchedDeliveryStream(spark, str(tmp_path / "output"))
    for table in job.inputs:
        (tmp_path / table).mkdir()
    streams = [
        read_table_stream(spark, str(tmp_path / table), table) for table in job.inputs
    ]
    query = job.start(*streams, interval="1 second")
    try:
        query.processAllAvailable()
        items = [
            (delivery_id, "2024-01-10T12:00:00Z") for delivery_id in ("D1", "D2", "D2")
        ]
        assert process_batch("delivery_items", *items) == {("D1",): 1, ("D2",): 2}
        headers = [("D1", "2024-01-11T12:00:00Z"), ("D2", "2024-01-09T11:59:59Z")]
        assert process_batch("deliveries", *headers) == {("D2",): 2}
    finally:
        query.stop()
