"""Incremental stock projection updates from the stream of raw feed lines."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions.keys import SERIES_KEY
from stockwright.operators.balance import projection, filter_from_planning_date
from stockwright.operators.feed import (
    FIELDS,
    accepted_lines,
    get_latest_revisions,
    parse_lines,
    rejected_lines,
    revised_projection,
)
from stockwright.operators.joins import lookup_join
from stockwright.session import run_concurrently
from stockwright.sources.clustering import build_slot_predicate
from stockwright.sources.extract import read_table
from stockwright.sources.tables import KeyedTable, AppendOnlyTable, Table
from stockwright.streaming.job import DEFAULT_BATCHES, StreamJob


class BalanceStream(StreamJob):
    """Appends valid lines, quarantines invalid ones once, and recomputes the affected series.

    The latest revisions are selected from all accepted lines, so a late-arriving line never
    overwrites a newer one. Each series is replaced in full, which also deletes days that are no
    longer in the revised projection.
    """

    name = "stream_line_of_balance"
    inputs = ("balance_feed",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        daily_balance: DataFrame,
        as_of: date,
    ):
        super().__init__(spark, output_dir)
        self.as_of = as_of
        self.days = Table(spark, self.folder, "extracted_days", cluster_by=SERIES_KEY)
        self.accepted = AppendOnlyTable(
            spark, self.folder, "feed_accepted", cluster_by=SERIES_KEY
        )
        self.quarantine = AppendOnlyTable(spark, self.folder, "feed_quarantine")
        self.projection = KeyedTable(spark, self.folder, "running_balance", SERIES_KEY)
        self.initial_rows = {
            self.days: filter_from_planning_date(daily_balance, as_of).selectExpr(
                *FIELDS
            ),
            self.projection: projection(daily_balance, as_of),
        }

    def apply(self, batch: DataFrame, label: str) -> None:
        parsed = parse_lines(batch)
        run_concurrently(
            self.spark,
            partial(
                self.quarantine.append_unseen, rejected_lines(parsed), "line_id", label
            ),
            partial(self._reproject, accepted_lines(parsed), label),
        )

    def _reproject(self, lines: DataFrame, label: str) -> None:
        affected_keys = (
            self.accepted.append(lines, label).selectExpr(*SERIES_KEY).distinct()
        )
        slot_predicate = build_slot_predicate(affected_keys, SERIES_KEY)
        revisions = get_latest_revisions(
            lookup_join(
                self.accepted.read(slot_predicate), affected_keys, SERIES_KEY, "semi"
            )
        )
        updated_projection = revised_projection(
            self.days.read(slot_predicate), revisions, affected_keys, self.as_of
        )
        self.projection.replace(updated_projection, affected_keys, label)

    def result(self) -> DataFrame:
        return self.projection.read()


def stream_line_of_balance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the extract's feed lines into a stored projection, and return it."""
    job = BalanceStream(
        spark, output_dir, read_table(spark, data_dir, "daily_balance"), as_of
    )
    return job.replay(data_dir, batches)
