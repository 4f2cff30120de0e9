"""Alerts for requirements that are rescheduled to an earlier date."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.keys import RESERVATION_KEY, SERIES_KEY
from stockwright.operators.changes import IS_DELETE
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.ordered import in_order, lag
from stockwright.sources.clustering import build_slot_predicate
from stockwright.sources.extract import read_table
from stockwright.sources.tables import KeyedTable, AppendOnlyTable, Table
from stockwright.streaming.job import DEFAULT_BATCHES, StreamJob

ALERT_DAYS = 7
CHANGE_COLUMNS = ["change_id", *RESERVATION_KEY, *SERIES_KEY, "changed_at"]


class RescheduleStream(StreamJob):
    """Compares each change's required date with that of the previous change or the extract row.

    An out-of-order change can alter or retract the alert for the change that follows it, so
    alerts for every reservation in a batch are recomputed from its change history.
    """

    name = "stream_reschedule_alerts"
    inputs = ("reservation_changes",)

    def __init__(
        self, spark: SparkSession, output_dir: str | None, reservations: DataFrame
    ):
        super().__init__(spark, output_dir)
        self.extracted = Table(
            spark, self.folder, "extracted_dates", cluster_by=RESERVATION_KEY
        )
        self.log = AppendOnlyTable(
            spark, self.folder, "dated_changes", cluster_by=RESERVATION_KEY
        )
        self.alerts = KeyedTable(spark, self.folder, "alerts", RESERVATION_KEY)
        initial_dates = reservations.selectExpr(
            *RESERVATION_KEY, "required_date AS new_date"
        )
        self.initial_rows = {self.extracted: initial_dates}

    def apply(self, batch: DataFrame, label: str) -> None:
        # A delete gets a null date, so neither it nor the next change raises an alert.
        changes = batch.selectExpr(
            *CHANGE_COLUMNS, f"IF({IS_DELETE}, NULL, required_date) AS new_date"
        )
        affected_keys = (
            self.log.append(changes, label).selectExpr(*RESERVATION_KEY).distinct()
        )
        slot_predicate = build_slot_predicate(affected_keys, RESERVATION_KEY)
        history = union_by_name(
            [self.log.read(slot_predicate), self.extracted.read(slot_predicate)]
        )
        affected_history = lookup_join(history, affected_keys, RESERVATION_KEY, "semi")
        alerts = (
            in_order(
                affected_history.distinct(),
                RESERVATION_KEY,
                ["change_id"],
                old_date=lag("new_date"),
            )
            .selectExpr(*CHANGE_COLUMNS, "old_date", "new_date")
            .selectExpr("*", "datediff(old_date, new_date) AS days_earlier")
            .filter(f"days_earlier >= {ALERT_DAYS}")
        )
        self.alerts.replace(alerts, affected_keys, label)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_reschedule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the change log into alerts for material that is needed at least seven days sooner."""
    job = RescheduleStream(
        spark, output_dir, read_table(spark, data_dir, "reservations")
    )
    return job.replay(data_dir, batches)
