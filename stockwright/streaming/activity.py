"""Production plan change counts per hour and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockwright.functions import alias_columns
from stockwright.operators.changes import IS_DELETE, IS_INSERT
from stockwright.session import ROCKSDB_STATE_CONF, unless_set
from stockwright.sources.tables import KeyedTable
from stockwright.streaming.job import DEFAULT_BATCHES, StreamJob

HOUR_KEY = ["hour_start", "location"]
MICROS_PER_HOUR = 3_600_000_000


class ActivityStream(StreamJob):
    """Counts changes and their distinct reservations in Spark's state store.

    Each change is unpivoted into two rows, one for its change ID and one for its reservation ID.
    Deduplicating these rows makes both counts exact, and keeps the aggregation state of a busy
    hour to a few counters instead of a set of IDs.
    """

    name = "stream_change_activity"
    inputs = ("reservation_changes",)

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        self.activity = KeyedTable(spark, self.folder, "change_activity", HOUR_KEY)

    def events(self, *streams: DataFrame) -> DataFrame:
        (changes,) = streams
        # Truncate in epoch time to get UTC hours regardless of the session time zone.
        micros = "unix_micros(changed_at)"
        hour_start = f"timestamp_micros({micros} - pmod({micros}, {MICROS_PER_HOUR}))"
        unpivot_expr = "stack(2, true, change_id, op, false, reservation_id, NULL) AS (is_change, id, op)"
        return (
            changes.selectExpr(f"{hour_start} AS hour_start", "location", unpivot_expr)
            .dropDuplicates()
            .groupBy(HOUR_KEY)
            .agg(
                *alias_columns(
                    change_count="count_if(is_change)",
                    insert_count=f"count_if({IS_INSERT})",
                    delete_count=f"count_if({IS_DELETE})",
                    reservation_count="count_if(NOT is_change)",
                )
            )
        )

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, defaulting to the RocksDB state store as deduplication state is unbounded."""
        with unless_set(self.spark, ROCKSDB_STATE_CONF):
            return super().start(*streams, interval=interval)

    def apply(self, batch: DataFrame, label: str) -> None:
        # Write even when the batch is replayed: the rows are totals, so the upsert is idempotent,
        # and Spark commits its state only if the batch is actually computed.
        self.activity.replace(batch)

    def result(self) -> DataFrame:
        return self.activity.read()


def stream_change_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the change log into hourly counts per location to measure plan volatility."""
    return ActivityStream(spark, output_dir).replay(data_dir, batches)
