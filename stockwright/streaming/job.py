"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockwright.operators.joins import union_by_name
from stockwright.session import run_concurrently
from stockwright.sources.streams import replay
from stockwright.sources.tables import Table
from stockwright.sources.workspace import new_shared_path, scratch_space

DEFAULT_BATCHES = 3


class StreamJob(ABC):
    """Applies each micro-batch of its ``inputs`` to tables in its own directory under ``output_dir``.

    Spark replays a batch if the job stopped before committing it. Writes carry a batch label to
    make them idempotent: completed writes are skipped on replay, so no row is counted twice.
    Writes are appends and upserts, so their size scales with the batch rather than the table.
    """

    name: str
    inputs: Sequence[str]

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = f"{output_dir or new_shared_path(spark)}/{self.name}"
        # Seed data for tables that must be populated before the first batch.
        self.initial_rows: dict[Table, DataFrame] = {}

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the stored tables with one micro-batch of ``events``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def events(self, *streams: DataFrame) -> DataFrame:
        """Combine the source streams, one per entry in ``inputs``, into the stream to process."""
        return union_by_name(streams)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. Without an ``interval``, stop after the available input."""
        self.initialise()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.events(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def replay(self, data_dir: str, batches: int) -> DataFrame:
        """Stream the ``inputs`` of an extract through the job and return the result."""
        readers = [
            partial(replay, self.spark, data_dir, table, self.folder, batches)
            for table in self.inputs
        ]
        _, *streams = run_concurrently(self.spark, self.initialise, *readers)
        return self.catch_up(*streams)

    def initialise(self) -> None:
        """Seed any tables that do not exist yet with their ``initial_rows``."""
        missing_tables = [
            (table, df) for table, df in self.initial_rows.items() if not table.exists()
        ]
        run_concurrently(
            self.spark, *(partial(table.publish, df) for table, df in missing_tables)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark):
            self.apply(batch, f"batch-{batch_id}")
