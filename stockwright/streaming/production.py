"""Incremental monthly production demand updates from the reservation change stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.demand import IS_OPEN, OPEN_QTY
from stockwright.functions.horizon import in_horizon, month_bucket
from stockwright.functions.keys import CELL_KEY, DEMAND_KEY, RESERVATION_KEY
from stockwright.functions.quantities import total
from stockwright.operators.changes import IS_DELETE
from stockwright.operators.joins import semi_join, lookup_join, union_by_name
from stockwright.sources.clustering import build_slot_predicate
from stockwright.sources.extract import read_table
from stockwright.sources.tables import KeyedTable, AppendOnlyTable, Table
from stockwright.streaming.job import DEFAULT_BATCHES, StreamJob


class ProductionStream(StreamJob):
    """Adds a changed reservation's new contribution to demand and retracts its previous one.

    A ledger stores each change that was the latest for its reservation on arrival, with the
    demand ``line`` before and after it. Duplicate and superseded changes are never appended.
    Cells are updated with deltas, so a hot cell is never recomputed from scratch.
    """

    name = "stream_production_demand"
    inputs = ("reservation_changes",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        reservations: DataFrame,
        as_of: date,
    ):
        super().__init__(spark, output_dir)
        cell_fields = (
            f"{', '.join(DEMAND_KEY)}, {month_bucket('required_date', as_of)} AS bucket"
        )
        is_eligible = f"{IS_OPEN} AND {in_horizon('required_date', as_of)}"
        line_expr = f"struct({cell_fields}, {OPEN_QTY} AS qty)"
        self.changed_line = f"IF({is_eligible} AND NOT {IS_DELETE}, {line_expr}, NULL)"
        lines = reservations.filter(is_eligible).selectExpr(
            "reservation_id", f"{line_expr} AS line"
        )
        self.extracted = Table(
            spark, self.folder, "extracted_lines", cluster_by=RESERVATION_KEY
        )
        self.ledger = AppendOnlyTable(
            spark, self.folder, "ledger", cluster_by=RESERVATION_KEY
        )
        self.demand = KeyedTable(
            spark, self.folder, "production_demand", CELL_KEY, cluster_by=CELL_KEY
        )
        initial_demand = _aggregate_cell_totals(
            lines.selectExpr("line.*", "1L AS line_count")
        )
        self.initial_rows = {self.extracted: lines, self.demand: initial_demand}

    def apply(self, batch: DataFrame, label: str) -> None:
        entries = self.ledger.append(self._newest(batch), label)
        deltas = (
            entries.selectExpr(
                "stack(2, line, 1L, line_before, -1L) AS (line, line_count)"
            )
            .filter("line IS NOT NULL")
            .selectExpr("line.*", "line_count")
            .selectExpr(*CELL_KEY, "line_count", "qty * line_count AS qty")
        )
        affected_keys = deltas.selectExpr(*CELL_KEY).distinct()
        candidate_cells = self.demand.read(
            build_slot_predicate(affected_keys, CELL_KEY)
        )
        existing_cells = lookup_join(
            candidate_cells, affected_keys, CELL_KEY, "semi", nulls_match=True
        )
        self.demand.replace(
            _aggregate_cell_totals(union_by_name([existing_cells, deltas])).filter(
                "line_count > 0"
            ),
            affected_keys,
            label,
        )

    def _newest(self, batch: DataFrame) -> DataFrame:
        """Return the batch's latest change per reservation, if newer than all previously applied."""
        incoming = batch.selectExpr(
            "reservation_id",
            "change_id",
            f"{self.changed_line} AS line",
            "true AS is_new",
        )
        slot_predicate = build_slot_predicate(batch, RESERVATION_KEY)
        history = union_by_name(
            table.read(slot_predicate)
            for table in (self.extracted, self.ledger)
            if table.exists()
        )
        # Rows from the extract have a null change ID, so they sort before every change.
        latest_expr = "max(struct(change_id, line))"
        return (
            union_by_name([incoming, semi_join(history, batch, RESERVATION_KEY)])
            .groupBy("reservation_id")
            .agg(
                *alias_columns(
                    new=latest_expr, old=f"{latest_expr} FILTER (WHERE is_new IS NULL)"
                )
            )
            .filter("NOT new.change_id <=> old.change_id")
            .selectExpr("reservation_id", "new.*", "old.line AS line_before")
        )

    def result(self) -> DataFrame:
        return self.demand.read()


def _aggregate_cell_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(CELL_KEY).agg(
        *alias_columns(line_count="sum(line_count)", qty=total("qty"))
    )


def stream_production_demand(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the change log into open line counts and quantities per demand key and bucket."""
    job = ProductionStream(
        spark, output_dir, read_table(spark, data_dir, "reservations"), as_of
    )
    return job.replay(data_dir, batches)
