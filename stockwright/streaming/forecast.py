"""Incremental forecast updates from streams of schedule lines and delivery items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.keys import CELL_KEY, DEMAND_KEY, ITEM_KEY
from stockwright.functions.quantities import qty, total
from stockwright.operators import sales
from stockwright.operators.forecast import pivot_horizon, build_constant_forecast
from stockwright.operators.joins import semi_join, lookup_join, union_by_name
from stockwright.operators.production import forecast_keys
from stockwright.operators.updates import clamp_negative
from stockwright.sources.clustering import build_slot_predicate
from stockwright.sources.extract import DEMAND_TABLES, Extract, read_extract
from stockwright.sources.tables import KeyedTable, AppendOnlyTable, Table
from stockwright.streaming.job import DEFAULT_BATCHES, StreamJob

STREAMING_TABLES = ("schedule_lines", "delivery_items")
STATIC_TABLES = [table for table in DEMAND_TABLES if table not in STREAMING_TABLES]
DELIVERY_KEY = ["delivery_id"]
# Groups a cell's items by delivered total, which is subtracted from the cell once per group.
NETTING_GROUP_KEY = [*CELL_KEY, "delivered_qty"]


class ForecastStream(StreamJob):
    """Logs schedule lines and deliveries of eligible items, and applies deltas to their cells.

    Each batch aggregates only its own items, in their before and after states. A cell subtracts
    each distinct delivered total once, so a second log keeps a reference count of the items that
    share a total, and the deduction changes when that count moves to or from zero. The other items
    of a hot key are never read. The forecast is initialized to zero for every key.
    """

    name = "stream_demand_forecast"
    inputs = STREAMING_TABLES

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        static_tables: Extract,
        as_of: date,
    ):
        super().__init__(spark, output_dir)
        self.as_of = as_of
        self.counted_items = Table(
            spark, self.folder, "counted_items", cluster_by=ITEM_KEY
        )
        self.header_counts = Table(
            spark, self.folder, "header_counts", cluster_by=DELIVERY_KEY
        )
        self.movements = AppendOnlyTable(
            spark, self.folder, "movements", cluster_by=ITEM_KEY
        )
        self.group_changes = AppendOnlyTable(
            spark, self.folder, "group_changes", cluster_by=NETTING_GROUP_KEY
        )
        self.cells = KeyedTable(
            spark, self.folder, "signed_cells", DEMAND_KEY, DEMAND_KEY
        )
        self.forecast = KeyedTable(spark, self.folder, "demand_forecast", DEMAND_KEY)
        keys = forecast_keys(static_tables.reservations, as_of)
        open_items = lookup_join(
            static_tables.sales_items,
            sales.unfinished_items(static_tables),
            ITEM_KEY,
            "semi",
        )
        self.initial_rows = {
            self.counted_items: sales.item_keys(
                lookup_join(open_items, keys, DEMAND_KEY, "semi")
            ),
            self.header_counts: sales.header_counts(static_tables.deliveries),
            self.forecast: build_constant_forecast(keys, fill="0"),
        }

    def apply(self, batch: DataFrame, label: str) -> None:
        slot_predicate = build_slot_predicate(batch, ITEM_KEY)
        eligible_items = self.counted_items.read(slot_predicate)
        new_movements = self.movements.append(
            semi_join(self._reduced(batch, label), eligible_items, ITEM_KEY), label
        )
        item_history = semi_join(
            self.movements.read(slot_predicate), new_movements, ITEM_KEY
        )
        group_deltas = self.group_changes.append(
            _compute_group_deltas(item_history, eligible_items, label), label
        )
        cell_dfs = [self._cell_changes(group_deltas, label)]
        if self.cells.exists():
            candidate_cells = self.cells.read(
                build_slot_predicate(group_deltas, DEMAND_KEY)
            )
            cell_dfs.append(semi_join(candidate_cells, group_deltas, DEMAND_KEY))
        cells = (
            union_by_name(cell_dfs)
            .groupBy(CELL_KEY)
            .agg(*alias_columns(qty=total("qty")))
        )
        cells = self.cells.replace(cells, label=label)
        self.forecast.replace(pivot_horizon(clamp_negative(cells, "qty")), label=label)

    def _reduced(self, batch: DataFrame, label: str) -> DataFrame:
        """Aggregate the batch to each item's distinct scheduled quantities per bucket and delivered total."""
        scheduled = sales.bucket_schedule_lines(
            batch.filter("scheduled_qty IS NOT NULL"), self.as_of
        )
        scheduled = scheduled.selectExpr(*ITEM_KEY, "bucket", "scheduled_qty")
        headers = self.header_counts.read(build_slot_predicate(batch, DELIVERY_KEY))
        return (
            union_by_name(
                [scheduled, sales.deliveries_weighted_by_headers(batch, headers)]
            )
            .groupBy(scheduled.columns)
            .agg(*alias_columns(delivered_qty=qty("sum(delivered_qty)")))
            .selectExpr("*", f"'{label}' AS batch")
        )

    def _cell_changes(self, group_deltas: DataFrame, label: str) -> DataFrame:
        """Compute the quantity delta that each changed netting group contributes to its cell."""
        group_history = self.group_changes.read(
            build_slot_predicate(group_deltas, NETTING_GROUP_KEY)
        )
        return (
            lookup_join(group_history, group_deltas, NETTING_GROUP_KEY, "semi")
            .groupBy(NETTING_GROUP_KEY)
            .agg(
                *alias_columns(
                    scheduled=total(f"IF(batch = '{label}', scheduled_qty, NULL)"),
                    nets_now="int(sum(items) > 0)",
                    netted_before=f"int(sum(IF(batch = '{label}', 0, items)) > 0)",
                )
            )
            .selectExpr(
                *CELL_KEY,
                "scheduled - delivered_qty * (nets_now - netted_before) AS qty",
            )
        )

    def result(self) -> DataFrame:
        return self.forecast.read()


def _compute_group_deltas(
    item_history: DataFrame, item_keys: DataFrame, label: str
) -> DataFrame:
    """Compute a batch's item count and scheduled quantity deltas for each netting group.

    ``item_history`` holds all movements of the batch's items. They are aggregated twice: with
    sign +1 including the batch, and with sign -1 excluding it to retract the previous state.
    """
    sign_expr = f"explode(IF(batch = '{label}', array(1), array(1, -1))) AS sign"
    monthly_totals = (
        item_history.selectExpr("*", sign_expr)
        .groupBy(*ITEM_KEY, "sign", "bucket")
        .agg(
            *alias_columns(
                scheduled_qty=total("DISTINCT scheduled_qty"),
                shipped="sum(delivered_qty)",
            )
        )
        .selectExpr(
            "*",
            f"{qty('coalesce(sum(shipped) OVER (PARTITION BY order_id, item_no, sign), 0)')}"
            " AS delivered_qty",
        )
        .filter("bucket IS NOT NULL")
    )
    return (
        lookup_join(item_keys, monthly_totals, ITEM_KEY, "inner")
        .groupBy(NETTING_GROUP_KEY)
        .agg(
            *alias_columns(
                items="sum(sign)", scheduled_qty=total("sign * scheduled_qty")
            )
        )
        .filter("items <> 0 OR scheduled_qty <> 0")
        .selectExpr("*", f"'{label}' AS batch")
    )


def stream_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the extract's schedule lines and deliveries into a forecast, and return it."""
    job = ForecastStream(
        spark, output_dir, read_extract(spark, data_dir, *STATIC_TABLES), as_of
    )
    return job.replay(data_dir, batches)
