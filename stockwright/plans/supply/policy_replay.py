"""Backtest the current planning parameters to get last year's service and stock levels.

Each day's order depends on earlier orders, so the year must be simulated sequentially. The
simulation is vectorized across each batch of series and uses exact integer thousandths.
"""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import clamp_to_zero, qty, total
from stockwright.sources.extract import read_extract

DAYS_PER_YEAR = 365
_OUTCOME_SCHEMA = (
    "location STRING, material STRING, reorder_point LONG, demand LONG, served LONG,"
    " order_count LONG, short_days LONG, mean_stock DOUBLE"
)


def _to_thousandths(qty_expr: str) -> str:
    return f"bigint({clamp_to_zero(qty_expr)} * 1000)"


def simulate_reorder_policy(
    reservations: DataFrame, material_sites: DataFrame, year: int
) -> DataFrame:
    """Simulate a reorder point policy for each material site with consumption in ``year``.

    The reorder point is safety stock plus lead time demand at the prior year's consumption rate.
    Opening stock is the reorder point plus one minimum lot. Each day, receipts are added and
    consumption is subtracted. If stock plus open orders is then below the reorder point, the
    larger of the shortfall and the minimum lot is ordered, arriving at least one day later.
    Unmet demand is backordered. Null and negative planning parameters are treated as 0.
    """
    prior_start, start, end = (date(year + offset, 1, 1) for offset in (-1, 0, 1))
    series = (
        reservations.filter("withdrawn_qty > 0")
        .filter(f"required_date >= {day(prior_start)} AND required_date < {day(end)}")
        # Aggregate the entire prior year into day -1.
        .groupBy(
            *SERIES_KEY,
            *alias_columns(day=f"greatest(datediff(required_date, {day(start)}), -1)"),
        )
        .agg(*alias_columns(used=_to_thousandths(total("withdrawn_qty"))))
        .groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                before="CAST(max(IF(day < 0, used, 0)) AS DECIMAL(20))",
                days="collect_list(IF(day >= 0, struct(day, used), NULL))",
            )
        )
        .filter("size(days) > 0")
        .join(material_sites, SERIES_KEY)
        .selectExpr(
            *SERIES_KEY,
            "days",
            f"bigint({clamp_to_zero('lead_time_days')}) AS lead_time",
            f"{_to_thousandths('min_lot_qty')} AS lot",
            f"{_to_thousandths('safety_stock')}"
            f" + (lead_time * before + {DAYS_PER_YEAR - 1}) DIV {DAYS_PER_YEAR} AS reorder_point",
        )
    )
    return series.mapInArrow(
        partial(_simulate_batches, length=(end - start).days), _OUTCOME_SCHEMA
    ).selectExpr(
        *SERIES_KEY,
        f"{qty('reorder_point * 0.001')} AS reorder_point",
        f"{qty('demand * 0.001')} AS demand_qty",
        f"{qty('served * 0.001')} AS served_qty",
        "int(order_count) AS order_count",
        "int(short_days) AS short_days",
        "mean_stock / 1000 AS mean_stock",
    )


def _simulate_batches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lead_time, min_lot, reorder_point = (
            batch[c].to_numpy() for c in ("lead_time", "lot", "reorder_point")
        )
        series_idx = np.arange(len(batch))
        day_idx, quantities = (
            field.to_numpy() for field in batch["days"].flatten().flatten()
        )
        demand = np.zeros((length, len(batch)), np.int64)
        demand[
            day_idx, np.repeat(series_idx, batch["days"].value_lengths().to_numpy())
        ] = quantities
        # The extra row collects orders that arrive after year end.
        receipts = np.zeros((length + 1, len(batch)), np.int64)
        stock = reorder_point + min_lot
        position = reorder_point + min_lot
        on_hand_sum = np.zeros(len(batch))
        served, order_count, short_days = np.zeros((3, len(batch)), np.int64)
        for today, daily_demand in enumerate(demand):
            stock += receipts[today]
            served += stock.clip(0, daily_demand)
            stock -= daily_demand
            position -= daily_demand
            order_qty = np.where(
                position < reorder_point,
                np.maximum(reorder_point - position, min_lot),
                0,
            )
            position += order_qty
            receipts[
                (today + lead_time).clip(today + 1, length), series_idx
            ] += order_qty
            order_count += order_qty > 0
            short_days += stock < 0
            on_hand_sum += stock.clip(0)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*SERIES_KEY, "reorder_point")},
                "demand": demand.sum(axis=0),
                "served": served,
                "order_count": order_count,
                "short_days": short_days,
                "mean_stock": on_hand_sum / length,
            }
        )


def stock_policy_replay(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest current parameters on last year's consumption, reporting service, orders and stock."""
    extract = read_extract(spark, data_dir, "reservations", "material_sites")
    return simulate_reorder_policy(
        extract.reservations, extract.material_sites, as_of.year - 1
    )
