"""Backtest historical forecasts against actual shipments."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.functions.demand import IS_OPEN, IS_UNFINISHED, makes_key
from stockwright.functions.horizon import bucket_start, day, in_horizon, month_bucket
from stockwright.functions.keys import (
    CELL_KEY,
    DEMAND_KEY,
    ITEM_KEY,
    RESERVATION_KEY,
    all_not_null,
)
from stockwright.functions.quantities import total
from stockwright.operators.forecast import build_forecast, unpivot_horizon
from stockwright.operators.joins import semi_join, lookup_join, union_by_name
from stockwright.operators.sales import shipments, unambiguous_item_keys
from stockwright.plans.loads.history import (
    EXTRACT_DATES,
    ExtractHistory,
    load_history,
    build_validity_predicate,
)
from stockwright.session import run_concurrently
from stockwright.sources.extract import Extract
from stockwright.sources.workspace import stage

# Maps each table name to its row versions, with ``valid_from`` and ``valid_to`` columns.
VersionsByTable = dict[str, DataFrame]


def aggregate_daily_shipments(extract: Extract, since: date, until: date) -> DataFrame:
    """Sum ``delivered_qty`` per demand key and ``shipped_date``, for items with exactly one key."""
    shipped = shipments(extract.delivery_items, extract.deliveries).filter(
        f"shipped_date >= {day(since)} AND shipped_date < {day(until)}"
    )
    return (
        lookup_join(
            shipped, unambiguous_item_keys(extract.sales_items), ITEM_KEY, "inner"
        )
        .groupBy(*DEMAND_KEY, "shipped_date")
        .agg(*alias_columns(delivered_qty=total("delivered_qty")))
    )


def compute_forecast_errors(
    forecast: DataFrame, daily_shipments: DataFrame, as_of: date, until: date
) -> DataFrame:
    """Compute forecast errors per bucket and location, against shipments from ``as_of`` onward.

    ``daily_shipments`` is the output of ``aggregate_daily_shipments``. Only months before
    ``until`` are evaluated. Absolute errors are computed per key so that they do not cancel out.
    Keys that contain a null or have neither demand nor shipments are excluded.
    """
    cells = unpivot_horizon(forecast).filter(
        f"{bucket_start('bucket', as_of)} < {day(until)}"
    )
    actuals = daily_shipments.filter(
        f"shipped_date >= {day(as_of)} AND {in_horizon('shipped_date', as_of)}"
    ).selectExpr(
        *DEMAND_KEY, f"{month_bucket('shipped_date', as_of)} AS bucket", "delivered_qty"
    )
    return (
        union_by_name([cells, actuals])
        .filter(all_not_null(DEMAND_KEY))
        .groupBy(CELL_KEY)
        .agg(
            *alias_columns(
                cell=total("qty"),
                actual=total("delivered_qty"),
                planned="count(qty) > 0",
            )
        )
        .filter("cell <> 0 OR actual <> 0")
        .groupBy("bucket", "location")
        .agg(
            *alias_columns(
                forecast_qty=total("cell"),
                actual_qty=total("actual"),
                error_qty=total("abs(cell - actual)"),
                unplanned_qty=total("IF(planned, NULL, actual)"),
            )
        )
        .selectExpr(
            f"{day(as_of)} AS planning_date",
            "*",
            "IF(actual_qty > 0, double(error_qty) / double(actual_qty), NULL) AS error_share",
        )
    )


def _filter_relevant_versions(
    history: ExtractHistory, backtest_dates: Sequence[date], until: date
) -> tuple[VersionsByTable, VersionsByTable]:
    """Return the row versions needed to rebuild the forecasts, and those needed for shipments.

    Each forecast repeats all of its joins, so the tables are prefiltered once: to items that were
    ever unfinished and due before ``until``, and to reservations that can qualify a forecast key.
    """

    def stage_versions(
        table: str, keys: DataFrame | None = None, where: str = "true"
    ) -> DataFrame:
        unused_columns = [
            *RESERVATION_KEY,
            "line_text",
            "posted_at",
            "customer_id",
            "order_date",
            "ship_mode",
        ]
        df = stage(history.versions(table, keys).filter(where).drop(*unused_columns))
        # Hint a sort-merge join: a broadcast would collect the table on the driver for every date.
        return df if table == "reservations" else df.hint("merge")

    qualifies_on_any_date = " OR ".join(map(makes_key, backtest_dates))
    reservations, statuses, headers = run_concurrently(
        history.spark,
        partial(
            stage_versions,
            "reservations",
            where=f"{IS_OPEN} AND ({qualifies_on_any_date})",
        ),
        partial(stage_versions, "sales_item_status", where=IS_UNFINISHED),
        partial(stage_versions, "deliveries"),
    )
    period_headers = headers.filter(
        f"shipped_date >= {day(min(backtest_dates))} AND shipped_date < {day(until)}"
    )
    lines, shipped = run_concurrently(
        history.spark,
        partial(
            stage_versions,
            "schedule_lines",
            statuses.select(ITEM_KEY),
            f"schedule_date < {day(until)}",
        ),
        partial(stage_versions, "delivery_items", period_headers.select("delivery_id")),
    )
    orders, items, delivered = run_concurrently(
        history.spark,
        partial(stage_versions, "sales_orders", lines.select("order_id")),
        partial(
            stage_versions,
            "sales_items",
            union_by_name([lines, shipped]).select(ITEM_KEY),
        ),
        partial(stage_versions, "delivery_items", lines.select(ITEM_KEY)),
    )
    forecast_inputs = {
        "reservations": reservations,
        "sales_orders": orders,
        "sales_items": items,
        "sales_item_status": statuses,
        "schedule_lines": lines,
        "delivery_items": delivered,
        "deliveries": stage(
            semi_join(headers.drop("shipped_date"), delivered, ["delivery_id"])
        ),
    }
    return forecast_inputs, {
        "sales_items": items,
        "delivery_items": shipped,
        "deliveries": headers,
    }


def _get_extract_as_of(versions: VersionsByTable, planning_date: date) -> Extract:
    is_valid = build_validity_predicate(day(planning_date))
    validity_columns = ("valid_from", "valid_to")
    return Extract(
        **{
            table: df.filter(is_valid).drop(*validity_columns)
            for table, df in versions.items()
        }
    )


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planning_dates: Sequence[date] = EXTRACT_DATES,
) -> DataFrame:
    """Measure the accuracy of each historical forecast by location and months ahead.

    Each forecast is rebuilt from the tables as of its planning date. Actual shipments come from
    the tables as of the latest date, so only months completed by then are evaluated.
    """
    history = load_history(spark, data_dir, output_dir)
    first_date = min(planning_dates)
    last_date = max(planning_dates)
    until = last_date.replace(day=1)
    backtest_dates = [
        as_of for as_of in planning_dates if as_of < until or as_of == first_date
    ]
    forecast_inputs, shipment_inputs = _filter_relevant_versions(
        history, backtest_dates, until
    )
    daily_shipments = stage(
        aggregate_daily_shipments(
            _get_extract_as_of(shipment_inputs, last_date), first_date, until
        )
    )

    def backtest_forecast(as_of: date) -> DataFrame:
        forecast = build_forecast(_get_extract_as_of(forecast_inputs, as_of), as_of)
        return compute_forecast_errors(forecast, daily_shipments, as_of, until)

    return union_by_name(map(backtest_forecast, backtest_dates))
