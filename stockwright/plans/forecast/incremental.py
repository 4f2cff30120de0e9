"""Incrementally update a stored forecast without a full rebuild."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF, now
from stockwright.functions import alias_columns
from stockwright.functions.horizon import MONTH_COLUMNS
from stockwright.functions.keys import DEMAND_KEY, ITEM_KEY, RESERVATION_KEY
from stockwright.operators.changes import apply_changes
from stockwright.operators.forecast import (
    build_forecast,
    build_forecast_for_keys,
    with_load_timestamp,
)
from stockwright.operators.joins import semi_join, lookup_join, union_by_name
from stockwright.operators.production import forecast_keys
from stockwright.operators.sales import open_sales
from stockwright.plans.forecast.publish import FORECAST_TABLE
from stockwright.sources.extract import DEMAND_TABLES, Extract, read_extract
from stockwright.sources.tables import KeyedTable
from stockwright.sources.workspace import stage

REPORT_COLUMNS = [*DEMAND_KEY, "action", *MONTH_COLUMNS]
MONTH_ARRAY_EXPR = f"array({', '.join(MONTH_COLUMNS)})"


def update_forecast(
    table: KeyedTable,
    extract: Extract,
    new_deliveries: DataFrame,
    as_of: date,
    loaded_at: datetime,
) -> DataFrame:
    """Apply reservation changes and new delivery items to a stored forecast.

    ``extract.delivery_items`` must contain all delivery items, including the new ones. Only
    affected keys are recomputed and only changed rows are written, so other rows keep their load
    timestamp and a repeated call writes nothing. Returns every old and new key with its
    ``action`` (inserted, updated, deleted or kept) and its new monthly quantities.
    """
    existing = table.read()
    affected_keys = stage(_find_affected_keys(existing, extract, new_deliveries, as_of))
    changes = stage(_compute_changed_rows(existing, affected_keys, extract, as_of))
    if not changes.isEmpty():
        upserts = changes.filter("action <> 'deleted'").selectExpr(
            *DEMAND_KEY, *MONTH_COLUMNS
        )
        table.replace(
            with_load_timestamp(upserts, loaded_at),
            cleared=changes.filter("action = 'deleted'"),
        )
    unchanged = lookup_join(existing, changes, DEMAND_KEY, "anti", nulls_match=True)
    return union_by_name(
        [changes, unchanged.selectExpr("*", "'kept' AS action")]
    ).selectExpr(*REPORT_COLUMNS)


def _find_affected_keys(
    existing: DataFrame, extract: Extract, new_deliveries: DataFrame, as_of: date
) -> DataFrame:
    """Find keys added or removed by reservation changes, and existing keys with new deliveries.

    A key can only be added or removed if a changed reservation qualifies it for the forecast,
    either before or after a change.
    """
    changes = extract.reservation_changes
    changed_versions = union_by_name(
        [semi_join(extract.reservations, changes, RESERVATION_KEY), changes]
    )
    candidate_keys = stage(
        _flag_key_sources(
            changed=forecast_keys(changed_versions, as_of),
            delivered=semi_join(extract.sales_items, new_deliveries, ITEM_KEY),
        )
    )
    changed_keys = candidate_keys.filter("changed")
    reservations = apply_changes(extract.reservations, changes)
    matching_reservations = lookup_join(
        reservations, changed_keys, DEMAND_KEY, "semi", nulls_match=True
    )
    return (
        _flag_key_sources(
            changed=changed_keys,
            delivered=candidate_keys.filter("delivered"),
            stored=lookup_join(
                existing, candidate_keys, DEMAND_KEY, "semi", nulls_match=True
            ),
            backed=forecast_keys(matching_reservations, as_of),
        )
        .selectExpr("*", "IF(changed, backed, stored) AS covered")
        .filter("stored <> covered OR (covered AND delivered)")
    )


def _flag_key_sources(**sources: DataFrame) -> DataFrame:
    """Return the distinct demand keys across all sources, with a presence flag per source."""
    return (
        union_by_name(
            keys.selectExpr(*DEMAND_KEY, f"true AS {name}")
            for name, keys in sources.items()
        )
        .groupBy(DEMAND_KEY)
        .agg(*alias_columns(**{name: f"count({name}) > 0" for name in sources}))
    )


def _compute_changed_rows(
    existing: DataFrame, affected_keys: DataFrame, extract: Extract, as_of: date
) -> DataFrame:
    """Recompute the affected keys from only their sales items and return the changed rows.

    The items and their deliveries are staged first so that Spark knows their size. If they are
    small enough, it uses them to filter every large table before any shuffle.
    """
    keys = affected_keys.filter("covered").selectExpr(*DEMAND_KEY)
    items = stage(lookup_join(extract.sales_items, keys, DEMAND_KEY, "semi"))
    delivery_items = stage(semi_join(extract.delivery_items, items, ITEM_KEY))
    filtered_extract = Extract(
        sales_orders=semi_join(extract.sales_orders, items, ["order_id"]),
        sales_items=items,
        sales_item_status=semi_join(extract.sales_item_status, items, ITEM_KEY),
        schedule_lines=semi_join(extract.schedule_lines, items, ITEM_KEY),
        delivery_items=delivery_items,
        deliveries=semi_join(extract.deliveries, delivery_items, ["delivery_id"]),
    )
    recomputed = build_forecast_for_keys(keys, open_sales(filtered_extract), as_of)
    previous = lookup_join(existing, keys, DEMAND_KEY, "semi", nulls_match=True)
    previous = previous.selectExpr(*DEMAND_KEY, f"{MONTH_ARRAY_EXPR} AS old_cells")
    upserts = (
        lookup_join(recomputed, previous, DEMAND_KEY, nulls_match=True)
        .filter(f"NOT old_cells <=> {MONTH_ARRAY_EXPR}")
        .selectExpr(
            "* EXCEPT (old_cells)", "nvl2(old_cells, 'updated', 'inserted') AS action"
        )
    )
    deletes = affected_keys.filter("NOT covered").selectExpr(
        *DEMAND_KEY, "'deleted' AS action"
    )
    return union_by_name([upserts, deletes])


def demand_forecast_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    days_behind: int = 7,
) -> DataFrame:
    """Incrementally update the forecast between nightly runs and return the action for each key.

    The stored forecast is assumed to exclude the change log and any deliveries posted since
    ``days_behind`` days (UTC) before the planning date. If no forecast is stored for this
    planning date, that baseline is built and published first.
    """
    extract = read_extract(spark, data_dir, *DEMAND_TABLES, "reservation_changes")
    is_new = f"posted_at >= TIMESTAMP '{as_of - timedelta(days_behind)} 00:00:00Z'"
    table = KeyedTable(spark, output_dir, FORECAST_TABLE, DEMAND_KEY)
    if not (table.last_label() or "").endswith(str(as_of)):
        prior_deliveries = extract.delivery_items.filter(
            f"posted_at IS NULL OR NOT {is_new}"
        )
        baseline = build_forecast(
            replace(extract, delivery_items=prior_deliveries), as_of
        )
        table.publish(with_load_timestamp(baseline, now()), label=str(as_of))
    new_deliveries = stage(extract.delivery_items.filter(is_new).selectExpr(*ITEM_KEY))
    return update_forecast(table, extract, new_deliveries, as_of, now())
