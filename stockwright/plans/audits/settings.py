"""Audit of the planning settings."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.keys import IS_PLANNABLE, SERIES_KEY
from stockwright.functions.quantities import total
from stockwright.operators.balance import filter_from_planning_date
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.order_book import demand_lines
from stockwright.operators.structure import (
    acyclic_links,
    explode_components,
    traverse_breadth_first,
)
from stockwright.session import run_concurrently
from stockwright.sources.extract import DEMAND_TABLES, Extract, read_extract
from stockwright.sources.workspace import stage

GAP_CONDITIONS = {
    "misspelled": "has_site IS NULL AND has_lookalike",
    "no_site": "has_site IS NULL AND has_lookalike IS NULL",
    "no_lead_time": "has_site AND coalesce(lead_time_days, 0) <= 0",
    "no_safety_stock": "has_site AND coalesce(safety_stock, -1) < 0",
    "no_cost": "has_site AND coalesce(unit_cost, 0) <= 0",
}


def get_plannable_pairs(extract: Extract, as_of: date) -> DataFrame:
    """Return each location-material pair a plan can order, with its direct ``open_qty`` or 0.

    Includes pairs that are reserved, sold or have a daily balance, plus their components at
    every BOM level.
    """
    series = filter_from_planning_date(extract.daily_balance, as_of).selectExpr(
        *SERIES_KEY
    )
    direct_pairs = union_by_name(
        [demand_lines(extract).filter(IS_PLANNABLE), series]
    ).groupBy(SERIES_KEY)
    direct_pairs, links = run_concurrently(
        series.sparkSession,
        partial(stage, direct_pairs.agg(*alias_columns(open_qty=total("open_qty")))),
        partial(acyclic_links, extract.bom_links),
    )
    components = traverse_breadth_first(
        direct_pairs.select(SERIES_KEY),
        lambda parents: explode_components(parents, links)
        .select(SERIES_KEY)
        .distinct(),
    )
    return (
        union_by_name([direct_pairs, components])
        .groupBy(SERIES_KEY)
        .agg(*alias_columns(open_qty=total("open_qty")))
    )


def find_settings_gaps(pairs: DataFrame, material_sites: DataFrame) -> DataFrame:
    """Return each settings gap in ``get_plannable_pairs`` output, with the affected open quantity.

    A pair without settings is misspelled if it matches one with settings after trimming and
    uppercasing. A safety stock of 0 is valid, whereas a lead time or cost of 0 counts as missing.
    """
    normalized_keys = [
        f"upper(trim({column})) AS plain_{column}" for column in SERIES_KEY
    ]
    normalized_sites = material_sites.selectExpr(
        *normalized_keys, "true AS has_lookalike"
    ).distinct()
    sites = material_sites.selectExpr("*", "true AS has_site")
    pairs = pairs.join(sites, SERIES_KEY, "left").selectExpr("*", *normalized_keys)
    stack_args = ", ".join(
        f"'{gap}', {condition}" for gap, condition in GAP_CONDITIONS.items()
    )
    return (
        lookup_join(pairs, normalized_sites, ["plain_location", "plain_material"])
        .selectExpr(
            *SERIES_KEY,
            f"stack({len(GAP_CONDITIONS)}, {stack_args}) AS (gap, applies)",
            "open_qty",
        )
        .filter("applies")
        .drop("applies")
    )


def planning_settings_gaps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find materials in demand with missing settings, which the plans silently default to 0."""
    tables = (*DEMAND_TABLES, "daily_balance", "bom_links", "material_sites")
    extract = read_extract(spark, data_dir, *tables)
    return find_settings_gaps(
        get_plannable_pairs(extract, as_of), extract.material_sites
    )
