"""BOM demand explosion and where-used analysis of shortages."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import total
from stockwright.operators.balance import summarize_projection, projection
from stockwright.operators.forecast import positive_cells
from stockwright.operators.joins import union_by_name
from stockwright.operators.reach import Reachability
from stockwright.operators.structure import (
    explode_components,
    reverse_links,
    traverse_breadth_first,
)
from stockwright.plans.structure.stored import open_structure
from stockwright.session import run_concurrently
from stockwright.sources.extract import DEMAND_TABLES, read_extract
from stockwright.sources.workspace import stage

MONTH_KEY = [*SERIES_KEY, "bucket"]


def explode_demand(direct_demand: DataFrame, links: DataFrame) -> DataFrame:
    """Return direct and dependent demand per location, material and bucket, over all BOM paths.

    Each frontier is aggregated by material before it is expanded, so the cost scales with the
    number of links and the depth rather than the number of paths.
    """

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        grouped_components = explode_components(frontier, links).groupBy(MONTH_KEY)
        return grouped_components.agg(
            *alias_columns(need="sum(need * double(qty_per))")
        )

    dependent_demand = traverse_breadth_first(
        direct_demand.selectExpr(*MONTH_KEY, "double(qty) AS need"), expand_frontier
    ).filter("wave > 0")
    grouped_demand = union_by_name([direct_demand, dependent_demand]).groupBy(MONTH_KEY)
    return grouped_demand.agg(
        *alias_columns(direct_qty=total("qty"), dependent_qty="coalesce(sum(need), 0)")
    )


def find_blocked_assemblies(shortages: DataFrame, links: DataFrame) -> DataFrame:
    """Count short components at any depth per location and assembly, and find the first to run out.

    All locations share one BOM, so it is traversed once per material rather than per location.
    """
    reachability = Reachability(
        shortages.selectExpr("material").distinct(), reverse_links(links)
    )
    component_shortages = shortages.selectExpr(
        "location",
        "material AS source",
        "1L AS short_components",
        "struct(first_short_date, material AS blocking_material) AS earliest",
    )
    blocked_assemblies = reachability.gather(
        component_shortages,
        ["location"],
        short_components="sum(short_components)",
        earliest="min(earliest)",
    )
    return blocked_assemblies.selectExpr(*SERIES_KEY, "short_components", "earliest.*")


def bom_demand_explosion(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    structure_dir: str | None = None,
) -> DataFrame:
    """Explode the monthly forecast through the BOM, without stock netting or lead time offsets."""
    extract = read_extract(spark, data_dir, *DEMAND_TABLES)
    structure = open_structure(spark, data_dir, structure_dir)
    monthly_demand = (
        positive_cells(extract, as_of)
        .groupBy(MONTH_KEY)
        .agg(*alias_columns(qty=total("qty")))
    )
    direct_demand, links = run_concurrently(
        spark, partial(stage, monthly_demand), structure.links
    )
    return explode_demand(direct_demand, links)


def shortage_where_used(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    structure_dir: str | None = None,
) -> DataFrame:
    """Report the assemblies blocked by component shortages at each location, and from what date."""
    extract = read_extract(spark, data_dir, "daily_balance")
    structure = open_structure(spark, data_dir, structure_dir)
    shortage_summary = summarize_projection(
        projection(extract.daily_balance, as_of).filter("end_balance < 0")
    )
    shortages, links = run_concurrently(
        spark, partial(stage, shortage_summary), structure.links
    )
    return find_blocked_assemblies(shortages, links)
