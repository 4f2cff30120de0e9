"""Cumulative lead times across the bill of materials (BOM)."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import clamp_to_zero
from stockwright.operators.structure import (
    explode_components,
    reverse_links,
    traverse_breadth_first,
)
from stockwright.plans.structure.stored import open_structure
from stockwright.sources.extract import read_table


def compute_cumulative_lead_times(
    material_sites: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each material's longest total lead time down any BOM path, per location.

    Missing or negative lead times count as 0. Each iteration keeps only the longest path to a
    material, since a shorter one cannot become the critical path at a higher level.
    """
    lead_times = material_sites.selectExpr(
        *SERIES_KEY, f"{clamp_to_zero('lead_time_days')} AS lead_time_days"
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        parents = explode_components(frontier, reverse_links(links))
        parent_lead_times = (
            parents.groupBy(SERIES_KEY)
            .agg(*alias_columns(days="max(days)"))
            .join(lead_times, SERIES_KEY, "left")
        )
        return parent_lead_times.selectExpr(
            *SERIES_KEY, "days + coalesce(lead_time_days, 0) AS days"
        )

    paths = traverse_breadth_first(
        lead_times.withColumnRenamed("lead_time_days", "days"), expand_frontier
    )
    return lead_times.join(
        paths.groupBy(SERIES_KEY).agg(*alias_columns(cumulative_days="max(days)")),
        SERIES_KEY,
    )


def cumulative_lead_time(
    spark: SparkSession, data_dir: str, structure_dir: str | None = None
) -> DataFrame:
    """Report each material's total lead time along its critical path, assuming no stock on hand."""
    material_sites = read_table(spark, data_dir, "material_sites")
    return compute_cumulative_lead_times(
        material_sites, open_structure(spark, data_dir, structure_dir).links()
    )
