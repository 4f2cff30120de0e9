"""Resolve successor chains for discontinued materials."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import total
from stockwright.operators.joins import lookup_join
from stockwright.operators.production import outstanding_lines
from stockwright.sources.extract import read_extract
from stockwright.sources.workspace import stage


def resolve_final_successors(material_sites: DataFrame) -> DataFrame:
    """Return each discontinued material's final successor per location, or null on a cycle.

    Uses pointer jumping, so each step doubles the distance covered. Every suffix of a chain is
    also a chain, so once a step resolves no new chains, no longer chain exists and all the
    unresolved ones lead into cycles.
    """
    chains = material_sites.filter("successor_material <> ''").selectExpr(
        *SERIES_KEY, "successor_material AS reached", "1 AS hops", "false AS ended"
    )
    while True:
        chains = stage(_extend_chains(_extend_chains(chains)))
        if chains.filter("just_ended").isEmpty():
            return chains.selectExpr(
                *SERIES_KEY,
                "IF(ended, reached, NULL) AS final_material",
                "IF(ended, hops, NULL) hops",
            )


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each chain by that of its ``reached`` material."""
    successor_chains = chains.selectExpr(
        "location", "struct(reached, hops, ended) AS ahead", "material AS reached"
    )
    return lookup_join(chains, successor_chains, ["location", "reached"]).selectExpr(
        *SERIES_KEY,
        "coalesce(ahead.reached, reached) AS reached",
        "hops + coalesce(ahead.hops, 0) AS hops",
        "coalesce(ahead.ended, true) AND NOT ended AS just_ended",
        "coalesce(ahead.ended, true) AS ended",
    )


def successor_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each discontinued material's final successor and open reservation quantity."""
    extract = read_extract(spark, data_dir, "material_sites", "reservations")
    lines = outstanding_lines(extract.reservations)
    demand = lines.groupBy(SERIES_KEY).agg(*alias_columns(open_qty=total("open_qty")))
    chains = resolve_final_successors(extract.material_sites)
    return chains.join(demand, SERIES_KEY, "left").fillna(0, "open_qty")
