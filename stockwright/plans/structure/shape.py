"""Cycle detection and level calculation for the bill of materials (BOM)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.operators.cycles import find_strongly_connected_components
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.reach import Reachability
from stockwright.operators.structure import planning_levels, reverse_links, valid_links
from stockwright.plans.structure.stored import open_structure
from stockwright.session import run_concurrently
from stockwright.sources.extract import read_table


def find_cycle_groups(links: DataFrame) -> DataFrame:
    """Return each material in a cycle, with its group's ID (the smallest material) and size."""
    self_loops = links.filter("parent = component").selectExpr(
        "parent AS material", "1 AS loops"
    )
    members = (
        union_by_name([find_strongly_connected_components(links), self_loops])
        .groupBy("material")
        .agg(
            *alias_columns(
                leader="coalesce(min(leader), material)", loops="count(loops)"
            )
        )
    )
    cycle_groups = (
        members.groupBy("leader")
        .agg(
            *alias_columns(
                cycle_group="min(material)",
                group_size="count(*)",
                group_loops="sum(loops)",
            )
        )
        .filter("group_size > 1 OR group_loops > 0")
    )
    cycle_members = lookup_join(members, cycle_groups, ["leader"], "inner")
    return cycle_members.selectExpr("material", "cycle_group", "group_size")


def compute_bom_positions(links: DataFrame) -> DataFrame:
    """Return each material's level, height and end product count.

    The level is the longest path from a root, and the height is the longest path to a leaf.
    """
    parents = links.selectExpr("parent AS material").distinct()
    components = links.selectExpr("component AS material").distinct()
    reachability, heights = run_concurrently(
        links.sparkSession,
        partial(Reachability, parents.join(components, "material", "anti"), links),
        partial(planning_levels, reverse_links(links)),
    )
    roots = (
        reachability.distances()
        .filter("wave = 0")
        .selectExpr("material", "1L AS end_products")
    )
    descendants = reachability.gather(
        roots.withColumnRenamed("material", "source"),
        [],
        end_products="sum(end_products)",
    )
    return (
        union_by_name(
            [
                reachability.distances(),
                heights.selectExpr("material", "level AS height"),
                roots,
                descendants,
            ]
        )
        .groupBy("material")
        .agg(
            *alias_columns(
                level="max(wave)",
                height="max(height)",
                end_products="sum(end_products)",
            )
        )
    )


def bom_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the BOM cycles that need fixing. Other jobs ignore links within a cycle."""
    return find_cycle_groups(valid_links(read_table(spark, data_dir, "bom_links")))


def bom_levels(
    spark: SparkSession, data_dir: str, structure_dir: str | None = None
) -> DataFrame:
    """Report each material's BOM level, height and end product count."""
    return compute_bom_positions(open_structure(spark, data_dir, structure_dir).links())
