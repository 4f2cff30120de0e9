"""Build the bill of materials (BOM) graph and traverse it to any depth."""

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.functions.keys import all_not_null
from stockwright.functions.quantities import total
from stockwright.operators.cycles import (
    STEPS_PER_PASS,
    find_strongly_connected_components,
)
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.session import run_concurrently
from stockwright.sources.workspace import new_scratch_path, stage

Transform = Callable[[DataFrame], DataFrame]


def valid_links(bom_links: DataFrame) -> DataFrame:
    """Return links with a non-empty ``parent`` and ``component`` and a positive ``qty_per``."""
    links = bom_links.filter(
        "parent_material <> '' AND component_material <> '' AND qty_per > 0"
    )
    return links.withColumnsRenamed(
        {"parent_material": "parent", "component_material": "component"}
    )


def acyclic_links(bom_links: DataFrame) -> DataFrame:
    """Return valid links that are not part of a cycle, summed per parent and component."""
    links = valid_links(bom_links).filter("parent <> component")
    scc_members = find_strongly_connected_components(links)
    links_with_scc = lookup_join(
        links, scc_members.withColumnRenamed("material", "parent"), ["parent"]
    )
    component_sccs = scc_members.withColumnRenamed("material", "component")
    return stage(
        lookup_join(links_with_scc, component_sccs, ["component", "leader"], "anti")
        .groupBy("parent", "component")
        .agg(*alias_columns(qty_per=total("qty_per")))
    )


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse the links so that a traversal goes from components to their parents."""
    return links.selectExpr("component AS parent", "parent AS component")


def explode_components(df: DataFrame, links: DataFrame) -> DataFrame:
    """Expand each row into one row per component, replacing ``material`` with the component."""
    # Spark would infer this null filter for only some traversal steps, preventing reuse of their work.
    links = links.filter(all_not_null(["parent", "component"]))
    joined = lookup_join(
        links, df.withColumnRenamed("material", "parent"), ["parent"], "inner"
    )
    return joined.selectExpr("* EXCEPT (parent, component)", "component AS material")


def traverse_breadth_first(seed: DataFrame, advance: Transform) -> DataFrame:
    """Union ``seed`` with the results of repeatedly applying ``advance``; ``wave`` is the depth.

    The traversal stops only when the frontier is empty, so the links must be acyclic.
    """
    batches = []
    steps = [seed.selectExpr("*", "0 AS wave")]
    frontier, depth = seed, 0
    while True:
        for _ in range(STEPS_PER_PASS):
            frontier, depth = advance(frontier), depth + 1
            steps.append(frontier.selectExpr("*", f"{depth} AS wave"))
        batches.append(stage(union_by_name(steps)))
        frontier = batches[-1].filter(f"wave = {depth}").drop("wave")
        steps = []
        if frontier.isEmpty():
            return union_by_name(batches)


def planning_levels(links: DataFrame) -> DataFrame:
    """Compute each material's ``level`` (low-level code): its longest path length from a root."""
    visited = traverse_breadth_first(
        links.selectExpr("parent AS material").distinct(),
        lambda frontier: explode_components(frontier, links)
        .selectExpr("material")
        .distinct(),
    )
    return visited.groupBy("material").agg(
        *alias_columns(level="max(wave)", has_components="min(wave) = 0")
    )


class ProductStructure(Protocol):
    """The bill of materials interface used by traversals."""

    def links(self) -> DataFrame:
        """Return the BOM's ``acyclic_links``."""

    def levels(self) -> DataFrame:
        """Return the ``planning_levels`` of those links."""


class DerivedStructure:
    """A ``ProductStructure`` built from raw links. Links and levels are cached on first use."""

    def __init__(self, bom_links: DataFrame):
        self.links = cache(partial(acyclic_links, bom_links))
        self.levels = cache(lambda: stage(planning_levels(self.links())))


class LevelPlan(NamedTuple):
    """The result of ``plan_by_level`` and the ``planning_levels`` used to compute it."""

    planned: DataFrame
    levels: DataFrame


def plan_by_level(
    inputs: DataFrame,
    structure: ProductStructure,
    plan: Transform,
    propagate: Transform,
) -> LevelPlan:
    """Plan parents before their components, for calculations that are not additive.

    ``inputs`` holds the materials' own stock and demand. ``plan`` turns these rows into a result
    per material. ``propagate`` receives that result exploded to each component, with ``qty_per``,
    and converts it into additional input rows.

    Each material is planned once: assemblies in the iteration (``turn``) for their level, and all
    other materials together at the end. Rows and links are written partitioned by iteration, so
    each iteration reads only its own partitions.
    """
    spark = inputs.sparkSession
    inputs, levels = run_concurrently(spark, partial(stage, inputs), structure.levels)
    schedule = levels.filter("has_components").selectExpr("material", "level AS turn")
    inputs, scheduled_links, (num_levels,) = run_concurrently(
        spark,
        partial(stage, lookup_join(inputs, schedule, ["material"]), "turn"),
        partial(
            stage, _build_scheduled_links(structure.links(), schedule), "parent_turn"
        ),
        schedule.selectExpr("coalesce(max(turn) + 1, 0)").first,
    )
    scratch_path = new_scratch_path(spark)
    staged_outputs: list[DataFrame] = []

    def plan_partition(predicate: str) -> DataFrame:
        propagated = [
            propagate(df.filter(f"qty_per IS NOT NULL AND {predicate}"))
            for df in staged_outputs
        ]
        return plan(union_by_name([inputs.filter(predicate), *propagated]))

    for level in range(num_levels):
        exploded = explode_components(
            plan_partition(f"turn = {level}"),
            scheduled_links.filter(f"parent_turn = {level}"),
        )
        exploded.drop("parent_turn").write.parquet(
            f"{scratch_path}/parent_turn={level}", partitionBy="turn"
        )
        staged_outputs = [spark.read.schema(exploded.schema).parquet(scratch_path)]
    leaf_plan = plan_partition("turn IS NULL")
    is_self_link = "turn IS NULL AND qty_per IS NULL"
    assembly_plans = [
        df.filter(is_self_link).selectExpr(*leaf_plan.columns) for df in staged_outputs
    ]
    return LevelPlan(union_by_name([leaf_plan, *assembly_plans]), levels)


def _build_scheduled_links(links: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the planning iterations of the parent and the component to each link.

    Each assembly also gets a self-link with a null ``qty_per``, so that a single write per
    iteration both stores its plan and propagates it to its components.
    """
    parents = schedule.selectExpr("material AS parent", "turn AS parent_turn")
    components = schedule.withColumnRenamed("material", "component")
    component_links = lookup_join(
        lookup_join(links, parents, ["parent"]), components, ["component"]
    )
    return union_by_name(
        [component_links, parents.selectExpr("*", "parent AS component")]
    )
