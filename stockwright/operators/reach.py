"""Graph reachability: aggregate over the distinct sources that reach each material.

A source must count once regardless of its number of paths, so the traversal has to track sources.
If many of them converge on a sub-assembly with many components, that would produce a cross product
of sources and components. Such a hub therefore replaces its incoming sources and hubs for the rest
of the traversal. Sources that enter the same hubs form an equivalence class, which is aggregated
once and propagated between hubs only. Materials with the same nearest upstream hubs share one
total. Results are exact regardless of which materials are chosen as hubs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.structure import explode_components, traverse_breadth_first
from stockwright.sources.workspace import stage

# Minimum in-degree * out-degree at which a material is worth treating as a hub.
MIN_HUB_PAIRS = 1000


class Reachability:
    """A completed traversal of acyclic links from ``sources``, a DataFrame of distinct materials."""

    def __init__(self, sources: DataFrame, links: DataFrame):
        self._links = _flag_hub_links(links)
        seed = sources.selectExpr(
            "material", "string(NULL) AS hub", "material AS source"
        )
        self._walk = traverse_breadth_first(seed, self._advance)

    def _advance(self, frontier: DataFrame) -> DataFrame:
        """Advance one hop. Rows track ``source`` until they enter a hub, then the latest ``hub``."""
        return (
            explode_components(frontier, self._links)
            .selectExpr("material", "IF(enters_hub, material, hub) AS hub", "source")
            .selectExpr("material", "hub", "IF(hub IS NULL, source, NULL) AS source")
            .distinct()
        )

    def distances(self) -> DataFrame:
        """Return rows of ``material`` and the hop count (``wave``) at which it was reached."""
        return self._walk.selectExpr("material", "wave")

    def gather(
        self, facts: DataFrame, group_cols: Sequence[str], **aggs: str
    ) -> DataFrame:
        """Aggregate the ``facts`` of all other sources that reach each material, by ``group_cols``.

        ``facts`` should have few rows per ``source``. Each expression in ``aggs`` aggregates the
        column of the same name and must support re-aggregating partial results, as sum and min do.
        """
        hub_visits = explode_components(self._walk, self._links.filter("enters_hub"))
        hub_entries = stage(hub_visits.select("source", "hub", "material").distinct())
        first_hubs = hub_entries.filter("hub IS NULL").selectExpr(
            "source", "material AS hub"
        )
        source_classes, source_class_hubs = _build_equivalence_classes(
            first_hubs, "source", "entered"
        )
        last_hubs = stage(
            self._walk.filter("hub IS NOT NULL").select("material", "hub").distinct()
        )
        material_classes, material_class_hubs = _build_equivalence_classes(
            last_hubs, "material", "behind"
        )
        reachable_hubs = _expand_reachable_hubs(
            source_class_hubs, hub_entries.filter("hub IS NOT NULL")
        )
        class_pairs = (
            lookup_join(reachable_hubs, material_class_hubs, ["hub"], "inner")
            .select("entered", "behind")
            .distinct()
        )

        # Exclude pairs that are also connected through a hub; the class totals already count them.
        direct_pairs = (
            self._walk.filter("hub IS NULL AND wave > 0")
            .select("source", "material")
            .distinct()
        )
        classified_pairs = lookup_join(
            lookup_join(direct_pairs, source_classes, ["source"]),
            material_classes,
            ["material"],
        )
        direct_only_pairs = lookup_join(
            classified_pairs, class_pairs, ["entered", "behind"], "anti"
        )
        direct_facts = lookup_join(direct_only_pairs, facts, ["source"], "inner")

        class_totals = (
            facts.join(source_classes, "source")
            .groupBy(*group_cols, "entered")
            .agg(*alias_columns(**aggs))
        )
        by_material_class = lookup_join(
            class_pairs, class_totals, ["entered"], "inner"
        ).groupBy(*group_cols, "behind")
        hub_facts = lookup_join(
            material_classes,
            by_material_class.agg(*alias_columns(**aggs)),
            ["behind"],
            "inner",
        )
        return (
            union_by_name([direct_facts, hub_facts])
            .groupBy(*group_cols, "material")
            .agg(*alias_columns(**aggs))
        )


def _expand_reachable_hubs(
    source_class_hubs: DataFrame, hub_entries: DataFrame
) -> DataFrame:
    """Pair each source class with every ``hub`` it reaches, given hub-to-hub ``hub_entries``."""
    if hub_entries.isEmpty():
        return source_class_hubs
    links = hub_entries.selectExpr("hub AS parent", "material AS component")
    seed = source_class_hubs.selectExpr("entered", "hub AS material")
    visited = traverse_breadth_first(
        seed, lambda frontier: explode_components(frontier, links).distinct()
    )
    return visited.selectExpr("entered", "material AS hub").distinct()


def _build_equivalence_classes(
    memberships: DataFrame, member_col: str, class_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return member-to-class and class-to-hub mappings. Members with the same hubs form a class.

    ``memberships`` must be distinct. A class is identified by a 128-bit digest of its hubs, which
    avoids collecting a member's hubs into an array.
    """
    digest = "concat_ws(':', bit_xor(xxhash64(1, hub)), bit_xor(xxhash64(2, hub)))"
    classes = memberships.groupBy(member_col).agg(*alias_columns(**{class_col: digest}))
    return (
        classes,
        lookup_join(memberships, classes, [member_col], "inner")
        .select(class_col, "hub")
        .distinct(),
    )


def _flag_hub_links(links: DataFrame) -> DataFrame:
    """Set ``enters_hub`` on links whose component is a hub."""
    hubs = (
        links.selectExpr(
            "stack(2, parent, true, component, false) AS (material, leaves)"
        )
        .groupBy("material")
        .agg(*alias_columns(pairs="double(count_if(leaves)) * count_if(NOT leaves)"))
        .filter(f"pairs >= {MIN_HUB_PAIRS}")
        .selectExpr("material AS component", "true AS enters_hub")
    )
    return stage(lookup_join(links, hubs, ["component"]))
